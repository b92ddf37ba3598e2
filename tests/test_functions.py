import hashlib
import json
import math
import random
import unicodedata
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from drawhouse.functions import convert, dates, keys, numbers, tails, text
from drawhouse.functions.json_text import strip_nuls
from drawhouse.functions.literals import literal
from tests.building import create_df


def evaluate_sql_function(spark, build_expr, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(build_expr("x")).collect()]


@pytest.mark.parametrize(
    ("conversion", "good", "bad"),
    [
        (
            convert.to_int,
            {"07": 7, "7.0": 7, "1.2E1": 12, "-3": -3},
            ["7.5", "??", "", "3000000000"],
        ),
        (
            convert.to_bigint,
            {"3000000000": 3_000_000_000},
            ["true", "9" * 20, "NaN", "1e400"],
        ),
        (
            convert.to_amount,
            {"12.3": Decimal("12.3"), "1.5E7": 15_000_000},
            ["1,5", "1e17", "n/d"],
        ),
        (convert.to_boolean, {"true": True, "false": False}, ["1", "yes", ""]),
        (convert.first_number, {"com 15 de 25": 15}, ["extra", "9" * 12]),
        (
            convert.to_date,
            {"1/9/2026": date(2026, 9, 1), "29/02/2024": date(2024, 2, 29)},
            [
                "31/02/2015",
                "",
                "1/9/26",
                "2015-02-01",
                "01/01/0000",
                "01/02/2015 12:00",
            ],
        ),
    ],
)
def test_conversions_return_null_for_invalid_input(spark, conversion, good, bad):
    expected = [*good.values(), *[None] * len(bad), None]
    assert evaluate_sql_function(spark, conversion, [*good, *bad, None]) == expected


def test_literals_round_trip_through_sql_parser(spark):
    values = ['d\'água \\ "x"\n', 0.1 + 0.2, 1e-300, -7, True, None, date(2024, 2, 29)]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )


def test_normalize_text_matches_nfd_normalization(spark):
    def reference_normalize(value):
        decomposed = unicodedata.normalize("NFD", value.strip(" ").upper())
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )

    code_points = [*range(0xC0, 0x180), *range(0x386, 0x460), *range(0x1E00, 0x1F00)]
    characters = "".join(map(chr, code_points))
    values = ["  São José\t ", "são", " x", "", characters, *characters]
    assert evaluate_sql_function(spark, text.normalize_text, values) == list(
        map(reference_normalize, values)
    )


def test_ascii_fold_matches_nfkd_normalization_for_every_character(spark):
    def reference_ascii_fold(value):
        decomposed = unicodedata.normalize("NFKD", value)
        return decomposed.encode("ascii", "ignore").decode().strip().upper()

    characters = [chr(code_point) for code_point in range(0x110000)]
    decomposable = "".join(c for c in characters if unicodedata.decomposition(c))
    values = ["\t1º Desﬁle ", " – a  ß b\x1f\n", "", "🎱", decomposable]
    assert evaluate_sql_function(spark, text.ascii_fold, values) == list(
        map(reference_ascii_fold, values)
    )


def test_surrogate_key_is_md5_prefix(spark):
    key = spark.sql(
        f"SELECT {keys.surrogate_key(literal('SÃO'), 'NULL', '12')}"
    ).first()[0]
    assert key == int(hashlib.md5("SÃO|<null>|12".encode()).hexdigest()[:13], 16)


def test_strip_nuls_changes_string_values_only(spark):
    rng = random.Random(0)

    def make_random_string():
        return "".join(
            rng.choices(["\0", "\\", "u0000", '"', ":", " ", "é"], k=rng.randrange(8))
        )

    cases = [
        (make_random_string(), make_random_string(), make_random_string())
        for _ in range(2000)
    ]
    cases += [(key, "a\0" * 20_000, "") for key in ("plain", "with\0")]
    bodies = [
        json.dumps({key: outer, "in": [{key: inner}]}, indent=1)
        for key, outer, inner in cases
    ]
    assert list(map(json.loads, evaluate_sql_function(spark, strip_nuls, bodies))) == [
        {key: outer.replace("\0", ""), "in": [{key: inner.replace("\0", "")}]}
        for key, outer, inner in cases
    ]


def test_ratios_round_half_up_without_floating_point_error(spark):
    def divide_by_200(x):
        return numbers.ratio_half_up(x, "200", 2)

    assert evaluate_sql_function(spark, divide_by_200, [201, 1, 0, 29], "bigint") == [
        1.01,
        0.01,
        0.0,
        0.15,
    ]
    percentages = evaluate_sql_function(
        spark, lambda x: numbers.percentage("1", x), [3, 0], "bigint"
    )
    assert percentages == [33.3333, None]


def test_utc_day_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = [
        datetime(2024, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    assert evaluate_sql_function(session, dates.utc_day, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]


def test_erfc_preserves_precision_in_extreme_tail(spark):
    points = [step / 20 for step in range(520)]
    expected = pytest.approx(list(map(math.erfc, points)), rel=1e-12, abs=0)
    assert evaluate_sql_function(spark, tails.erfc, points, "double") == expected
    assert evaluate_sql_function(spark, tails.erfc, [0.0, 1e9, None], "double") == [
        1.0,
        0.0,
        None,
    ]


def test_chi_square_tail_matches_tabulated_critical_values(spark):
    statistics = [0, 36.415, 42.980, 1e9]
    p_values = evaluate_sql_function(
        spark, lambda x: tails.chi_square_tail(x, 24), statistics, "double"
    )
    assert p_values == pytest.approx([1, 0.05, 0.01, 0], abs=1e-5)
    with pytest.raises(ValueError):
        tails.chi_square_tail("x", 3)
