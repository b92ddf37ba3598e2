"""Tests for JSON parsing. The malformed and mistyped JSON in this file is synthetic."""

import json
from datetime import date
from decimal import Decimal

from drawhouse.quality import audits
from drawhouse.sources.documents import complete_draws, parse_typed_fields
from drawhouse.sources.draw_folder import (
    to_arrow_uri,
    read_draw_folder,
    write_draw_folder,
)
from drawhouse.sources.saves import classify_saves, parse_typed_saves
from tests.building import FIRST_FIFTEEN, make_document, create_df, pack
from tests.comparing import assert_rows


def make_payloads_df(spark, *payloads):
    return create_df(
        spark, enumerate(payloads), "contest_number bigint, payload string"
    )


def test_amounts_preserve_eighteen_digit_precision(spark):
    payload = """{"valorArrecadado": 9999999999999999.99,
                  "listaRateioPremio": [{"valorPremio": 1234567890123456.78}]}"""
    row = parse_typed_fields(
        make_payloads_df(spark, payload), "collected_amount", "tiers"
    ).first()
    assert row.collected_amount == Decimal("9999999999999999.99")
    assert row.tiers[0].prize_amount == Decimal("1234567890123456.78")


def test_type_mismatch_does_not_affect_other_fields(spark):
    payload = """{"dezenasSorteadasOrdemSorteio": {"dataApuracao": "9/9/1999"},
                  "listaRateioPremio": [5, null, {"descricaoFaixa": "14 acertos"}],
                  "listaMunicipioUFGanhadores": "n/d", "valorArrecadado": true,
                  "dataApuracao": "1/2/2003"}"""
    fields = ("balls", "tiers", "municipalities", "collected_amount", "draw_date")
    row = parse_typed_fields(make_payloads_df(spark, payload), *fields).first()
    assert (row.balls, row.municipalities, row.collected_amount) == ([], [], None)
    assert [tier.prize_tier_number for tier in row.tiers] == [None, None, 14]
    assert row.draw_date == date(2003, 2, 1)


def test_complete_draw_requires_fifteen_distinct_balls(spark):
    first_fourteen = FIRST_FIFTEEN[:14]
    suffixes = [[25], [], [14], [26], [0], [None], ["??"], [15, 15], [33]]
    draws_df = complete_draws(
        make_payloads_df(
            spark, *(make_document(1, first_fourteen + suffix) for suffix in suffixes)
        )
    )
    assert_rows(draws_df, [(0, pack([*first_fourteen, 25]))])


def test_save_requires_single_json_object_with_integer_contest_number(spark):
    malformed_bodies = [
        '{"numero": 1',
        '{"numero": 1} x',
        '{"numero": 1}}',
        '{"numero": 1}, {"numero": 2}',
        '{"numero": 1}, "a": 2',
        '{"numero": 1,}',
        "{'numero': 1}",
        '{"numero": 1, "a": NaN}',
        '{"numero": 1, "a": "raw\ttab"}',
        '[{"numero": 1}]',
        "null",
        " ",
    ]
    invalid_number_bodies = [
        "{}",
        '{"numero": 1.5}',
        '{"numero": true}',
        '{"a": {"numero": 1}}',
    ]
    cases = [
        *(("a.json", body, "not_a_json_object", None) for body in malformed_bodies),
        *(
            ("a.json", body, "no_contest_number", None)
            for body in invalid_number_bodies
        ),
        *(("a.json", body, "empty_file", None) for body in (None, "")),
        ("a.json.tmp", '{"numero": 1}', "not_a_json_file", None),
        ("7.json", ' {"numero": "12"}\n', None, 12),
        ("7.json", '{"numero": 3.0}', None, 3),
    ]
    saves_df = create_df(
        spark, [case[:2] for case in cases], "file_name string, body string"
    )
    assert_rows(classify_saves(saves_df), cases)
    assert_rows(
        parse_typed_saves(saves_df, "balls"), [("7.json", 12, []), ("7.json", 3, [])]
    )


def test_parses_saves_with_nul_characters_or_mistyped_array(spark):
    bodies = [
        make_document(1, ["0\x007", "8\0"], dataApuracao="1/2\0/2003"),
        make_document(2, dezenasSorteadasOrdemSorteio="n/d"),
    ]
    saves_df = create_df(
        spark, [("a.json", body) for body in bodies], "file_name string, body string"
    )
    assert_rows(
        parse_typed_saves(saves_df, "balls", "draw_date").drop("file_name"),
        [(1, [7, 8], date(2003, 2, 1)), (2, [], date(2021, 3, 2))],
    )


def test_draw_folder_round_trip_preserves_bytes(spark, tmp_path):
    folder = tmp_path / "with space"
    bodies = {
        1: json.dumps({"a": "pão\0"}, indent=2, ensure_ascii=False) + "\r\n",
        -20: "{}",
    }
    saves_df = create_df(spark, bodies.items(), "contest_number bigint, body string")
    assert (
        write_draw_folder(saves_df, str(folder))
        == write_draw_folder(saves_df, str(folder))
        == 2
    )
    assert {file.name for file in folder.iterdir()} == {"1.json", "-20.json"}

    (folder / "1.json.tmp").write_text("leftover")
    (folder / "1 cópia+.json").write_text("{ }")
    expected = [(f"{number}.json", body) for number, body in bodies.items()]
    files_df = read_draw_folder(spark, str(folder)).select("file_name", "body")
    assert_rows(files_df, [*expected, ("1 cópia+.json", "{ }")])


def test_rejects_non_utf8_file(spark, tmp_path):
    (tmp_path / "1.json").write_bytes(
        '{"numero": 1, "observacao": "pão"}'.encode("latin-1")
    )
    files_df = classify_saves(read_draw_folder(spark, str(tmp_path)))
    assert_rows(files_df.select("reason_cd"), [("not_a_json_object",)])


def test_field_profile_compares_numbers_by_value_without_type_coercion(spark):
    values = [
        "100",
        "100.00",
        "1e2",
        '"100"',
        "true",
        '"true"',
        "null",
        "[]",
        "12e6",
        "12000000",
    ]
    payloads = [f'{{"a": {value}, "same": 0.10}}' for value in values]
    payloads += [
        '{"A": 9007199254740993}',
        '{"A": 9007199254740992}',
        '{"b": 1, "b": "last"}',
    ]
    assert_rows(
        audits.profile_fields(make_payloads_df(spark, *payloads)),
        [
            ("a", 3, 1, 2, 5, 1, 1, 5, False),
            ("same", 3, 0, 0, 10, 0, 0, 1, True),
            ("A", 11, 0, 0, 2, 0, 0, 2, False),
            ("b", 12, 0, 1, 0, 0, 0, 1, True),
        ],
    )


def test_conversion_errors_report_field_and_position(spark):
    payload = make_document(
        1,
        ["3", 26, None, "7.5"],
        acumulado=1,
        dataProximoConcurso="",
        valorArrecadado="12.50",
        listaMunicipioUFGanhadores=[{"ganhadores": "2"}, {"ganhadores": [2]}],
    )
    assert_rows(
        audits.find_conversion_errors(make_payloads_df(spark, payload)),
        [
            (0, "acumulado", 0, "1"),
            (0, "dataProximoConcurso", 0, ""),
            (0, "dezenasSorteadasOrdemSorteio", 4, "7.5"),
            (0, "ganhadores", 2, "[2]"),
        ],
    )


def test_field_profile_handles_duplicate_keys_in_nested_object(spark):
    payload = '{"numero": 1.50, "extra": {"a": 1, "a": 2}, "a\\"b": "[1]"}'
    profile_df = audits.profile_fields(
        make_payloads_df(spark, payload, '{"numero": 15e-1, "a\\"b": null}')
    )
    assert_rows(
        profile_df,
        [
            ("numero", 0, 0, 0, 2, 0, 0, 1, True),
            ("extra", 1, 0, 0, 0, 0, 1, 0, False),
            ('a"b', 0, 1, 1, 0, 0, 0, 1, True),
        ],
    )


def test_numbers_preserve_source_digits(spark):
    payload = """{"indicadorConcursoEspecial": 12345678.5, "numeroConcursoProximo": 1.50,
                  "numeroConcursoAnterior": 9007199254740993.0, "acumulado": [2.50],
                  "observacao": "1.5", "valorArrecadado": 1.25e2,
                  "dezenasSorteadasOrdemSorteio": [7.0, -1e-3]}"""
    assert_rows(
        audits.find_conversion_errors(make_payloads_df(spark, payload)).drop(
            "contest_number"
        ),
        [
            ("indicadorConcursoEspecial", 0, "12345678.5"),
            ("numeroConcursoProximo", 0, "1.50"),
            ("acumulado", 0, "[2.50]"),
            ("dezenasSorteadasOrdemSorteio", 2, "-1e-3"),
        ],
    )
    typed_df = parse_typed_fields(
        make_payloads_df(spark, payload), "previous_contest_number"
    )
    assert_rows(typed_df, [(0, 9007199254740993)])


def test_non_object_element_and_duplicate_key_do_not_drop_tiers(spark):
    payload = '{"listaRateioPremio": [5, {"descricaoFaixa": "14 acertos", "faixa": 1, "faixa": 2}]}'
    tiers = parse_typed_fields(make_payloads_df(spark, payload), "tiers").first().tiers
    assert [(tier.prize_tier_number, tier.ordinal) for tier in tiers] == [
        (None, None),
        (14, 2),
    ]


def test_ignores_nul_characters_in_contest_number(spark):
    rows = [
        ("a.json", '{"numero": "13\\u0000"}'),
        ("b.json", '{"numero": "1\\u00002"}'),
    ]
    saves_df = classify_saves(create_df(spark, rows, "file_name string, body string"))
    assert_rows(saves_df.select("contest_number"), [(13,), (12,)])


def test_converts_cluster_storage_uris_to_arrow_uris():
    get_setting = {"fs.s3a.endpoint.region": "north-1"}.get
    assert (
        to_arrow_uri("s3a://bucket/draws", get_setting)
        == "s3://bucket/draws?region=north-1"
    )
    assert (
        to_arrow_uri("wasbs://box@account/draws", get_setting)
        == "abfss://box@account/draws"
    )
    assert to_arrow_uri("dbfs:/draws", get_setting) == "/dbfs/draws"
    assert to_arrow_uri("hdfs://node/draws", get_setting) == "hdfs://node/draws"
