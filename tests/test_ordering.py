"""Tests for operators that depend on a global ordering, using data that spans block boundaries."""

import random
import statistics
from itertools import accumulate, groupby, pairwise

from drawhouse.operators import ordering
from drawhouse.operators.frames import aggregate_by
from drawhouse.operators.gaps import summarize_gaps, with_segment
from drawhouse.operators.history import build_version_history
from drawhouse.operators.median import compute_exact_medians
from tests.building import create_df
from tests.comparing import assert_rows

KEY_BOUNDARIES = (-(2**40), 0, 2**16, 2**17, 2**40, 2**62)
KEYS = sorted(
    {
        boundary + offset
        for boundary in KEY_BOUNDARIES
        for offset in (-5, -2, -1, 0, 1, 3)
    }
    | {-(2**63)}
)


def make_key_value_df(spark):
    shuffled_keys = random.Random(0).sample(KEYS, len(KEYS))
    return create_df(
        spark, [(key, key % 7) for key in shuffled_keys], "key bigint, value int"
    )


def test_rows_are_numbered_in_key_order(spark):
    numbered_df = ordering.order_by_key(make_key_value_df(spark), "key").numbered(
        "position"
    )
    assert_rows(
        numbered_df, [(key, key % 7, position) for position, key in enumerate(KEYS, 1)]
    )


def test_running_totals_exclude_current_row(spark):
    ordered = ordering.order_by_key(make_key_value_df(spark), "key")
    running_totals_df = ordered.with_preceding(
        sums={"sum": "value"}, maxima={"last": "key"}
    )
    expected_sums = accumulate((key % 7 for key in KEYS), initial=0)
    assert_rows(
        running_totals_df.select("key", "sum", "last"),
        list(zip(KEYS, expected_sums, [None, *KEYS])),
    )


def test_consecutive_runs_span_block_boundaries(spark):
    expected = [(-(2**63), -(2**63), 1)]
    for boundary in KEY_BOUNDARIES:
        expected += [
            (boundary - 5, boundary - 5, 1),
            (boundary - 2, boundary + 1, 4),
            (boundary + 3, boundary + 3, 1),
        ]
    assert_rows(
        ordering.find_consecutive_runs(
            ordering.order_by_key(make_key_value_df(spark), "key")
        ),
        expected,
    )


def test_finds_missing_runs_in_range_too_large_to_enumerate(spark):
    start, end = 2, 2**50
    keys_with_sentinels = [
        start - 1,
        *(key for key in KEYS if start <= key <= end),
        end + 1,
    ]
    expected = [
        (a + 1, b - 1, b - a - 1) for a, b in pairwise(keys_with_sentinels) if b - a > 1
    ]
    assert_rows(
        ordering.find_missing_runs(make_key_value_df(spark), "key", start, end),
        expected,
    )
    assert_rows(ordering.find_missing_runs(make_key_value_df(spark), "key", 1, 0), [])


def test_medians_of_odd_even_and_tied_groups(spark):
    rng = random.Random(0)
    groups = {
        size: [rng.choice(KEYS[1:-6]) for _ in range(size)]
        for size in (1, 2, 7, 50, 51)
    }
    groups[0] = [1, 1, 2**20, 2**20]
    df = create_df(
        spark,
        [(g, v) for g, values in groups.items() for v in values],
        "g int, value bigint",
    )
    assert_rows(
        compute_exact_medians(
            aggregate_by(df, "g", "value", row_qtty="count(*)"), ["g"]
        ),
        [
            (g, len(values), sum(values), float(statistics.median(values)))
            for g, values in groups.items()
        ],
    )


def test_gaps_within_and_across_segments(spark):
    segment_size = 100
    positions_by_item = {
        "once": [9],
        "across": [segment_size - 1, segment_size, segment_size + 1],
        "far": [1, 4, 5, 3 * segment_size, 3 * segment_size + 2],
    }
    rows = [
        (item, position, -position)
        for item, positions in positions_by_item.items()
        for position in positions
    ]
    occurrences_df = create_df(
        spark, rows, "item string, position bigint, label bigint"
    )
    assert_rows(
        summarize_gaps(with_segment(occurrences_df, segment_size), ["label"]),
        [
            ("once", 9, 9, 1, None, 0, -9),
            ("across", segment_size - 1, segment_size + 1, 3, 0, 0, -segment_size - 1),
            (
                "far",
                1,
                3 * segment_size + 2,
                5,
                3 * segment_size - 6,
                3,
                -3 * segment_size - 2,
            ),
        ],
    )


def test_version_history_for_key_spanning_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "9")
    rng = random.Random(0)
    change_log = [
        (
            rng.choice([1, 1, 1, 2, index]),
            rng.randrange(6),
            index,
            rng.choice([None, 5, 5, 5, 5]),
        )
        for index in range(150)
    ]

    expected = []
    for key, rows in groupby(sorted(change_log), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(rows, lambda row: row[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append((key, version, run[0][1], end_time, len(run), run[0][3]))

    rows = create_df(session, change_log, "key int, time int, id int, value int")
    assert_rows(build_version_history(rows, "key", "time", "id", ["value"]), expected)
