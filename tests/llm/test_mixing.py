from collections import Counter

import pytest

from drawhouse.llm import queries
from drawhouse.llm.mixing import plan_mix, assign_cyclic_weights
from drawhouse.session import temporary_settings
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import prose, read_sample_rows, with_conflicting_columns, words_of

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_capped_allocation(sizes: dict, weights: dict) -> dict:
    """Allocate the total size by weight, capping each source at three epochs and redistributing the excess."""
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                s: 3 * sizes[s] for s in shares if shares[s] > 3 * sizes[s]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_query_meets_source_targets_within_one_document(spark, sample_dir):
    docs = {row["doc_id"]: row for row in read_sample_rows(sample_dir, "documents")}
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for row in docs.values():
        row["size"] = len(words_of(row["text"]))
        sizes[row["source"]] += row["size"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    targets = compute_capped_allocation(
        sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    )

    result = queries.source_mix(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 3 + [
        "double",
        "bigint",
    ]
    for row in result.collect():
        doc = docs.pop(row.doc_id)
        assert (row.size, row.source_size) == (doc["size"], sizes[doc["source"]])
        assert row.target == pytest.approx(targets[doc["source"]])
        assert row.taken in [row.size * epochs for epochs in range(4)]
        sampled_sizes[doc["source"]] += row.taken
    assert not docs and 0 <= sizes.total() - sampled_sizes.total() < max(
        max_doc_sizes.values()
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) < max_doc_sizes[source]
        for source in sizes
    )


def test_every_prefix_is_balanced_and_order_is_independent_of_partitioning(spark):
    rows = [(n, "hot" if n % 6 else "rare", prose(n, 1 + n % 9)) for n in range(600)]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "size", "queue", "whole", "epoch"
    )
    weights = create_df(spark, [("hot", 1.0), ("rare", 1.0)], WEIGHTS_SCHEMA)
    mixed_rows = plan_mix(docs, weights, budget=2000).documents(docs).collect()

    assert [row.mix_position for row in mixed_rows] == list(
        range(1, len(mixed_rows) + 1)
    )
    assert {row.epoch for row in mixed_rows if row.source == "rare"} == {1, 2, 3}
    assert {(row.size, row.queue, row.whole) for row in mixed_rows} == {("extra",) * 3}
    imbalance = 0
    for row in mixed_rows:
        imbalance += len(words_of(row.text)) * (1 if row.source == "hot" else -1)
        assert abs(imbalance) <= 9

    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repartitioned_rows = (
            plan_mix(docs.repartition(5), weights, budget=2000)
            .documents(docs)
            .collect()
        )
    assert repartitioned_rows == mixed_rows


def test_handles_edge_cases_and_redistributes_excess_budget(spark):
    rows = [
        (1, "B", "one"),
        (1, "B", "one"),
        (2, "a", None),
        (3, "a", " \t\n"),
        (None, "é", "x y z"),
        (5, None, "long " * 50_000),
    ]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    assert_rows(weights, [("B", 5), ("a", 2), ("é", 1), (None, 5)])
    assert_rows(
        plan_mix(docs, weights).report(),
        [
            (1, 1, 1, 3.0, 3),
            (2, 0, 0, 0.0, 0),
            (3, 0, 0, 0.0, 0),
            (None, 2, 2, 6.0, 6),
            (5, 50_000, 50_000, 49_994.0, 0),
        ],
    )


def test_empty_input(spark):
    docs = create_df(spark, [], DOCUMENTS_SCHEMA)
    assert_rows(plan_mix(docs, assign_cyclic_weights(docs, (1,))).report(), [])
