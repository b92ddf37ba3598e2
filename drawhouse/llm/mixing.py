"""Mix corpus sources to target weights using weighted fair queueing.

Each source is a queue of documents in pseudo-random order, reshuffled every epoch. A document's
virtual finish time is its source's cumulative word count up to and including that document,
divided by the source's target. Sorting by finish time interleaves the queues so that every prefix
of the mix has the target proportions. The mix is truncated at the word budget.

Both running totals are computed over range partitions, so a skewed source spans many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least

from drawhouse.functions.literals import literal_list
from drawhouse.operators.frames import scalar_aggregate, project, aggregate_by
from drawhouse.operators.ordering import order_by_range
from drawhouse.operators.skew import salted_join
from drawhouse.sources.scratch import materialize, materialize_with_metrics

_WORD_COUNT_EXPR = r"bigint(regexp_count(coalesce(text, ''), r'[^\x20\x09-\x0D]+'))"

# Structs compare equal even when a field is null, which makes these join keys null-safe.
_DOCUMENT_KEY = "struct(doc_id, source, xxhash64(text) AS text_hash)"
_SOURCE_KEY = "struct(source)"


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by `plan_mix`. Contains no document text."""

    sized: DataFrame
    picks: DataFrame

    def report(self) -> DataFrame:
        """Return each doc_id's `size`, words `taken`, and source's `source_size` and `target`."""
        sampled_words = aggregate_by(self.picks, "document", taken="sum(size)")
        return project(
            self.sized.join(sampled_words, "document", "left"),
            "document.doc_id",
            "size",
            "source_size",
            "target",
            taken="coalesce(taken, 0)",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the selected rows, once per `epoch`, ordered by 1-based `mix_position`."""
        packed = project(
            docs, document=_DOCUMENT_KEY, whole="struct(*)"
        ).dropDuplicates(["document"])
        selected = packed.join(self.picks, "document").orderBy("mix_position")
        added_cols = ("epoch", "mix_position")
        input_cols = [name for name in docs.columns if name.lower() not in added_cols]
        return selected.select(
            *(col("whole")[name].alias(name) for name in input_cols), *added_cols
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    sources = project(docs, "source", is_unnamed="source IS NULL").distinct()
    numbered = order_by_range(sources, "is_unnamed", "source").numbered("place")
    return project(
        numbered,
        "source",
        weight=f"array({literal_list(cycle)})[(place - 1) % {len(cycle)}]",
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents (`doc_id`, `source`, `text`) totalling at most `budget` words.

    The budget defaults to the corpus word count and is split across sources by their `weight` in
    `weights`. Each target is capped at `max_epochs` times the source size, and the excess is
    redistributed to the other sources. Each source's contribution differs from its target by less
    than one document. The result is deterministic for the same rows and seed.

    Null sources and ids are treated as ordinary values. Sources without a positive weight, null
    texts and texts without words contribute nothing. Long texts are never truncated. Rows are
    deduplicated on id, source and text, and ties in finish time are broken by source. Empty input
    gives an empty mix. Other columns pass through; `epoch` and `mix_position` are overwritten.
    """
    doc_sizes = project(
        docs, document=_DOCUMENT_KEY, queue=_SOURCE_KEY, size=_WORD_COUNT_EXPR
    ).distinct()
    doc_sizes, metrics = materialize_with_metrics(
        doc_sizes, words="coalesce(sum(size), 0)"
    )
    budget = metrics["words"] if budget is None else budget
    sources = aggregate_by(
        doc_sizes, "queue", source_size="sum(size)", row_qtty="count(*)"
    )
    targets = materialize(_allocate_targets(sources, weights, budget, max_epochs))
    with_targets = materialize(
        salted_join(doc_sizes, targets, ["queue"], spread_by="document", counts=targets)
    )

    epoch_expr = (
        f"explode(sequence(1, least(int(ceil(target / source_size)), {max_epochs})))"
    )
    candidates = project(
        with_targets.where("size > 0 AND target > 0"), "*", epoch=epoch_expr
    )
    with_sort_key = candidates.selectExpr(
        "document",
        "queue",
        "size",
        "target",
        "epoch",
        f"xxhash64({seed}, epoch, document) AS lot",
    )
    queued = order_by_range(
        with_sort_key, "queue", "epoch", "lot", "document"
    ).with_preceding(by=["queue"], sums={"queued": "size"})
    with_finish_time = queued.where("queued < target").selectExpr(
        "document", "queue", "size", "epoch", "(queued + size) / target AS finish"
    )
    interleaved = order_by_range(with_finish_time, "finish", "queue").with_preceding(
        sums={"spent": "size", "earlier": "1L"}
    )
    selected = interleaved.where(f"spent + size <= {budget}")
    return MixPlan(
        with_targets,
        project(selected, "document", "size", "epoch", mix_position="earlier + 1"),
    )


def _allocate_targets(
    sources: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Add each source's `target` by water-filling: min(weight * water level, capacity).

    Sources saturate in order of capacity per unit weight. Assuming the first k are saturated, the
    remaining budget implies a level for the others. The true level is the maximum over all k.
    """
    positive_weights = project(
        weights.where("weight > 0"), queue=_SOURCE_KEY, weight="double(weight)"
    )
    weighted = sources.join(
        aggregate_by(positive_weights, "queue", weight="max(weight)"), "queue"
    )
    capacity_expr = f"source_size * {max_epochs}"
    capacities = project(
        weighted,
        "queue",
        "weight",
        most=capacity_expr,
        ratio=f"{capacity_expr} / weight",
    )
    ordered = order_by_range(capacities, "ratio", "queue")
    cumulative = ordered.with_preceding(sums={"given": "most", "served": "weight"})
    cumulative = cumulative.withColumn(
        "all_weights", scalar_aggregate(ordered.rows, "sum(weight)")
    )
    level = scalar_aggregate(
        cumulative, f"max(({budget} - given) / greatest(all_weights - served, weight))"
    )
    targets = ordered.rows.select(
        "queue", least("most", level * col("weight")).alias("target")
    )
    return sources.join(targets, "queue", "left").fillna({"target": 0.0})
