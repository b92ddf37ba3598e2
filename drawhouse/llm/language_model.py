"""Score texts by their likelihood under language models fitted to a training corpus.

Two models are fitted. The baseline is a word unigram model whose counts stay in a DataFrame. The
attention model is initialized from subword counts and trained for one epoch, split into phases. In
each phase, tasks train model replicas on their own shards, and Spark averages the weights.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from drawhouse.llm.arrays import split_words, split_text_batches
from drawhouse.llm.attention import Architecture, AttentionModel
from drawhouse.llm.sampling import uniform_hash
from drawhouse.llm.subwords import SubwordEncoder, eos_token_id, read_vocabulary
from drawhouse.operators.frames import project, repartition_for_compute, aggregate_by
from drawhouse.operators.skew import salted_join
from drawhouse.sources.scratch import stage_step

_SHARD_SUBWORDS = 1_000_000

# Limits on the common-word lookup table sent to tasks: number of words and bytes per word.
COMMON_WORDS = 300_000
_COMMON_WORD_BYTES = 32


@dataclass(frozen=True)
class CorpusModel:
    """Result of `fit_language_model`: word counts (`word`, `uses`), totals and the network."""

    word_counts: DataFrame
    text_qtty: int
    token_qtty: int
    distinct_qtty: int
    vocabulary: dict[bytes, int]
    network: AttentionModel


def fit_language_model(
    docs: DataFrame,
    *,
    vocabulary_path: str | None = None,
    architecture: Architecture = Architecture(),
    phases: int = 3,
) -> CorpusModel:
    """Fit both models on the `text` column, splitting on ASCII whitespace and lowercasing A-Z.

    Word and subword counts cover all rows, including duplicates. Gradient descent processes every
    subword of every distinct text once, regardless of corpus size. Each of the `phases` is twice as
    long as the previous one. Null texts are treated as empty, and an empty input produces a uniform
    distribution over subwords.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    texts = project(docs, text="coalesce(text, '')")
    word_counts = stage_step(_count_words(texts))
    num_texts = texts.count()
    num_words, num_distinct_words = word_counts.selectExpr(
        "coalesce(sum(uses), 0)", "count(*)"
    ).first()
    subword_counts = _count_subwords(word_counts, vocabulary)
    subword_counts[-1] = num_texts
    network = AttentionModel.untrained(subword_counts, architecture)

    num_subwords = max(1, int(subword_counts.sum()))
    hashed_texts = project(texts, "text", lot=uniform_hash("text"))
    for phase in range(phases):
        low, high = ((2**step - 1) / (2**phases - 1) for step in (phase, phase + 1))
        num_shards = math.ceil(num_subwords * (high - low) / _SHARD_SUBWORDS)
        phase_texts = hashed_texts.where(
            f"lot >= {low!r}D AND lot < {high!r}D"
        ).distinct()
        network = _train(network, phase_texts, num_shards, vocabulary)
    num_distinct_eos = min(num_texts, 1)
    return CorpusModel(
        word_counts,
        num_texts,
        num_words + num_texts,
        num_distinct_words + num_distinct_eos,
        vocabulary,
        network,
    )


def score_texts(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Compute the log10 probability of each row's full `text`, followed by an EOS token.

    Returns `doc_id`, `n_tokens` (words plus EOS), `n_known` (tokens seen in training), `base_score`
    (the unigram score with add-one smoothing), and the attention model's `n_subwords` and `score`.
    A null or empty text is scored as EOS alone. Every row is scored regardless of its id, and
    identical texts get the same scores. An empty input produces an empty result, and other columns
    are ignored.
    """
    scored = stage_step(_score_map_side(docs, model))
    rare_words = project(scored, "row_id", word="explode(rare_words)")
    rare_counts = salted_join(
        rare_words, model.word_counts, ["word"], spread_by="row_id"
    )
    rare_stats = aggregate_by(
        rare_counts, "row_id", rare_known="count(*)", rare_logs="sum(log10(uses + 1))"
    )

    eos_log_count = math.log10(model.text_qtty + 1)
    log_denominator = math.log10(model.token_qtty + model.distinct_qtty + 1)
    log_numerator_expr = f"common_logs + coalesce(rare_logs, 0) + {eos_log_count!r}D"
    return scored.join(rare_stats, "row_id", "left").selectExpr(
        "doc_id",
        "n_tokens",
        f"common_known + coalesce(rare_known, 0) + {min(model.text_qtty, 1)} AS n_known",
        f"{log_numerator_expr} - n_tokens * {log_denominator!r}D AS base_score",
        "n_subwords",
        "score",
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches):
        for batch in split_text_batches(batches):
            words = split_words(batch["text"])
            yield pa.record_batch(
                {"word": words.spellings, "uses": np.bincount(words.indices)}
            )

    return aggregate_by(
        texts.mapInArrow(count_partition, "word string, uses long"),
        "word",
        uses="sum(uses)",
    )


def _count_subwords(word_counts: DataFrame, vocabulary: dict[bytes, int]) -> np.ndarray:
    vocab_size = eos_token_id(vocabulary) + 1

    def count_partition(batches):
        encoder = None
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            encoder = encoder or SubwordEncoder(vocabulary)
            subword_ids, lengths = encoder.spell(batch["word"])
            np.add.at(totals, subword_ids, np.repeat(batch["uses"].to_numpy(), lengths))
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    partial_counts = word_counts.mapInArrow(count_partition, "id long, uses long")
    count_table = aggregate_by(partial_counts, "id", uses="sum(uses)").toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[count_table["id"].to_numpy()] = count_table["uses"].to_numpy()
    return counts


def _train(
    network: AttentionModel,
    texts: DataFrame,
    num_shards: int,
    vocabulary: dict[bytes, int],
) -> AttentionModel:
    """Train one replica per shard and average each weight row over the replicas that updated it."""
    width = network.architecture.width

    def train_shard(shard):
        words = split_words(shard.sort_by("lot")["text"].combine_chunks())
        weights = network.trained(*SubwordEncoder(vocabulary).encode(words)).weights
        updated_rows = np.flatnonzero((weights != network.weights).any(axis=1))
        values = pa.array(list(weights[updated_rows]), pa.list_(pa.float32()))
        return pa.table({"row_nbr": updated_rows, "weights": values})

    shards = repartition_for_compute(
        project(texts, "*", shard=f"pmod(xxhash64(lot), {num_shards})"), "shard"
    )
    replica_weights = shards.groupBy("shard").applyInArrow(
        train_shard, "row_nbr long, weights array<float>"
    )
    avg_exprs = ", ".join(f"avg(weights[{column}])" for column in range(width))
    updates = aggregate_by(
        replica_weights, "row_nbr", weights=f"array({avg_exprs})"
    ).toArrow()
    weights = network.weights.copy()
    avg_weights = updates["weights"].combine_chunks().flatten().to_numpy()
    weights[updates["row_nbr"].to_numpy()] = avg_weights.reshape(-1, width)
    return replace(network, weights=weights)


def _select_common_words(word_counts: DataFrame) -> pa.Table:
    """Collect the most frequent short words and their counts.

    The minimum count is the lowest power of two that selects at most `COMMON_WORDS` words.
    """
    short_words = word_counts.where(f"octet_length(word) <= {_COMMON_WORD_BYTES}")
    bucketed = project(short_words, "*", grade="length(bin(uses))")
    histogram = sorted(
        aggregate_by(bucketed, "grade", words="count(*)").collect(), reverse=True
    )
    cumulative_counts = np.cumsum([num_words for _, num_words in histogram])
    selected_buckets = [
        bucket
        for (bucket, _), total in zip(histogram, cumulative_counts)
        if total <= COMMON_WORDS
    ]
    return (
        bucketed.where(f"grade >= {min(selected_buckets, default=65)}")
        .select("word", "uses")
        .toArrow()
    )


def _score_map_side(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Compute the network score and the baseline terms, except `rare_words`, without a shuffle."""
    network = model.network
    vocabulary = model.vocabulary
    common_counts = _select_common_words(model.word_counts)
    common_words = common_counts["word"].combine_chunks()
    common_log_counts = np.append(np.log10(common_counts["uses"].to_numpy() + 1), 0.0)

    def score_partition(batches):
        encoder = None
        for batch in split_text_batches(batches):
            encoder = encoder or SubwordEncoder(vocabulary)
            words = split_words(batch["text"])
            subword_ids, lengths = encoder.encode(words)
            lookup_indices = (
                pc.index_in(words.spellings, common_words).fill_null(-1).to_numpy()
            )
            log_counts = common_log_counts[lookup_indices][words.indices]
            rare_positions = np.flatnonzero(log_counts == 0)
            rare_offsets = np.searchsorted(rare_positions, words.offsets)
            num_words = np.diff(words.offsets)
            row_indices = np.repeat(np.arange(len(batch)), num_words)
            rare_words = words.spellings.take(words.indices[rare_positions])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": num_words + 1,
                    "common_known": num_words - np.diff(rare_offsets),
                    "common_logs": np.bincount(
                        row_indices, log_counts, len(batch)
                    ).astype(float),
                    "rare_words": pa.ListArray.from_arrays(rare_offsets, rare_words),
                    "n_subwords": lengths,
                    "score": network.log10_probabilities(subword_ids, lengths),
                }
            )

    texts = project(docs, "doc_id", text="coalesce(text, '')")
    schema = f"""doc_id {dict(texts.dtypes)["doc_id"]}, n_tokens long, common_known long,
        common_logs double, rare_words array<string>, n_subwords long, score double"""
    return project(
        texts.mapInArrow(score_partition, schema),
        "*",
        row_id="monotonically_increasing_id()",
    )
