import math
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from drawhouse.llm import language_model, queries
from drawhouse.llm.arrays import split_words
from drawhouse.llm.attention import Architecture, AttentionModel, Turns
from drawhouse.llm.language_model import fit_language_model, score_texts
from drawhouse.llm.subwords import SubwordEncoder, eos_token_id, read_vocabulary
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_docs_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    words_of,
)

END_TOKEN_ID = 6


def compute_baseline_scores(train_texts: list, texts: list) -> list[tuple]:
    """Return (token count, in-vocabulary count, training token count, add-one unigram score) per text."""
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    total, results = counts.total(), []
    for text in texts:
        freqs = [counts[token] for token in [*words_of(text), None]]
        score = sum(
            math.log10((freq + 1) / (total + len(counts) + 1)) for freq in freqs
        )
        results.append((len(freqs), sum(freq > 0 for freq in freqs), total, score))
    return results


@pytest.fixture
def network() -> AttentionModel:
    """Return a model with random float64 weights and a vocabulary of six subwords plus EOS."""
    model = AttentionModel.untrained(
        np.array([9, 4, 4, 1, 0, 0, 2]), Architecture(4, 5, 6, 4)
    )
    return replace(
        model, weights=np.random.default_rng(1).normal(0, 0.5, model.weights.shape)
    )


def negative_log_likelihood(
    network: AttentionModel, context: list[int], target: int
) -> float:
    """Return -ln p(target | context), computed without batching or masking."""
    w_query, w_key, w_value, w_up, w_down = np.split(
        network.weights[13:], [4, 8, 12, 17]
    )
    embeddings = network.weights[context]
    attention = np.exp(
        embeddings @ w_key @ (embeddings[-1] @ w_query)
        - 0.4 * np.arange(len(context))[::-1]
    )
    residual = embeddings[-1] + attention / attention.sum() @ embeddings @ w_value
    hidden_state = residual + np.maximum(w_up @ residual, 0) @ w_down
    tree = network.tree
    path = slice(tree.starts[target], tree.starts[target] + tree.depths[target])
    logits = (
        network.weights[7 + tree.nodes[path]] @ hidden_state
        + tree.biases[tree.nodes[path]]
    )
    return np.log1p(np.exp(-tree.signs[path] * logits)).sum()


def test_next_token_probabilities_sum_to_one(network):
    probabilities = [
        math.exp(-negative_log_likelihood(network, [END_TOKEN_ID, 2, 0], target))
        for target in range(7)
    ]
    assert sum(probabilities) == pytest.approx(1)


def test_windows_score_each_token_once_from_preceding_tokens_in_same_text(network):
    rng = np.random.default_rng(2)
    texts = [
        [*rng.integers(END_TOKEN_ID, size=size).tolist(), END_TOKEN_ID]
        for size in (0, 4, 5, 6, 9, 10, 400)
    ]
    expected = []
    for text in texts:
        starts = [max(0, (i - 2) // 4 * 4) for i in range(len(text))]
        contexts = [
            [END_TOKEN_ID, *text][start : i + 1] for i, start in enumerate(starts)
        ]
        expected.append(
            -sum(
                negative_log_likelihood(network, *pair) for pair in zip(contexts, text)
            )
        )
    actual = network.log10_probabilities(
        np.concatenate(texts), np.array(list(map(len, texts)))
    )
    assert actual * math.log(10) == pytest.approx(expected)


def test_gradient_matches_finite_differences(network):
    ids = np.array([0, 3, 1, 5, 2, 2, 4, 0, END_TOKEN_ID, 1, END_TOKEN_ID])
    sizes = np.array([9, 2])
    (windows,) = network.batches(ids, sizes)
    rows, gradient = network.gradient(windows)
    assert rows.tolist() == list(range(len(network.weights)))
    base_score = network.log10_probabilities(ids, sizes).sum()
    for index in np.ndindex(gradient.shape):
        perturbed_weights = network.weights.copy()
        perturbed_weights[index] += 1e-7
        perturbed_score = (
            replace(network, weights=perturbed_weights)
            .log10_probabilities(ids, sizes)
            .sum()
        )
        assert (base_score - perturbed_score) * math.log(10) / 1e-7 == pytest.approx(
            gradient[index], abs=1e-4
        )


@pytest.mark.parametrize("size", [2, 3, 64, 1000])
def test_tree_branches_match_target_paths_and_untrained_model_matches_unigram(size):
    rng = np.random.default_rng(size)
    counts = rng.zipf(1.5, size).clip(max=10**6) - 1
    ids = rng.integers(size, size=700)
    model = AttentionModel.untrained(counts, Architecture())
    tree, sizes = model.tree, np.array([len(ids)])
    (windows,) = model.batches(ids, sizes)
    branches = Turns.of(windows, tree)

    positions = np.concatenate([branches.places[:level] for level in branches.levels])
    actual = zip(
        positions,
        branches.nodes.repeat(branches.uses),
        branches.signs.repeat(branches.uses),
    )
    expected = [
        (position, tree.nodes[branch], tree.signs[branch])
        for position, target in zip(np.flatnonzero(windows.is_scored), ids)
        for branch in range(
            tree.starts[target], tree.starts[target] + tree.depths[target]
        )
    ]
    assert sorted(actual) == sorted(expected)
    unigram_score = np.log10((counts[ids] + 1) / (counts + 1).sum()).sum()
    assert model.log10_probabilities(ids, sizes) == pytest.approx(
        [unigram_score], rel=1e-5
    )
    rows, _ = model.gradient(windows)
    assert (np.diff(rows) > 0).all()


def test_subword_encoding_round_trips_words():
    vocabulary = read_vocabulary()
    tokens = {rank: token for token, rank in vocabulary.items()} | {
        eos_token_id(vocabulary): b"\n"
    }
    texts = ["Two\tWORDS,  two", None, " ", "É😀 x  ", "w" * 1000]
    ids, sizes = SubwordEncoder(vocabulary).encode(split_words(pa.array(texts)))
    decoded = [
        b"".join(tokens[token_id] for token_id in sequence)
        for sequence in np.split(ids, sizes.cumsum()[:-1])
    ]
    assert decoded == [
        b"".join(b" " + word for word in words_of(text)) + b"\n" for text in texts
    ]


def test_query_matches_python_unigram_baseline(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    held_out = [zlib.crc32(b"%d" % row["doc_id"]) % 7 == 2 for row in docs]
    train_texts = [
        row["text"] for row, is_held_out in zip(docs, held_out) if not is_held_out
    ]
    expected = compute_baseline_scores(train_texts, [row["text"] for row in docs])
    result = queries.language_model_scores(spark, sample_dir)
    assert_rows(
        result.where("score < 0 AND score > -6 * n_subwords").drop(
            "score", "n_subwords"
        ),
        [
            (row["doc_id"], is_held_out, *baseline)
            for row, is_held_out, baseline in zip(docs, held_out, expected)
        ],
    )


def test_learns_word_order_and_scores_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 8)
    cycle = "one two three four five six seven".split()
    train_texts = [
        " ".join((cycle * 40)[n % 7 :]) + " " + prose(n, 3) for n in range(300)
    ] + [None]
    model = fit_language_model(
        with_conflicting_columns(create_docs_df(spark, train_texts), "lot", "word")
    )

    forward = " ".join(cycle * 3)
    backward = " ".join(cycle[::-1] * 3)
    rows = [
        (1, forward),
        (1, forward),
        (2, backward),
        (None, "ONE new"),
        (3, None),
        (4, ""),
    ]
    rows.append((5, prose("long", 60_000)))
    result = score_texts(
        with_conflicting_columns(
            create_df(spark, rows, DOCS_SCHEMA), "row_id", "score"
        ),
        model,
    )
    expected = compute_baseline_scores(train_texts, [text for _, text in rows])
    assert_rows(
        result.drop("score", "n_subwords"),
        [
            (row[0], n_tokens, n_known, score)
            for row, (n_tokens, n_known, _, score) in zip(rows, expected)
        ],
    )
    scores = {row.doc_id: row.score for row in result.collect()}
    assert scores[1] > scores[2] + 20 and scores[3] == pytest.approx(scores[4])


def test_every_training_text_updates_weights(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_SHARD_SUBWORDS", 150)
    vocabulary = read_vocabulary()
    words = [token for token in vocabulary if re.fullmatch(rb" [a-z]{7}", token)][:300]
    model = fit_language_model(
        create_docs_df(spark, [2 * word.decode() for word in words])
    )
    tree = model.network.tree
    vocab_size = eos_token_id(vocabulary) + 1
    ids = np.array([vocabulary[word] for word in words])
    leaf_parents = tree.nodes[tree.starts[ids] + tree.depths[ids] - 1]
    assert model.network.weights[vocab_size + leaf_parents].any(axis=1).all()


def test_empty_input(spark):
    model = fit_language_model(create_docs_df(spark, []))
    assert_rows(score_texts(create_docs_df(spark, []), model), [])
    (row,) = score_texts(create_docs_df(spark, ["word"]), model).collect()
    assert row[:5] == (0, 2, 0, 0.0, 2) and row.score == pytest.approx(
        -2 * 4.7, abs=0.01
    )
