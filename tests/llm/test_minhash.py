import random

import numpy as np
import pytest

from drawhouse.llm import minhash, queries
from drawhouse.llm.minhash import (
    OnePermutationHasher,
    MinHashConfig,
    find_near_duplicates,
)
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_matches_statement,
    create_docs_df,
    brute_force_components,
    prose,
    with_conflicting_columns,
    words_of,
)


def brute_force_dedup(texts: list) -> list[tuple]:
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in map(words_of, texts)
    ]

    def is_near_duplicate(a: int, b: int) -> bool:
        return (
            100 * len(shingle_sets[a] & shingle_sets[b])
            >= 75 * len(shingle_sets[a] | shingle_sets[b])
            > 0
        )

    components = brute_force_components(range(len(texts)), is_near_duplicate)
    return [
        (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, (_, min_id) in components.items()
    ]


def apply_word_edits(text: str, n_edits: int, seed) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.text_near_duplicates(spark, sample_dir)
    assert_matches_statement(result, "text_near_duplicates", sample_dir, "documents")


def test_matches_brute_force_with_skewed_clusters_threshold_ties_and_edge_cases(spark):
    base_text = prose("hot", 90)
    long_text = prose("long", 12_000)
    texts = [base_text] * 270 + [apply_word_edits(base_text, 1, n) for n in range(30)]
    texts += [apply_word_edits(prose(n % 8, 120), n % 5, n) for n in range(48)]
    texts += [None, None, "", " \n", "Two words", "two\twords ", "TWO", "É", "é"]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += [long_text, long_text + " end", long_text[:9000]]
    rows = list(enumerate(texts)) + [
        (None, base_text),
        (0, base_text),
        (1, "fewer shingles"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "id", "bucket", "component_id", "kept"
    )
    assert_rows(find_near_duplicates(docs), brute_force_dedup(texts))


def test_links_bucket_members_that_do_not_match_the_representative(spark, monkeypatch):
    monkeypatch.setattr(minhash, "TILE_SHINGLES", 4000)
    hasher = OnePermutationHasher(1)
    common_prefix = prose("common", 70)
    texts = [f"{common_prefix} {prose(n // 3, 30)} end{n}" for n in range(2, 60)]
    shingle_sets = minhash.shingle_sets(
        create_docs_df(spark, texts).toArrow()["text"].combine_chunks(), 5
    )
    signatures = [int(hasher.signature(shingles)[0]) for shingles in shingle_sets]
    texts = [
        text
        for text, signature in zip(texts, signatures)
        if signature == max(signatures)
    ]
    assert len(texts) > 15
    single_bucket_result = find_near_duplicates(
        create_docs_df(spark, texts), MinHashConfig(bands=1, band_bins=1)
    )
    assert_rows(single_bucket_result, brute_force_dedup(texts))


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_signatures_estimate_jaccard_similarity_and_collide_in_a_band(size):
    hasher = OnePermutationHasher(200)
    rng = np.random.default_rng(size)
    unions = rng.integers(1 << 64, size=(400, size), dtype=np.uint64)
    bin_matches = np.array(
        [
            hasher.signature(np.sort(union))
            == hasher.signature(np.sort(union[: size * 3 // 4]))
            for union in unions
        ]
    )
    assert bin_matches.mean() == pytest.approx(0.75, abs=0.02)
    assert bin_matches.reshape(-1, 5, 40).all(axis=1).any(axis=1).all()


def test_empty_input(spark):
    assert_rows(find_near_duplicates(create_docs_df(spark, [])), [])
