import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from drawhouse.llm import queries
from drawhouse.llm.suffix_dedup import remove_repeated_substrings
from drawhouse.llm.suffix_sampling import SuffixSampler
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


def brute_force_dedup(texts: list[str | None], length: int):
    """Yield (byte size, removed spans, remaining bytes) per text by counting every window."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for text, doc_windows in zip(encoded, windows):
        covered = np.zeros(len(text), bool)
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                covered[i : i + length] = True
        runs = re.finditer(b"\x01+", covered.tobytes())
        spans = [{"start": run.start(), "end": run.end()} for run in runs]
        yield len(text), spans, np.frombuffer(text, np.uint8)[~covered].tobytes()


def brute_force_shared_spans(texts: list[str | None], length: int):
    """Yield each text's word spans covered by `length`-word n-grams that also occur in another text."""
    tokenised = [words_of(text) for text in texts]
    windows = [
        [b" ".join(w[i : i + length]) for i in range(len(w) - length + 1)]
        for w in tokenised
    ]
    doc_freqs = Counter(
        window for doc_windows in windows for window in set(doc_windows)
    )
    for words, doc_windows in zip(tokenised, windows):
        covered = np.zeros(len(words), bool)
        for i, window in enumerate(doc_windows):
            if doc_freqs[window] > 1:
                covered[i : i + length] = True
        runs = re.finditer(b"\x01+", covered.tobytes())
        yield [{"start": run.start(), "end": run.end()} for run in runs]


def make_overlapping_texts(length: int) -> list[str]:
    """Build texts from periodic runs and excerpts of one source, sized around the minimum match length."""
    rng = random.Random(length)
    source = prose(0, 12 * length, ["a", "b", "é", "ab"])

    def make_fragment() -> str:
        size = rng.choice([3, length // 2, length - 1, length, length + 1, 2 * length])
        start = rng.randrange(len(source))
        if rng.random() < 0.2:
            return (source[start : start + rng.randint(1, 9)] * size)[:size]
        return source[start : start + size]

    return [
        "".join(make_fragment() for _ in range(rng.randrange(6))) for _ in range(80)
    ]


@pytest.mark.parametrize("length", [13, 400])
def test_matches_brute_force_on_overlapping_texts_and_edge_cases(spark, length):
    frequent_text = prose("hot", length)[: length + 5]
    below_threshold = "0123456789" * length
    at_threshold = prose("edge", length).upper()
    texts = make_overlapping_texts(length) + [
        f"{n}{frequent_text}{n}" for n in range(400)
    ]
    texts += [
        None,
        "",
        "z" * length,
        "y" * (length + 1),
        prose("long", 20_000) + frequent_text,
    ]
    texts += [
        f"{sep}{below_threshold[: length - 1]}{sep}{at_threshold[:length]}{sep}"
        for sep in "<>"
    ]
    rows = (
        list(enumerate(texts)) + [(None, prose("twice", length))] * 2 + [(0, "same id")]
    )
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "row_id", "spans", "kept", "suffixes"
    )
    expected = brute_force_dedup([text for _, text in rows], length)
    assert_rows(
        remove_repeated_substrings(docs, length=length),
        [(doc_id, *dedup_result) for (doc_id, _), dedup_result in zip(rows, expected)],
    )


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    expected = brute_force_dedup([row["text"] for row in docs], 400)
    shared_spans = brute_force_shared_spans([row["text"] for row in docs], 51)
    shared_word_counts = [
        sum(span["end"] - span["start"] for span in spans) for spans in shared_spans
    ]
    assert_rows(
        queries.repeated_passages(spark, sample_dir),
        [
            (
                row["doc_id"],
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
                n,
            )
            for row, (size, spans, remaining), n in zip(
                docs, expected, shared_word_counts
            )
        ],
    )


def test_query_reports_shared_passages_below_removal_threshold(spark, tmp_path):
    below_threshold = prose("a", 50)
    at_threshold = prose("b", 51)
    single_doc_text = prose("c", 55)
    passages = [
        at_threshold,
        at_threshold,
        below_threshold,
        below_threshold,
        f"{single_doc_text} and {single_doc_text}",
        "",
    ]
    texts = [
        f"{prose(n, 80)} <{n} {passage} {n}> {prose(n + 9, 80)}"
        for n, passage in enumerate(passages)
    ]
    create_docs_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = queries.repeated_passages(spark, str(tmp_path))
    assert_rows(
        report.select("doc_id", "n_removed", "n_shared_words"),
        [(0, 0, 51), (1, 0, 51), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 0, 0)],
    )


@pytest.mark.parametrize("words", [1, 6, 51])
def test_shared_passages_match_brute_force_on_overlapping_texts_and_edge_cases(
    spark, words
):
    frequent_text = prose("hot", words + 2)
    single_doc_text = prose("own", 2 * words, ["x", "yz", "qu"])
    texts = make_overlapping_texts(5 * words) + [
        f"{n} {frequent_text} {n}" for n in range(400)
    ]
    texts += [
        None,
        "",
        " \n",
        "z " * 3 * words,
        "y " * words,
        "y " * 3 * words,
        f"{single_doc_text} - {single_doc_text}",
    ]
    texts += [
        frequent_text.upper().replace(" ", "\r\n"),
        f"{prose('long', 20_000)} {frequent_text}",
    ]
    texts += [" ".join(single_doc_text.split()[: words - 1] + ["other"] * words)]
    rows = (
        list(enumerate(texts)) + [(None, prose("twice", words))] * 2 + [(0, "same id")]
    )
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "row_id", "shared", "seed"
    )
    texts = [text for _, text in rows]
    expected = zip(
        rows, brute_force_dedup(texts, 400), brute_force_shared_spans(texts, words)
    )
    assert_rows(
        remove_repeated_substrings(docs, shared_words=words),
        [
            (doc_id, *dedup_result, shared_spans)
            for (doc_id, _), dedup_result, shared_spans in expected
        ],
    )


def test_finds_shared_passages_in_multi_megabyte_partition(spark):
    texts = [f"{prose(n, 30_000)} {n} {prose('all', 51)}" for n in range(40)]
    result = remove_repeated_substrings(
        create_docs_df(spark, texts).coalesce(1), shared_words=51
    )
    assert_rows(
        result.select("shared"), [([{"start": 30_001, "end": 30_052}],)] * len(texts)
    )


def test_words_that_differ_in_any_byte_are_not_shared(spark):
    words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
        for char in "b\0"
    ]
    result = remove_repeated_substrings(
        create_docs_df(spark, [*words, words[-1].upper()]), shared_words=1
    )
    assert_rows(result.where("size(shared) > 0").select("doc_id"), [(799,), (800,)])


def test_shared_passages_may_contain_invalid_utf8(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "concat(id, string(X'20FF20C3')) AS text"
    )
    shared_spans = [{"start": 1, "end": 3}]
    result = remove_repeated_substrings(docs, shared_words=2).select("doc_id", "shared")
    assert_rows(result, [(0, shared_spans), (1, shared_spans)])


@pytest.mark.parametrize("texts", [[], [None, ""], ["too short"] * 2])
def test_empty_or_short_texts_have_no_shared_passages(spark, texts):
    result = remove_repeated_substrings(create_docs_df(spark, texts), shared_words=51)
    assert_rows(result.select("shared"), [([],)] * len(texts))


@pytest.mark.parametrize("length", [2, 7, 400])
def test_every_window_belongs_to_exactly_one_suffix(length):
    text = (prose(1, 15_000) + "ab" * 300).encode()
    (suffixes,) = SuffixSampler(length).suffixes([text]).to_pylist()
    starts = [
        suffix["anchor"] - offset
        for suffix in suffixes
        for offset in range(suffix["farthest"], suffix["nearest"] - 1, -1)
    ]
    assert starts == list(range(len(text) - length + 1))


def test_empty_input(spark):
    assert_rows(remove_repeated_substrings(create_docs_df(spark, [])), [])
