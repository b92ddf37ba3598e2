"""All credentials in this file are fake test values."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from drawhouse.llm import queries
from drawhouse.llm.secrets import mask_secrets, max_window_entropy, scan_secrets
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_no_python_udfs,
    create_docs_df,
    read_sample_rows,
    with_conflicting_columns,
)

HEX_SECRET = "9f3c07be51d2a86e4b0c7f19"
HIGH_ENTROPY_SECRET = "q7Zp2LxV9mKc4RtB8wNd5HjY"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_pattern_spans(text: str | None, whole_match: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts, **options) -> list[list[tuple]]:
    rows = scan_secrets(create_docs_df(spark, texts), **options).collect()
    return [list(map(tuple, row.secrets)) for row in rows]


def test_query_matches_python_regex_reference(spark, sample_dir, capsys):
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        spans = find_pattern_spans(row["text"], whole_match=True)
        kind_counts = Counter(kind for kind, _, _ in spans)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                kind_counts["assign"],
                kind_counts["access"],
                kind_counts["hex"],
                digest,
            )
        )
    result = queries.secret_findings(spark, sample_dir)
    assert_rows(result.drop("spans"), expected)
    assert "Exchange" not in assert_no_python_udfs(result, capsys)


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    docs = create_docs_df(spark, [f"😀 Token = '{HEX_SECRET}' passwd=short"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.secret_findings(spark, str(tmp_path)).collect()
    pattern_spans = "assign:2:35,hex:11:35"
    assert row[1:] == (
        1,
        0,
        1,
        hashlib.sha256(pattern_spans.encode()).hexdigest(),
        f"{pattern_spans},entropy:11:35",
    )


def test_offsets_count_code_points_in_fuzzed_text(spark):
    parts = ["token", "Api_Key", "paſſwd", ": ", "=", '"', " ", "\n", "é", "😀"]
    parts += ["AKIA", "Z9" * 4, "abc", HEX_SECRET[:12], "secret: token: "]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(300)] + [
        None
    ]
    for text, spans in zip(texts, collect_secret_spans(spark, texts)):
        assert [span for span in spans if span[0] != "entropy"] == find_pattern_spans(
            text
        )


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    rng = random.Random(1)
    alphabets = ["a", "ab", string.hexdigits, string.ascii_letters + "+/_-="] * 10
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 90))) for alphabet in alphabets
    ]
    actual = (
        create_docs_df(spark, [*texts, "short"])
        .select(max_window_entropy(col("text"), 20))
        .collect()
    )
    expected = [max(entropy(t[i : i + 20]) for i in range(len(t) - 19)) for t in texts]
    assert [bits for (bits,) in actual] == pytest.approx([*expected, None], abs=1e-6)


def test_detects_high_entropy_strings_unless_allow_listed(spark):
    secret_texts = [
        HIGH_ENTROPY_SECRET,
        HEX_SECRET.upper(),
        "z" * 50 + HIGH_ENTROPY_SECRET + "z" * 50,
        "k3v9x2m7q5z8w4j6h1b0t==",
    ]
    benign_texts = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "org/docs/v2/quick-fix-by-2024",
        "3f2504e0-4f89-41d3-9a0c-b7c5e82c3361",
        "sha512-" + HIGH_ENTROPY_SECRET,
        HIGH_ENTROPY_SECRET + "EXAMPLE",
        "k1" * 30,
    ]
    expected = [[("entropy", 0, len(text))] for text in secret_texts] + [[]] * len(
        benign_texts
    )
    assert collect_secret_spans(spark, secret_texts + benign_texts) == expected
    assert collect_secret_spans(
        spark, [HIGH_ENTROPY_SECRET, HEX_SECRET], allow_list=["^q7", "^9f"]
    ) == [[], [("hex", 0, 24)]]


def test_masking_merges_spans_and_preserves_other_content(spark):
    line = f"😀 token = '{HEX_SECRET}.x', {HIGH_ENTROPY_SECRET}\n"
    cases = [
        (None, None),
        ("", ""),
        ("nothing here", "nothing here"),
        (HEX_SECRET, "[SECRET]"),
        (HEX_SECRET, "[SECRET]"),
        (line * 3000, "😀 token = '[SECRET]', [SECRET]\n" * 3000),
        ("ab_" * 100_000, "ab_" * 100_000),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [(None, text) for text, _ in cases], DOCS_SCHEMA),
        "secrets",
        "x",
    )
    assert_rows(
        mask_secrets(docs), [(None, masked, "extra", "extra") for _, masked in cases]
    )
    assert scan_secrets(docs).columns == docs.columns


def test_empty_input(spark):
    assert collect_secret_spans(spark, []) == []
