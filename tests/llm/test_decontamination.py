import random
import re

import numpy as np
import pytest

from drawhouse.llm import decontamination, queries
from drawhouse.llm.decontamination import (
    MatchConfig,
    PassageIndex,
    find_leaks,
    leak_report,
    drop_leaked_docs,
)
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_docs_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def points(text: str) -> np.ndarray:
    return np.array(list(map(ord, text)), np.uint32)


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from `passage` to any substring of `text`, using full DP."""
    text_points = points(text)
    positions = np.arange(len(text) + 1)
    costs = np.zeros_like(positions)
    for row, code_point in enumerate(points(passage), 1):
        costs = np.append(
            row, np.minimum(costs[:-1] + (text_points != code_point), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


def apply_char_edits(text: str, num_edits: int, rng: random.Random) -> str:
    # Deliberately corrupt the text to produce synthetic test data.
    characters, edit_templates = list(text), rng.choice(
        [["", "#", "{}#"], [""], ["{}#"]]
    )
    for position in rng.sample(range(len(text)), num_edits):
        characters[position] = rng.choice(edit_templates).format(characters[position])
    return "".join(characters)


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(40, 12, 0.2, 4)])
def test_index_search_matches_brute_force_edit_distance(monkeypatch, matching):
    for name, size in {"_STRETCH": 300, "_HITS": 500, "_BANDS": 50}.items():
        monkeypatch.setattr(decontamination, name, size)
    rng = random.Random(matching.q)
    items = [prose(n, 5 + 2 * n) for n in range(8)] + ["a" * 50]
    passages = [passage for item in items for passage in matching.passages(item)]
    texts = ["", "a" * 200, passages[-2][:20], passages[-2][20:]]
    for n in range(90):
        edited_passage = apply_char_edits(rng.choice(passages), rng.randrange(12), rng)
        texts.append(
            prose(f"before{n}", n % 3 * 9)
            + edited_passage
            + prose(f"after{n}", n % 2 * 9)
        )

    min_edits = {}
    for text_idx, passage_idx, edits in (
        PassageIndex(passages, matching).search(list(map(points, texts))).T
    ):
        min_edits[text_idx, passage_idx] = min(
            edits, min_edits.get((text_idx, passage_idx), edits)
        )
    assert len(min_edits) > 40 and min_edits == {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min_substring_edit_distance(passage, text))
        <= matching.edit_budget(len(passage))
    }


def test_flags_documents_containing_benchmark_passages(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.casefold()))

    items = [
        normalize(row["text"]) for row in read_sample_rows(sample_dir, "benchmark")
    ]
    passages = [passage for item in items for passage in MatchConfig().passages(item)]
    docs = {
        row["doc_id"]: normalize(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    assert_rows(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"),
        [
            (doc_id, any(passage in text for passage in passages))
            for doc_id, text in docs.items()
        ],
    )


def test_handles_edge_case_rows_across_blocks(spark):
    item = prose("item", 60) + " straße"
    other_item = prose("other", 12)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, other_item),
        (3, None),
        (4, ""),
        (5, "ba"),
    ]
    rows = [
        (1, item.upper().replace(" ", ",\n ")),
        (2, prose("long", 100_000) + item[100:230]),
        (None, other_item.replace(" ", " x", 2)),
        *[(3, prose("clean", 200))] * 2,
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "item_id", "leaked_id", "edits"
    )
    leaks = find_leaks(
        docs,
        with_conflicting_columns(create_df(spark, items, ITEMS_SCHEMA), "passage"),
        block_passages=9,
    )
    assert_rows(leaks, [(1, 1, 0), (1, 2, 0), (2, 1, 0), (2, 2, 0), (None, None, 2)])
    clean = [(doc_id, False, 0, None, None) for doc_id in (3, 3, 4, 5)]
    flagged = [(1, True, 2, 1, 0), (2, True, 2, 1, 0), (None, True, 1, None, 2)]
    assert_rows(leak_report(docs, leaks), flagged + clean)
    assert_rows(
        drop_leaked_docs(docs, leaks), [(*row, *["extra"] * 3) for row in rows[3:]]
    )


def test_empty_tables(spark):
    text = prose(1, 30)
    assert_rows(
        find_leaks(create_docs_df(spark, [text]), create_df(spark, [], ITEMS_SCHEMA)),
        [],
    )
    assert_rows(
        find_leaks(
            create_docs_df(spark, []), create_df(spark, [(1, text)], ITEMS_SCHEMA)
        ),
        [],
    )
