import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from drawhouse.sources.scratch import stage
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import prose, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ("score", "kept", "whole", "leaked_id", "secrets", "document")
BENCHMARK_TEXT = prose("item", 40)


def make_document(doc_id, text, source="web") -> tuple:
    return doc_id, text, None, source, None if text is None else len(text)


# Deliberately corrupted text and a credential, both synthetic test data.
LOW_QUALITY_DOCS = [
    make_document(n, prose(n, 150).upper().replace(" ", "### ")) for n in range(40)
]
SECRET_TEXT_TEMPLATE = prose("secret", 150) + " password: {}"

CLEAN_DOCS = [
    make_document(n, prose(n, 150), ("web", "books", None)[n % 3])
    for n in range(40, 100)
]
CLEAN_DOCS += [
    make_document(None, prose("no id", 150)),
    make_document(100, prose("long", 30_000)),
]


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    tables = {
        "labels": create_df(
            spark, [(n, int(n >= 40)) for n in range(100)], "doc_id long, quality int"
        ),
        "benchmark": create_df(
            spark, [(0, BENCHMARK_TEXT)], "item_id long, text string"
        ),
        "documents": create_df(spark, [], DOCUMENTS_SCHEMA),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, data_dir):
    secret_doc, redacted_doc = (
        make_document(200, SECRET_TEXT_TEMPLATE.format(password))
        for password in ("hunter22", "[SECRET]")
    )
    leaked_doc = make_document(201, f"{prose('leak', 150)} {BENCHMARK_TEXT}")
    duplicates = [
        CLEAN_DOCS[0],
        make_document(202, CLEAN_DOCS[1][1]),
        make_document(203, CLEAN_DOCS[2][1] + " more"),
    ]
    empty_docs = [make_document(204, None), make_document(205, "")]
    expected = [
        [*CLEAN_DOCS, secret_doc, leaked_doc, *duplicates],
        [*CLEAN_DOCS, secret_doc, leaked_doc],
        [*CLEAN_DOCS, secret_doc],
        [*CLEAN_DOCS, redacted_doc],
    ]
    docs = with_conflicting_columns(
        create_df(spark, expected[0] + LOW_QUALITY_DOCS + empty_docs, DOCUMENTS_SCHEMA),
        *CONFLICTING_COLUMNS,
    )
    input_dtypes = docs.dtypes
    for (_, run_stage), expected_rows in zip(corpus_pipeline.STAGES, expected):
        docs = stage(run_stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        assert_rows(
            docs,
            [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected_rows],
        )

    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert [row.mix_position for row in mixed] == list(range(1, len(mixed) + 1))
    assert {row[:5] for row in mixed} <= set(expected[-1])
    assert {row.epoch for row in mixed if row.source == "books"} == {1, 2, 3}


def test_empty_input_produces_empty_mix(spark, data_dir):
    mixed = corpus_pipeline.run(spark, data_dir)
    assert mixed.columns[5:] == ["epoch", "mix_position"] and mixed.count() == 0
