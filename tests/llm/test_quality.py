import zlib
from statistics import mean

from drawhouse.llm import queries
from drawhouse.llm.quality import fit_quality, score_quality
from drawhouse.llm.sampling import sample_per_label
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_docs_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, word_qtty: int) -> str:
    # Synthetic test data, deliberately corrupted.
    return prose(seed, word_qtty).upper().replace(" ", "$$$ ")


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    result = queries.quality_scores(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    rows = result.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert mean(row.predicted == labels[row.doc_id] for row in held_out_rows) > 0.95
    assert mean((row.score - labels[row.doc_id]) ** 2 for row in held_out_rows) < 0.04


def test_handles_edge_case_labels_and_texts(spark):
    docs = create_docs_df(
        spark, [(prose if n % 2 else junk)(n, 150) for n in range(120)] + [None, ""]
    )
    edge_case_labels = [
        (None, 1),
        (0, None),
        (0, 1),
        (2, 7),
        (120, 1),
        (121, 1),
        (999, 0),
    ]
    labels = create_df(
        spark, [(n, n % 2) for n in range(120)] * 2 + edge_case_labels, LABELS_SCHEMA
    )
    model = fit_quality(
        with_conflicting_columns(docs, "label", "quality"), labels, sample_docs=50
    )

    clean_text = prose("new", 100)
    mostly_junk = prose("start", 400) + junk("end", 100_000)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, mostly_junk),
        (3, None),
        (4, ""),
    ]
    scored_df = score_quality(
        with_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA), "score", "label"),
        model,
    )
    assert scored_df.columns == ["doc_id", "text", "score", "label"]
    scores = [row.score for row in scored_df.collect()]
    assert scores[0] == scores[1] == scores[2] > 0.8 and 0 < scores[3] < 0.2
    assert scores[4:] == [0, 0]


def test_boilerplate_from_negative_examples_does_not_cause_false_negative(spark):
    boilerplate = prose("notice", 100)
    texts = [
        prose(n, 150) if n % 2 else f"{boilerplate}.\n{junk(n, 600)}"
        for n in range(400)
    ]
    labels = create_df(spark, [(n, n % 2) for n in range(400)], LABELS_SCHEMA)
    model = fit_quality(create_docs_df(spark, texts), labels)
    assert (
        score_quality(create_docs_df(spark, [f"{boilerplate}. {prose(0, 50)}"]), model)
        .first()
        .score
        > 0.5
    )


def test_model_fitted_without_labels_returns_neutral_score(spark):
    model = fit_quality(create_docs_df(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert_rows(score_quality(create_docs_df(spark, ["any"]), model), [(0, "any", 0.5)])
    assert_rows(score_quality(create_docs_df(spark, []), model), [])


def test_model_fitted_on_only_positive_labels_accepts_similar_text(spark):
    docs = create_docs_df(spark, [prose(n, 30) for n in range(12)])
    model = fit_quality(
        docs, create_df(spark, [(n, 1) for n in range(9)], LABELS_SCHEMA)
    )
    assert all(row.score > 0.5 for row in score_quality(docs, model).collect())


def test_sample_size_is_capped_per_label(spark):
    labelled_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 7, 'rare', 'hot') AS label"
    )
    counts_df = sample_per_label(labelled_df, 40).groupBy("label", "weight").count()
    assert_rows(counts_df, [("hot", 2993 / 40, 40), ("rare", 1.0, 7)])
