import zlib
from statistics import mean

from drawhouse.llm import queries
from drawhouse.llm.language_id import fit_languages, identify_languages
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    create_docs_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"

# Syllables for two synthetic languages; the second uses both Latin and Cyrillic scripts.
ASCII_SYLLABLES = "ba ne ti ro su ka".split()
LATIN = "zdra vlo šče jug".split()
CYRILLIC = "здра вло шче југ".split()


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    langs = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(langs) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert mean(row.lang_pred == langs[row.doc_id] for row in held_out_rows) > 0.97
    assert mean(row.rejected for row in held_out_rows) < 0.1


def test_handles_multiple_scripts_unknown_languages_and_edge_cases(spark):
    variants = [(ASCII_SYLLABLES, "aa"), (LATIN, "bb"), (CYRILLIC, "bb")]
    rows = [
        (n, prose(n, 60, variants[n % 3][0]), variants[n % 3][1]) for n in range(90)
    ]
    rows += [
        rows[0],
        (90, "xyz", None),
        (91, None, "cc"),
        (92, "123", "cc"),
        (None, "xyz", "cc"),
    ]
    model = fit_languages(
        with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA), "label"),
        sample_docs=40,
    )
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("bb") > 1

    cases = [
        (prose("a", 200, ASCII_SYLLABLES).upper(), "aa", False),
        (prose("b", 200, LATIN), "bb", False),
        (prose("b", 200, LATIN), "bb", False),
        (prose("c", 200, CYRILLIC), "bb", False),
        ("1 " * 300_000 + prose("d", 200, ASCII_SYLLABLES), "aa", False),
        ("ελληνικό κείμενο baneti", "aa", True),
        *((text, "und", True) for text in (None, "", "12 + 3 😀")),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, [text for text, _, _ in cases]), "score", "lang_pred"
    )
    assert_rows(
        identify_languages(docs, model).select("text", "lang_pred", "rejected"), cases
    )
    assert_rows(identify_languages(create_docs_df(spark, []), model), [])


def test_breaks_ties_alphabetically_by_language(spark):
    model = fit_languages(
        create_df(spark, [(1, "same", "zz"), (2, "same", "mm")], DOCUMENTS_SCHEMA)
    )
    (row,) = identify_languages(create_docs_df(spark, ["same"]), model).collect()
    assert (row.lang_pred, round(row.score, 5), row.rejected) == ("mm", 1, False)


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    result = identify_languages(
        create_docs_df(spark, ["any"]),
        fit_languages(create_df(spark, [], DOCUMENTS_SCHEMA)),
    )
    assert_rows(result, [(0, "any", "und", 0.0, True)])
