"""Validate saved files and deduplicate them by contest."""

from pyspark.sql import DataFrame

from drawhouse.functions.convert import to_bigint, without_nuls
from drawhouse.functions.json_text import strip_nuls
from drawhouse.operators.frames import evaluate_once, project
from drawhouse.operators.latest import get_latest_per_key
from drawhouse.sources.documents import convert_fields, json_schema

SAVE_ORDER = ("saved_at", "save_id")
IS_JSON_FILE = "endswith(file_name, '.json')"
IS_READABLE = "reason_cd IS NULL"

_CONTEST_NUMBER_SCHEMA = "numero string"
_CONTEST_NUMBER = to_bigint(without_nuls("document.numero"))
_REJECTION_REASON = f"""CASE
    WHEN NOT {IS_JSON_FILE} THEN 'not_a_json_file'
    WHEN body IS NULL OR body = '' THEN 'empty_file'
    WHEN document IS NULL THEN 'not_a_json_object'
    WHEN {_CONTEST_NUMBER} IS NULL THEN 'no_contest_number'
END"""


def _strict_parse_expr(schema: str) -> str:
    """Build SQL that parses `body` to a struct, or null unless it is one object matching `schema`.

    Spark's parser stops after the first JSON value and ignores trailing content. The body is
    wrapped in an envelope whose last field is reached only if the body is one well-formed value.
    """
    envelope_expr = f"""from_json(
        concat('{{"documents":[', body, '],"size":', octet_length(body), '}}'),
        'documents array<struct<{schema}>>, size int, _malformed string',
        map('columnNameOfCorruptRecord', '_malformed',
            'allowSingleQuotes', 'false',
            'allowNonNumericNumbers', 'false'))"""
    is_well_formed = (
        "e._malformed IS NULL AND size(e.documents) = 1 AND e.size = octet_length(body)"
    )
    document_expr = (
        f"if({is_well_formed} AND is_valid_utf8(body), e.documents[0], NULL)"
    )
    return f"transform(array({envelope_expr}), e -> {document_expr})[0]"


def _classify(saves_df: DataFrame, document_expr: str) -> DataFrame:
    classified_df = evaluate_once(
        evaluate_once(saves_df, document=document_expr), reason_cd=_REJECTION_REASON
    )
    return project(
        classified_df, "*", contest_number=f"if({IS_READABLE}, {_CONTEST_NUMBER}, NULL)"
    )


def classify_saves(saves_df: DataFrame) -> DataFrame:
    """Add `contest_number` for readable saves and `reason_cd` for rejected ones.

    A save is readable if its name ends in .json and its body is one well-formed JSON object with an
    integer `numero`. The contest number always comes from the document, never from the file name.
    """
    return _classify(saves_df, _strict_parse_expr(_CONTEST_NUMBER_SCHEMA)).drop(
        "document"
    )


def parse_typed_saves(saves_df: DataFrame, *fields: str) -> DataFrame:
    """Return readable saves, replacing `body` with `contest_number` and the given typed fields.

    A single parse both validates a save and extracts its fields. Only saves that fail it are
    parsed again, to distinguish a schema mismatch in a field from a malformed file.
    """
    schema = f"{_CONTEST_NUMBER_SCHEMA}, {json_schema(fields)}"
    lenient_expr = f"if({_strict_parse_expr(_CONTEST_NUMBER_SCHEMA)} IS NULL, NULL, from_json(body, '{schema}'))"
    parsed_df = filter_readable(
        _classify(saves_df, f"coalesce({_strict_parse_expr(schema)}, {lenient_expr})")
    )
    return convert_fields(
        parsed_df.withColumnRenamed("body", "payload"), fields, without_nuls
    )


def filter_readable(classified_df: DataFrame) -> DataFrame:
    return classified_df.where(IS_READABLE).drop("reason_cd")


def unreadable(classified_df: DataFrame) -> DataFrame:
    return classified_df.where(f"NOT ({IS_READABLE})").drop("contest_number")


def get_latest_readable(classified_df: DataFrame) -> DataFrame:
    """Return the latest readable save for each contest, regardless of file name."""
    return get_latest_per_key(
        filter_readable(classified_df), ["contest_number"], SAVE_ORDER
    )


def get_current_files(saves_df: DataFrame) -> DataFrame:
    """Return the download folder's current state: each .json file's latest save, classified."""
    return classify_saves(
        get_latest_per_key(saves_df.where(IS_JSON_FILE), ["file_name"], SAVE_ORDER)
    )


def deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Keep one readable file per contest, choosing the last file name in code-point order."""
    return get_latest_per_key(
        filter_readable(files_df), ["contest_number"], ["file_name"]
    )


def find_superseded_file_names(files_df: DataFrame) -> DataFrame:
    """Return the names of readable files dropped by deduplication, without shuffling `body`."""
    metadata_df = files_df.select("file_name", "contest_number", "reason_cd")
    return (
        filter_readable(metadata_df)
        .join(deduplicate_files(metadata_df), "file_name", "anti")
        .select("file_name")
    )


def with_payload(saves_df: DataFrame) -> DataFrame:
    """Replace `body` with `payload`, the same document with NUL characters removed."""
    return saves_df.selectExpr("* EXCEPT (body)", f"{strip_nuls('body')} AS payload")
