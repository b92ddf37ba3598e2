"""Field definitions, types and all parsing logic for contest result documents.

Parsing has two steps. Fields are first extracted as raw text and then converted individually, so
an invalid value does not affect the rest of the document.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from drawhouse.functions import convert
from drawhouse.functions.ball_sets import is_complete_draw, to_ball_set
from drawhouse.functions.literals import struct_of
from drawhouse.operators.frames import evaluate_once, project
from drawhouse.sources.tables import read_landed

Conversion = Callable[[str], str]


@dataclass(frozen=True)
class ScalarField:
    """A scalar field, defined by its source JSON key and its type conversion."""

    source: str
    conversion: Conversion

    @property
    def json_type(self) -> str:
        # A JSON decimal read as a string goes through a double; a variant keeps full precision.
        return (
            "variant"
            if self.conversion in (convert.to_amount, convert.to_bigint)
            else "string"
        )

    def as_sent(self, value_expr: str) -> str:
        return f"try_cast({value_expr} AS string)"

    def typed(self, raw_expr: str, clean: Conversion = convert.to_text) -> str:
        return self.conversion(clean(raw_expr))


@dataclass(frozen=True)
class ScalarArrayField:
    """An array of scalars of one type. A non-array value is read as an empty array."""

    source: str
    conversion: Conversion
    json_type = "array<string>"

    def as_sent(self, value_expr: str) -> str:
        return f"coalesce({value_expr}, array())"

    def typed(self, raw_expr: str, clean: Conversion = convert.to_text) -> str:
        return f"transform({raw_expr}, element -> {self.conversion(clean('element'))})"


@dataclass(frozen=True)
class ObjectArrayField:
    """An array of objects. A non-object element keeps its position and gets null fields."""

    source: str
    fields: Mapping[str, ScalarField]

    @property
    def json_type(self) -> str:
        field_ddls = dict.fromkeys(
            f"{f.source} {f.json_type}" for f in self.fields.values()
        )
        return f"array<struct<{', '.join(field_ddls)}>>"

    def as_sent(self, value_expr: str) -> str:
        # The typed parser rejects the whole array if one element has the wrong type. The slower
        # variant parser tolerates that, and runs only when the typed parser returns null. It fails
        # on duplicate keys, however, so the final fallback parses each element separately.
        variant_expr = f"from_json(payload, '{self.source} variant').{self.source}"
        strings_expr = (
            f"from_json(payload, '{self.source} array<string>').{self.source}"
        )
        element_expr = (
            f"if(startswith(sent, '{{'), from_json(sent, '{self.json_type}')[0], NULL)"
        )
        fallback_expr = f"transform({strings_expr}, sent -> {element_expr})"
        return f"coalesce({value_expr}, try_cast({variant_expr} AS {self.json_type}), {fallback_expr}, array())"

    def typed(self, raw_expr: str, clean: Conversion = convert.to_text) -> str:
        field_exprs = {
            name: field.typed(field.as_sent(f"element.{field.source}"), clean)
            for name, field in self.fields.items()
        }
        return f"transform({raw_expr}, element -> {struct_of(field_exprs)})"


# Maps each column name to its field in the publisher's JSON document.
SCALAR_FIELDS = {
    "is_accumulated": ScalarField("acumulado", convert.to_boolean),
    "draw_date": ScalarField("dataApuracao", convert.to_date),
    "next_draw_date": ScalarField("dataProximoConcurso", convert.to_date),
    "show_city_detail": ScalarField("exibirDetalhamentoPorCidade", convert.to_boolean),
    "special_contest_indicator": ScalarField(
        "indicadorConcursoEspecial", convert.to_int
    ),
    "draw_location": ScalarField("localSorteio", convert.to_text),
    "draw_city_state": ScalarField("nomeMunicipioUFSorteio", convert.to_text),
    "previous_contest_number": ScalarField("numeroConcursoAnterior", convert.to_bigint),
    "final_contest_number_0_5": ScalarField(
        "numeroConcursoFinal_0_5", convert.to_bigint
    ),
    "next_contest_number": ScalarField("numeroConcursoProximo", convert.to_bigint),
    "remarks": ScalarField("observacao", convert.to_text),
    "collected_amount": ScalarField("valorArrecadado", convert.to_amount),
    "accumulated_amount_0_5": ScalarField(
        "valorAcumuladoConcurso_0_5", convert.to_amount
    ),
    "special_accumulated_amount": ScalarField(
        "valorAcumuladoConcursoEspecial", convert.to_amount
    ),
    "next_accumulated_amount": ScalarField(
        "valorAcumuladoProximoConcurso", convert.to_amount
    ),
    "next_estimated_prize": ScalarField(
        "valorEstimadoProximoConcurso", convert.to_amount
    ),
    "guarantee_fund_balance": ScalarField(
        "valorSaldoReservaGarantidora", convert.to_amount
    ),
    "total_prize_tier_one_amount": ScalarField(
        "valorTotalPremioFaixaUm", convert.to_amount
    ),
}
ARRAY_FIELDS = {
    "balls": ScalarArrayField("dezenasSorteadasOrdemSorteio", convert.to_int),
    "sorted_balls": ScalarArrayField("listaDezenas", convert.to_int),
    "tiers": ObjectArrayField(
        "listaRateioPremio",
        {
            "prize_tier_number": ScalarField("descricaoFaixa", convert.first_number),
            "prize_tier_description": ScalarField("descricaoFaixa", convert.to_text),
            "ordinal": ScalarField("faixa", convert.to_int),
            "winner_count": ScalarField("numeroDeGanhadores", convert.to_int),
            "prize_amount": ScalarField("valorPremio", convert.to_amount),
        },
    ),
    "municipalities": ObjectArrayField(
        "listaMunicipioUFGanhadores",
        {
            "state": ScalarField("uf", convert.to_text),
            "city": ScalarField("municipio", convert.to_text),
            "winner_count": ScalarField("ganhadores", convert.to_int),
        },
    ),
}
DOCUMENT_FIELDS = SCALAR_FIELDS | ARRAY_FIELDS


def json_schema(fields: Iterable[str]) -> str:
    """Return the DDL schema for parsing the given fields from a document."""
    return ", ".join(
        f"{DOCUMENT_FIELDS[name].source} {DOCUMENT_FIELDS[name].json_type}"
        for name in fields
    )


def _parse_payload(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    return evaluate_once(df, document=f"from_json(payload, '{json_schema(fields)}')")


def _raw_field_expr(name: str) -> str:
    return DOCUMENT_FIELDS[name].as_sent(f"document.{DOCUMENT_FIELDS[name].source}")


def parse_raw_fields(df: DataFrame, *fields: str) -> DataFrame:
    """Replace the `payload` column with the given fields, without type conversion."""
    raw_exprs = {name: _raw_field_expr(name) for name in fields}
    return evaluate_once(_parse_payload(df, fields), **raw_exprs).drop(
        "payload", "document"
    )


def convert_fields(
    parsed_df: DataFrame, fields: Iterable[str], clean: Conversion = convert.to_text
) -> DataFrame:
    """Replace `payload` and its `document` struct (parsed with `json_schema`) with typed fields.

    `clean` is applied to the raw text of every value before conversion.
    """
    typed_exprs = {
        name: DOCUMENT_FIELDS[name].typed(_raw_field_expr(name), clean)
        for name in fields
    }
    return evaluate_once(parsed_df, **typed_exprs).drop("payload", "document")


def parse_typed_fields(df: DataFrame, *fields: str) -> DataFrame:
    """Replace the `payload` column with the given typed fields. Other fields are skipped."""
    return convert_fields(_parse_payload(df, fields), fields)


def with_missing_scalars(documents_df: DataFrame) -> DataFrame:
    """Add a typed null column for each scalar field that was not parsed.

    This lets a caller that needs only a few columns use a table's plan without parsing the rest.
    """
    missing_fields = [
        name for name in SCALAR_FIELDS if name not in documents_df.columns
    ]
    null_exprs = {
        name: DOCUMENT_FIELDS[name].typed("string(NULL)", convert.to_text)
        for name in missing_fields
    }
    return project(documents_df, "*", **null_exprs)


def with_ball_set(documents_df: DataFrame) -> DataFrame:
    """Add `ball_set`, the packed set of drawn balls, which is null unless the draw is complete."""
    packed_df = evaluate_once(documents_df, packed_balls=to_ball_set("balls"))
    is_complete = is_complete_draw("balls", "packed_balls")
    return packed_df.selectExpr(
        "* EXCEPT (packed_balls)", f"if({is_complete}, packed_balls, NULL) AS ball_set"
    )


def complete_draws(df: DataFrame, *fields: str) -> DataFrame:
    """Return rows whose payload has 15 distinct balls, with `ball_set` and the given fields."""
    documents_df = parse_typed_fields(df, *dict.fromkeys(("balls", *fields)))
    draws_df = with_ball_set(documents_df).where("ball_set IS NOT NULL")
    return draws_df if "balls" in fields else draws_df.drop("balls")


def read_documents(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read `contest_number` and the given typed fields for every landed contest."""
    return parse_typed_fields(read_landed(spark, data_dir).drop("fetched_at"), *fields)


def read_complete_draws(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read `contest_nbr`, `ball_set` and the given fields for every complete landed draw."""
    landed_df = read_landed(spark, data_dir).selectExpr(
        "contest_number AS contest_nbr", "payload"
    )
    return complete_draws(landed_df, *fields)
