"""Test data builders. All documents, locations and malformed files here are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ABSENT = object()
FIRST_FIFTEEN = list(range(1, 16))

_TIMESTAMP = pa.timestamp("us", "UTC")
_LONG, _TEXT = pa.int64(), pa.string()
_TABLE_COLUMNS = {
    "landed_draws": {
        "contest_number": _LONG,
        "payload": _TEXT,
        "fetched_at": _TIMESTAMP,
    },
    "draw_files": {
        "save_id": _LONG,
        "file_name": _TEXT,
        "saved_at": _TIMESTAMP,
        "body": _TEXT,
    },
    "holiday_feed": {"holiday_date": _TEXT, "holiday_name": _TEXT},
    "ball_names": {"ball_number": _LONG, "ball_name": _TEXT},
    "ball_orders": {"draw_order": _LONG, "order_name": _TEXT},
    "venue_aliases": {"alias_nm": _TEXT, "venue_nm": _TEXT},
    "bet_prices": {"valid_from": pa.date32(), "bet_price": pa.decimal128(18, 2)},
    "ball_picks": {"pick_id": _LONG, "picked": pa.list_(pa.int32())},
    "orders": {
        "o_orderkey": _LONG,
        "o_custkey": _LONG,
        "o_orderdate": pa.timestamp("us"),
    },
    "lineitem": {"l_orderkey": _LONG, "l_partkey": _LONG},
    "part": {"p_partkey": _LONG, "p_brand": _TEXT},
}
_LOOKUP_TABLES = {
    "ball_names": [(ball, f"BALL {ball}") for ball in range(1, 26)],
    "ball_orders": [(position, f"POSITION {position}") for position in range(1, 16)],
}


def _to_arrow(rows, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, rows, ddl: str) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so that no Python worker is needed."""
    return spark.createDataFrame(
        _to_arrow(rows, to_arrow_schema(StructType.fromDDL(ddl)))
    )


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(_to_arrow(rows, pa.schema(_TABLE_COLUMNS[name])))


def write_table(path: Path, name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(rows, pa.schema(_TABLE_COLUMNS[name])), path)


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables to `folder`. Omitted tables are empty, except the two ball lookups."""
    for name in _TABLE_COLUMNS:
        write_table(
            folder / f"{name}.parquet", name, (_LOOKUP_TABLES | tables).get(name, [])
        )
    return str(folder)


def pack(balls) -> int:
    return sum(1 << (25 - ball) for ball in set(balls))


def timestamp_at_hour(hour: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hour)


def make_tier(hits, winners=1, prize=10.5) -> dict:
    return {
        "descricaoFaixa": f"{hits} acertos",
        "faixa": 16 - hits,
        "numeroDeGanhadores": winners,
        "valorPremio": prize,
    }


def make_location(city, state, winners=1) -> dict:
    return {"municipio": city, "uf": state, "ganhadores": winners}


def make_document(contest_number, balls=FIRST_FIFTEEN, **members) -> str:
    """Build a JSON document from valid defaults and `members` overrides. ABSENT omits a field."""
    defaults = {
        "numero": contest_number,
        "acumulado": False,
        "dataApuracao": "02/03/2021",
        "dataProximoConcurso": "04/03/2021",
        "localSorteio": "Galpão Lunar",
        "nomeMunicipioUFSorteio": "Vila Única, ZZ",
        "observacao": "",
        "valorArrecadado": 1000.25,
        "valorAcumuladoProximoConcurso": 0,
        "dezenasSorteadasOrdemSorteio": [
            f"{b:02d}" if isinstance(b, int) else b for b in balls
        ],
        "listaDezenas": [
            f"{b:02d}" for b in sorted(b for b in balls if isinstance(b, int))
        ],
        "listaRateioPremio": [make_tier(hits) for hits in range(15, 10, -1)],
        "listaMunicipioUFGanhadores": [make_location("Porto Nenhum", "QQ")],
    }
    return json.dumps(
        {k: v for k, v in (defaults | members).items() if v is not ABSENT}, indent=1
    )


def landed(contest_number: int, balls=FIRST_FIFTEEN, **members) -> tuple:
    return (
        contest_number,
        make_document(contest_number, balls, **members),
        timestamp_at_hour(-100),
    )


def save(
    save_id: int,
    contest_number: int,
    hour: float,
    balls=FIRST_FIFTEEN,
    name=None,
    **members,
) -> tuple:
    return (
        save_id,
        name or f"{contest_number}.json",
        timestamp_at_hour(hour),
        make_document(contest_number, balls, **members),
    )


def _edge_case_fields() -> list[dict]:
    return [
        {"dataApuracao": "31/02/2020"},
        {"dataApuracao": None, "acumulado": None},
        {"dataApuracao": "29/2/2024", "dataProximoConcurso": ""},
        {"dataApuracao": "28/02/2023", "dataProximoConcurso": "01/01/1999"},
        {"dataApuracao": "27/02/2023", "dataProximoConcurso": ABSENT},
        {"dataApuracao": "7/9/2012", "valorAcumuladoConcursoEspecial": 0},
        {"dataApuracao": "7/9/2013", "valorAcumuladoConcursoEspecial": 0},
        {"dataApuracao": "7/2/2013", "valorAcumuladoConcursoEspecial": 0},
        {"dataApuracao": "9/2/2013", "indicadorConcursoEspecial": "2"},
        {"localSorteio": None},
        {"localSorteio": "  ", "nomeMunicipioUFSorteio": ""},
        {"localSorteio": "galpao lunra ", "nomeMunicipioUFSorteio": "Sem Vírgula"},
        {"localSorteio": "Galpão Lunar\t", "nomeMunicipioUFSorteio": "A,  g, B"},
        {"nomeMunicipioUFSorteio": ABSENT},
        {"observacao": ' diz "olá"\ne ça ', "novidade": [1]},
        {"valorArrecadado": "n/d", "numeroConcursoAnterior": "12", "novidade": "1"},
        {
            "valorArrecadado": 0,
            "valorAcumuladoProximoConcurso": -2_500_000,
            "novidade": 1,
        },
        {
            "valorArrecadado": "77.10",
            "valorAcumuladoProximoConcurso": None,
            "novidade": 1.0,
        },
        {"listaRateioPremio": None, "listaMunicipioUFGanhadores": None},
        {
            "listaRateioPremio": [
                make_tier(14),
                make_tier(15, 3),
                make_tier(15, 9),
                make_tier(10),
                {"faixa": 6},
            ]
        },
        {
            "listaRateioPremio": [
                make_tier(15, None, "n/d"),
                {"descricaoFaixa": "com 13 de 25"},
            ]
        },
        {
            "listaMunicipioUFGanhadores": [
                make_location("Canal Eletrônico", None, 2),
                make_location(None, "QQ"),
                make_location(" são josé ", "c", None),
                make_location('São "José"', "--", "x"),
                make_location("", ""),
                make_location("SAO JOSE", "CE"),
                make_location("All", "ALL"),
            ]
        },
        {"listaRateioPremio": [{}]},
        {"balls": []},
        {"balls": ["??", None, 26, 0]},
        {"balls": FIRST_FIFTEEN[:13]},
        {"balls": FIRST_FIFTEEN[:14] + [14]},
        {"balls": ["7", *range(8, 24)]},
        {"dezenasSorteadasOrdemSorteio": ABSENT},
    ]


def _random_valid_fields(rng: random.Random) -> dict:
    """Generate valid fields. About a third of draws are identical, the rest similar; none has 25."""
    draw_date = date(2019, 1, 1) + timedelta(days=rng.randrange(1400))
    return {
        "balls": rng.sample(FIRST_FIFTEEN if rng.random() < 0.33 else range(6, 25), 15),
        "acumulado": rng.random() < 0.6,
        "dataApuracao": f"{draw_date:%d/%m/%Y}",
        "valorArrecadado": rng.randrange(1, 10**9) / 100,
        "valorAcumuladoProximoConcurso": rng.choice([0, 1_000_000, 1_000_000.01]),
        "listaRateioPremio": [
            make_tier(hits, rng.randrange(3), rng.randrange(10**9) / 100)
            for hits in range(11, 16)
        ],
    }


def _edge_case_saves(rng: random.Random, contest_numbers: list[int]) -> list[tuple]:
    candidates = [
        *contest_numbers[::4],
        41,
        42,
        44,
        *(max(contest_numbers) + offset for offset in (1, 2, 3, 5)),
    ]
    saves = [
        save(
            index,
            rng.choice(candidates),
            rng.randrange(200),
            **_random_valid_fields(rng) | overrides,
        )
        for index, overrides in enumerate(_edge_case_fields() + [{}] * 90)
    ]
    saves += [save(200 + i, 1, i * 12, valorArrecadado=i // 3 % 2) for i in range(40)]
    saves += [
        save(300, 9, 0, name="10.json"),
        save(301, 9, 500, name="9_copy.json", observacao="a\0b \\u0000"),
        save(302, 43, 0, name="43.json.tmp"),
        save(303, 43, 24, name="43.json.tmp"),
        save(304, 43, 48.001, name="43.json.tmp"),
        (305, "5.json", timestamp_at_hour(600), make_document(5)[:-20]),
        (306, "6.json", timestamp_at_hour(600), None),
        (307, "7.json", timestamp_at_hour(600), "<html>busy</html>"),
        (308, "8.json", timestamp_at_hour(600), '{"numero": null}'),
    ]
    saves += saves[::9]
    rng.shuffle(saves)
    return saves


def _edge_case_orders(rng: random.Random) -> dict[str, list]:
    keys = [*range(-3, 40), *range(65_530, 65_545), 2**41, 2**41 + 1]
    order_dates = [
        None,
        datetime(2020, 2, 29, 23),
        datetime(2019, 2, 28),
        datetime(2012, 5, 5, 7),
    ]
    line_items = [
        (rng.choice(keys[2:]), rng.choice([7, None, *range(14)])) for _ in range(200)
    ]
    line_items += [(key, 7) for key in keys[2::2]] + [(5, part) for part in range(150)]
    line_items += [(6, part) for part in range(100, 220)] + [
        (999, 1),
        (999, 2),
        (999, 7),
    ]
    return {
        "orders": [
            (key, rng.choice([None, 1, 2]), rng.choice(order_dates)) for key in keys
        ],
        "lineitem": line_items + line_items[::5],
        "part": [
            (p, rng.choice([None, "a", "B", "b ", "É", "Z"])) for p in range(1, 120)
        ]
        + [(500, "unsold")],
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Build small tables with all kinds of dirty data, hot keys, and ids spanning block boundaries."""
    rng = random.Random(seed)
    contest_numbers = [*range(1, 40), *range(65_520, 65_550), *range(262_135, 262_150)]
    edge_cases = _edge_case_fields()
    edge_cases += [{}] * (len(contest_numbers) - len(edge_cases))
    rng.shuffle(edge_cases)
    picks = [
        None,
        [],
        [1, None],
        [26],
        [3, 3],
        [25],
        list(range(1, 17)),
        [*FIRST_FIFTEEN, 1],
    ]
    picks += [rng.sample(range(4, 25), size) for size in (2, 5, 9, 15, 15, 15)]
    return {
        "landed_draws": [
            landed(number, **_random_valid_fields(rng) | overrides)
            for number, overrides in zip(contest_numbers, edge_cases)
        ],
        "draw_files": _edge_case_saves(rng, contest_numbers),
        "holiday_feed": [
            ("2021-03-02", "\t1º Desﬁle "),
            ("2021-03-02", 'Dia "do Pão", cedo'),
            ("2021-03-02", 'dia "do pao", cedo'),
            ("2023-02-28", "ß"),
            ("2023-02-28", "Festa\nLonga"),
            ("2022-05-05", ""),
            ("2002-12-31", "Cedo Demais"),
            ("2021-02-30", "Impossível"),
            ("2020-01-01", None),
            (None, "Sem Data"),
        ],
        "venue_aliases": [
            ("GALPAO LUNRA", "GALPAO LUNAR"),
            ("TORRE D AGUA", "TORRE D'AGUA"),
        ],
        "bet_prices": [
            (date(2019, 6, 1), Decimal("2.50")),
            (date(2021, 3, 2), Decimal("3.00")),
            (date(2030, 1, 1), Decimal("9.99")),
        ],
        "ball_picks": list(enumerate(picks)),
        **_edge_case_orders(rng),
    }
