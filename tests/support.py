"""Test helpers for building small source datasets and comparing results."""

import itertools
import math
import os
import uuid
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wardlens.definitions import build_sql_statement
from wardlens.sources import schemas
from wardlens.sources.folders import Folder

SOURCE_SCHEMAS = {
    "facilities": schemas.FACILITIES,
    "beds": schemas.BEDS,
    "services": schemas.SERVICES,
    "accreditations": schemas.ACCREDITATIONS,
    "gazetteer": schemas.GAZETTEER,
    "rules": schemas.RULES,
    "maps": schemas.MAPS,
}
CITY = "431490"


def get_sample_folder(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(root) / scale)


def code(number: int, municipality: str = CITY) -> str:
    return f"{municipality}{number:07d}"


def parse_utc_timestamp(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _to_decimal(value) -> Decimal | None:
    return None if value is None else Decimal(str(round(value, 10)))


# All facilities, locations and values produced by the row builders below are synthetic test data.
def facility_row(
    unit, neighbourhood="Centro", at=(None, None), sent="2024-01-01", **overrides
) -> dict:
    return {
        "co_unidade": code(unit) if isinstance(unit, int) else unit,
        "no_bairro": neighbourhood,
        "nu_latitude": _to_decimal(at[0]),
        "nu_longitude": _to_decimal(at[1]),
        "tipo_estabelecimento": "POSTO",
        "tipo_prestador": "PÚBLICO",
        "atende_sus": "Sim",
        "dt_atualizacao": parse_utc_timestamp(sent),
        **overrides,
    }


def bed_row(
    unit, total_beds, sus_beds=0, month="2024/03", kind="01", sent="2024-04-05"
) -> dict:
    return {
        "co_unidade": code(unit) if isinstance(unit, int) else unit,
        "competencia": month,
        "co_leito": kind,
        "qt_exist": total_beds,
        "qt_sus": sus_beds,
        "dt_atualizacao": parse_utc_timestamp(sent),
    }


def service(unit, service_code="001", label="EXAMES", **flags) -> dict:
    return {
        "co_unidade": code(unit) if isinstance(unit, int) else unit,
        "co_servico": service_code,
        "ds_servico_especializado": label,
        "ambulatorial_sus": "Sim",
        **flags,
    }


def accreditation(unit, accreditation_code="0101", label="UTI") -> dict:
    return {
        "co_unidade": code(unit) if isinstance(unit, int) else unit,
        "co_habilitacao": accreditation_code,
        "no_habilitacao": label,
    }


def neighbourhood_row(
    number,
    name="Centro",
    region="Norte",
    residents=100,
    income=2,
    at=(None, None),
    **overrides,
) -> dict:
    return {
        "bairro_cod_correios": number,
        "municipio_cod_correios": CITY,
        "municipio_nome": "Cidade",
        "regiao_nome": region,
        "regiao_descricao": f"Zona {region}",
        "bairro_nome": name,
        "bairro_area_ha": Decimal(10),
        "bairro_populacao": residents,
        "bairro_renda_media": _to_decimal(income),
        "bairro_latitude": _to_decimal(at[0]),
        "bairro_longitude": _to_decimal(at[1]),
        **overrides,
    }


def correction_rule_row(
    seq, source_name, target_name, number=None, municipality=CITY
) -> dict:
    return {
        "seq": seq,
        "co_municipio": municipality,
        "bairro_origem": source_name,
        "nu_endereco": number,
        "bairro_destino": target_name,
    }


def deliver(folder: Path | str, **rows: list[dict]) -> str:
    """Append a Parquet file to each given table, and create any other missing tables as empty."""
    for alias, table in SOURCE_SCHEMAS.items():
        directory = Path(folder) / f"{table}.parquet"
        if alias in rows or not directory.exists():
            directory.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(schemas.SCHEMAS[table])
            arrow_table = pa.Table.from_pylist(rows.get(alias, []), schema)
            pq.write_table(arrow_table, directory / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS.values():
        path = Path(folder) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_row_sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order.

    Doubles are compared to nine significant digits; all other values must match exactly.
    """
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)


def assert_matches_reference_sql(
    result_df: DataFrame, job_name: str, folder: str
) -> None:
    expected = (
        connect_duckdb(folder).sql(build_sql_statement(job_name)).to_arrow_table()
    )
    assert_same_rows(result_df.toArrow(), expected)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_publish_failure(
    monkeypatch, number: int, after_publishing: bool = False
) -> None:
    """Make the ``number``-th release from now fail, just before or just after it is published."""
    original_create_text = Folder.create_text
    call_counter = itertools.count(1)

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        should_fail = next(call_counter) == number
        if after_publishing or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise Stopped

    monkeypatch.setattr(Folder, "create_text", failing_create_text)
