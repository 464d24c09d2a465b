"""Builds the warehouse's dimensions from source rows."""

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.keys import surrogate_key
from wardlens.functions.labels import recode_unknown
from wardlens.functions.months import (
    is_valid_month,
    extract_month,
    parse_month,
    extract_year,
)
from wardlens.functions.sphere import to_fixed_point
from wardlens.operators.relational import (
    deduplicate_members,
    filter_nonblank,
    project_columns,
)
from wardlens.sources import star
from wardlens.sources.schemas import FACILITY_COLUMNS, GAZETTEER, SCHEMAS

# Mappings from dimension column to source column, one per dimension.
LOCALITY_SOURCES = {name: name for name in star.DIM_LOCALITIES.fields}
SERVICE_SOURCES = {"codigo": "co_servico", "descricao": "ds_servico_especializado"}
ACCREDITATION_SOURCES = {"codigo": "co_habilitacao", "descricao": "no_habilitacao"}
FACILITY_SOURCES = {
    "codigo_unidade": "co_unidade",
    "cnes": "co_cnes",
    "razao_social": "no_razao_social",
    "nome_fantasia": "no_fantasia",
    "logradouro": "no_logradouro",
    "endereco": "nu_endereco",
    "complemento": "no_complemento",
    "cep": "co_cep",
    "latitude": "nu_latitude",
    "longitude": "nu_longitude",
}

# A facility version's key is derived from all its columns. Timestamps and decimals are converted
# to integers first, because their string form depends on the session configuration.
_NUMERIC_EXPRS = {
    "nu_latitude": to_fixed_point("nu_latitude"),
    "nu_longitude": to_fixed_point("nu_longitude"),
    "dt_atualizacao": "unix_micros(dt_atualizacao)",
}
VERSION_KEY_EXPRS = tuple(_NUMERIC_EXPRS.get(name, name) for name in FACILITY_COLUMNS)


class Dimension(NamedTuple):
    """A dimension's keyed members and its rejected source rows, each with a rejection ``reason``."""

    members: DataFrame
    rejected: DataFrame | None = None


def split_valid_and_rejected(
    rows: DataFrame, table: star.Table, column_mapping: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Split source rows into those that satisfy the table's constraints and those that do not."""
    validated = rows.withColumn(
        "reason", F.expr(table.constraints.on_source(column_mapping).breach())
    )
    return validated.filter("reason IS NULL").drop("reason"), validated.filter(
        "reason IS NOT NULL"
    )


def deduplicate_source_rows(
    rows: DataFrame, table: star.Table, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Deduplicate source rows without changing a catalogue's members or rejected rows.

    Rows that pass :func:`split_valid_and_rejected` are deduplicated on the mapped source columns,
    with all other columns set to null. Rejected rows are kept intact: a temporary unique ID
    preserves their duplicates and distributes them across tasks.
    """
    is_rejected = F.expr(
        table.constraints.on_source(column_mapping).breach()
    ).isNotNull()
    extra_columns = {
        name: F.col(name)
        for name in rows.columns
        if name not in column_mapping.values()
    }
    extra_columns["number"] = F.monotonically_increasing_id()
    masked = rows.withColumns(
        {name: F.when(is_rejected, value) for name, value in extra_columns.items()}
    )
    return masked.distinct().drop("number")


def _build_catalogue(table: star.Table, rows: DataFrame) -> DataFrame:
    """Deduplicate rows ignoring case and add a case-insensitive surrogate key."""
    key = surrogate_key(table.name, *(f"lower({name})" for name in rows.columns))
    return deduplicate_members(rows, rows.columns).withColumn("id", key)


def with_period_columns(rows: DataFrame, months: Collection[str]) -> DataFrame:
    """Add the time dimension's ``id_tempo``, ``ano`` and ``mes`` for each row's ``competencia``.

    ``competencia`` must be in ``months``, whose keys are computed at planning time, not per row.
    """
    period_keys = F.create_map(
        *(expr for m in months for expr in (F.lit(m), _period_key(f"'{m}'")))
    )
    return _with_year_and_month(rows).withColumn(
        "id_tempo", period_keys[F.col("competencia")]
    )


def _period_key(month_expr: str) -> Column:
    return surrogate_key(star.DIM_PERIODS.name, month_expr)


def _with_year_and_month(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"ano": extract_year("competencia"), "mes": extract_month("competencia")}
    )


def seed_periods(spark: SparkSession, months: Collection[str]) -> DataFrame:
    """Validate the given months and return one ``competencia`` row per distinct month."""
    for month in months:
        parse_month(month)
    month_col = F.explode(F.lit(sorted(set(months))).cast("array<string>"))
    return spark.range(1, numPartitions=1).select(month_col.alias("competencia"))


def reported_periods(beds: DataFrame) -> DataFrame:
    """Return one ``competencia`` row per valid month that has bed reports."""
    return beds.select("competencia").distinct().filter(is_valid_month("competencia"))


def dim_periods(periods: DataFrame) -> Dimension:
    """Build the time dimension, with one member per distinct ``competencia``."""
    members = _with_year_and_month(periods.distinct()).withColumn(
        "id", _period_key("competencia")
    )
    return Dimension(star.DIM_PERIODS.conform(members))


def dim_localities(gazetteer: DataFrame) -> Dimension:
    """Build one member per neighbourhood, keyed by its code, rejecting names that are too long."""
    table = star.DIM_LOCALITIES
    valid, rejected = split_valid_and_rejected(gazetteer, table, LOCALITY_SOURCES)
    members = valid.withColumn("id", surrogate_key(table.name, "bairro_cod_correios"))
    return Dimension(table.conform(members), rejected)


def seed_localities(spark: SparkSession, rows: Iterable[Mapping]) -> Dimension:
    """Build the locality dimension from a small, manually defined gazetteer."""
    return dim_localities(spark.createDataFrame(list(rows), SCHEMAS[GAZETTEER]))


def dim_facilities(registry: DataFrame) -> Dimension:
    """Build one member per distinct registry row, rejecting codes that are missing or too long."""
    table = star.DIM_FACILITIES
    valid, rejected = split_valid_and_rejected(registry, table, FACILITY_SOURCES)
    key = {"id": surrogate_key(table.name, *VERSION_KEY_EXPRS)}
    members = project_columns(valid.distinct(), FACILITY_SOURCES, key)
    return Dimension(table.conform(members), rejected)


def _dim_types(table: star.Table, registry: DataFrame, column: str) -> Dimension:
    names = project_columns(filter_nonblank(registry, column), {"nome": column})
    return Dimension(table.conform(_build_catalogue(table, names)))


def dim_facility_types(registry: DataFrame) -> Dimension:
    """Build one member per non-empty facility type, ignoring case."""
    return _dim_types(star.DIM_FACILITY_TYPES, registry, "tipo_estabelecimento")


def dim_provider_types(registry: DataFrame) -> Dimension:
    """Build one member per non-empty provider type, ignoring case."""
    return _dim_types(star.DIM_PROVIDER_TYPES, registry, "tipo_prestador")


def dim_services(services: DataFrame) -> Dimension:
    """Build one member per code and label, ignoring case; reject rows missing either."""
    table = star.DIM_SERVICES
    valid, rejected = split_valid_and_rejected(services, table, SERVICE_SOURCES)
    members = _build_catalogue(table, project_columns(valid, SERVICE_SOURCES))
    return Dimension(table.conform(members.withColumn("ativo", F.lit(True))), rejected)


def dim_accreditations(accreditations: DataFrame, unknown_op: str = "<") -> Dimension:
    """Build one member per code and recoded label, ignoring case; reject rows missing either.

    ``unknown_op`` selects which labels are recoded as unknown: see ``recode_unknown``.
    """
    table = star.DIM_ACCREDITATIONS
    valid, rejected = split_valid_and_rejected(
        accreditations, table, ACCREDITATION_SOURCES
    )
    recoded = project_columns(valid, ACCREDITATION_SOURCES).withColumn(
        "descricao", recode_unknown("descricao", unknown_op)
    )
    members = _build_catalogue(table, recoded).withColumns(
        {"apelido": F.lit(None), "ativo": F.lit(True)}
    )
    return Dimension(table.conform(members), rejected)
