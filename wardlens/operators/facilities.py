"""Deduplicates the registry to the latest row per facility and enriches it with related data."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.codes import extract_municipality_code
from wardlens.functions.labels import is_yes
from wardlens.functions.sphere import valid_coordinates
from wardlens.operators.beds import positive_bed_sums
from wardlens.operators.joins import lookup
from wardlens.operators.relational import get_top_row_per_key
from wardlens.sources.schemas import CARE_FLAGS, FACILITY_COLUMNS

SUPPLY = ("facilities", "sus_facilities", "leitos", "leitos_sus")

# Rank by latest update, breaking ties by the remaining columns (descending) in schema order.
VERSION_RANKING = (
    "dt_atualizacao",
    *(
        name
        for name in FACILITY_COLUMNS
        if name not in ("co_unidade", "dt_atualizacao")
    ),
)


def is_updated_before(day: str) -> Column:
    """Return whether a row's update time is null or before the given UTC day. Never null."""
    updated_at = F.col("dt_atualizacao")
    cutoff = datetime.fromisoformat(day)
    return updated_at.isNull() | (
        updated_at < cutoff.replace(tzinfo=cutoff.tzinfo or timezone.utc)
    )


def get_latest_versions(registry: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest row per facility code, with any ``aggregates`` over all its rows."""
    with_code = registry.filter("co_unidade IS NOT NULL")
    return get_top_row_per_key(with_code, ["co_unidade"], VERSION_RANKING, *aggregates)


def standardize(versions: DataFrame) -> DataFrame:
    """Add the municipality, validate coordinates, lower-case the types and decode the SUS flag."""
    return versions.withColumns(
        {
            "municipio": extract_municipality_code(),
            "tipo_estabelecimento": F.expr("lower(nullif(tipo_estabelecimento, ''))"),
            "tipo_prestador": F.expr("lower(nullif(tipo_prestador, ''))"),
            "atende_sus": is_yes("atende_sus"),
            **valid_coordinates("nu_latitude", "nu_longitude"),
        }
    ).drop("nu_latitude", "nu_longitude")


def join_neighbourhoods(facilities: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Add the neighbourhood code and region, joining on municipality and ``no_bairro``.

    Duplicate names within a municipality resolve to the lowest code. Unmatched rows get nulls.
    """
    name_lookup = (
        neighbourhoods.groupBy("municipio", F.col("bairro_nome").alias("no_bairro"))
        .agg(F.expr("min(struct(bairro_cod_correios, regiao_nome)) AS first"))
        .select("municipio", "no_bairro", "first.*")
    )
    return lookup(facilities, name_lookup, ["municipio", "no_bairro"])


def flag_official_names(
    rows: DataFrame, neighbourhoods: DataFrame, name_col: str
) -> DataFrame:
    """Add ``is_official``: whether ``name_col`` matches a neighbourhood in the row's municipality."""
    official_names = neighbourhoods.selectExpr(
        "municipio", f"bairro_nome AS {name_col}", "true AS is_official"
    )
    return lookup(rows, official_names.distinct(), ["municipio", name_col]).fillna(
        {"is_official": False}
    )


def find_unmatched_spellings(
    registry: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Return row and facility counts for spellings that match no official neighbourhood name.

    Municipalities with no official names are excluded.
    """
    spellings = (
        registry.dropna(subset=["co_unidade", "no_bairro"])
        .groupBy(extract_municipality_code().alias("municipio"), "no_bairro")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("co_unidade").alias("facilities"),
        )
    )
    unmatched = flag_official_names(spellings, neighbourhoods, "no_bairro").filter(
        "NOT is_official"
    )
    known_municipalities = neighbourhoods.select("municipio").distinct()
    return lookup(
        unmatched.drop("is_official"), known_municipalities, ["municipio"], "inner"
    )


def with_beds(facilities: DataFrame, beds: DataFrame, month: str) -> DataFrame:
    """Add ``leitos`` and ``leitos_sus``: the month's sums of positive bed counts, 0 if none."""
    totals = (
        beds.filter(F.col("competencia") == month)
        .groupBy("co_unidade")
        .agg(*positive_bed_sums())
    )
    return facilities.join(totals, "co_unidade", "left").fillna(
        0, ["leitos", "leitos_sus"]
    )


def aggregate_service_offers(services: DataFrame) -> DataFrame:
    """Aggregate by facility and lower-cased service code, setting each care flag if any row has it.

    ``is_public`` is true if the service is offered through SUS, to outpatients or inpatients.
    """
    return (
        services.dropna(subset=["co_unidade", "co_servico"])
        .groupBy("co_unidade", F.lower("co_servico").alias("co_servico"))
        .agg(*(F.bool_or(is_yes(flag)).alias(flag) for flag in CARE_FLAGS))
        .withColumn("is_public", F.expr("ambulatorial_sus OR hospitalar_sus"))
    )


def _is_public() -> Column:
    return is_yes("ambulatorial_sus") | is_yes("hospitalar_sus")


def distinct_public_offers(services: DataFrame) -> DataFrame:
    """Return the distinct (facility, lower-cased service code) pairs offered through SUS."""
    return aggregate_service_offers(services.filter(_is_public())).select(
        "co_unidade", "co_servico"
    )


def distinct_accreditations(accreditations: DataFrame) -> DataFrame:
    """Return the distinct (facility, lower-cased accreditation code) pairs."""
    pairs = accreditations.selectExpr(
        "co_unidade", "lower(co_habilitacao) AS co_habilitacao"
    )
    return pairs.dropna().distinct()


def with_code_lists(
    facilities: DataFrame, services: DataFrame, accreditations: DataFrame
) -> DataFrame:
    """Add each facility's ``services``, ``sus_services`` and ``accreditations``.

    Each is a sorted array of distinct lower-cased codes, so its size is bounded by its catalogue.
    """
    service_code = F.lower("co_servico")
    codes = services.select(
        "co_unidade",
        service_code.alias("services"),
        F.when(_is_public(), service_code).alias("sus_services"),
    ).unionByName(
        accreditations.selectExpr(
            "co_unidade", "lower(co_habilitacao) AS accreditations"
        ),
        allowMissingColumns=True,
    )
    code_columns = codes.columns[1:]
    code_lists = codes.groupBy("co_unidade").agg(
        *(F.collect_set(name).alias(name) for name in code_columns)
    )
    return facilities.join(code_lists, "co_unidade", "left").withColumns(
        {
            name: F.expr(f"sort_array(coalesce({name}, array()))")
            for name in code_columns
        }
    )


def supply_measures() -> list[Column]:
    """Return aggregates over current facilities: total count, SUS count and bed totals."""
    return [
        F.count("*").alias("facilities"),
        F.count_if("atende_sus").alias("sus_facilities"),
        F.sum("leitos").alias("leitos"),
        F.sum("leitos_sus").alias("leitos_sus"),
    ]
