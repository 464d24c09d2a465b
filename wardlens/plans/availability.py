"""Indicators of healthcare availability per resident and how evenly it is distributed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.defaults import DEFAULT_MONTH
from wardlens.functions.codes import extract_municipality_code, extract_state_code
from wardlens.functions.measures import per_10k, safe_divide, sum_columns, zero_if_null
from wardlens.operators.facilities import (
    distinct_public_offers,
    aggregate_service_offers,
)
from wardlens.operators.joins import lookup, with_group_totals
from wardlens.operators.running import running_total
from wardlens.plans.study import Study
from wardlens.sources.scratch import materialize

GEO_LEVELS = ["bairro", "regiao", "municipio", "total"]

# With 2^14 registers, a merged HyperLogLog sketch has a standard error of about 0.8%.
SKETCH_LG_CONFIG_K = 14


def availability_rollup(
    spark: SparkSession, source: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Roll up facilities and beds per 10,000 residents from neighbourhood to national level."""
    measures = ("facilities", "leitos", "leitos_sus")
    geo_columns = ("municipio", "regiao_nome", "bairro_cod_correios")
    # A rollup of empty input has no grand total, so add a row of zeros with null grouping keys.
    zero_row = spark.range(1, numPartitions=1).selectExpr(
        *(f"0L AS {name}" for name in measures)
    )
    return (
        Study(spark, source, month)
        .supply.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*geo_columns)
        .agg(
            F.get(F.lit(GEO_LEVELS), F.bit_count(F.grouping_id())).alias("geo_level"),
            F.sum(zero_if_null("bairro_populacao")).alias("populacao"),
            *sum_columns(*measures),
        )
        .filter("municipio IS NOT NULL OR geo_level = 'total'")
        .select(
            "geo_level",
            *geo_columns,
            "populacao",
            *measures,
            *(per_10k(measure).alias(f"{measure}_per_10k") for measure in measures),
        )
    )


def _get_inhabited_neighbourhoods(study: Study) -> DataFrame:
    """Return the neighbourhoods that have residents, with their supply measures."""
    inhabited = study.supply.filter("bairro_populacao > 0")
    return inhabited.withColumnRenamed("bairro_populacao", "populacao")


def underserved_neighbourhoods(
    spark: SparkSession, source: str, top: int = 5
) -> DataFrame:
    """Rank each municipality's neighbourhoods by their shortfall of SUS facilities.

    The ``shortfall`` is what a neighbourhood would gain if the municipality's SUS facilities were
    distributed in proportion to population. Ranking uses its exact numerator, so floating-point
    error cannot affect ties.
    """
    neighbourhood_columns = [
        "bairro_cod_correios",
        "bairro_nome",
        "populacao",
        "sus_facilities",
    ]
    neighbourhoods = with_group_totals(
        materialize(
            _get_inhabited_neighbourhoods(Study(spark, source)).select(
                "municipio", *neighbourhood_columns
            )
        ),
        ["municipio"],
        F.sum("populacao").cast("decimal(19,0)").alias("all_residents"),
        F.sum("sus_facilities").cast("decimal(19,0)").alias("all_facilities"),
    )
    shortfall_numerator = F.expr(
        "populacao * all_facilities - sus_facilities * all_residents"
    )
    priority_window = Window.partitionBy("municipio").orderBy(
        shortfall_numerator.desc(), "bairro_cod_correios"
    )
    ranked = neighbourhoods.filter(shortfall_numerator > 0).select(
        "municipio",
        F.row_number().over(priority_window).alias("priority"),
        *neighbourhood_columns,
        safe_divide(shortfall_numerator, "all_residents").alias("shortfall"),
    )
    return ranked.filter(F.col("priority") <= top)


def income_quintile_availability(
    spark: SparkSession, source: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Compare supply across each municipality's population-weighted income quintiles.

    Neighbourhoods are not split: each is assigned to the quintile of its first resident.
    """
    measures = ("populacao", "facilities", "sus_facilities", "leitos_sus")
    income_order = ["bairro_renda_media", "bairro_cod_correios"]
    neighbourhoods = (
        _get_inhabited_neighbourhoods(Study(spark, source, month))
        .filter("bairro_renda_media IS NOT NULL")
        .select("municipio", *income_order, *measures)
    )
    return (
        running_total(neighbourhoods, ["municipio"], income_order, F.col("populacao"))
        .groupBy("municipio", F.expr("int(1 + 5 * before DIV total) AS quintile"))
        .agg(F.count("*").alias("neighbourhoods"), *sum_columns(*measures))
        .withColumns(
            {f"{name}_per_10k": per_10k(name) for name in ("facilities", "leitos_sus")}
        )
    )


def availability_inequality(
    spark: SparkSession, source: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Compute Gini coefficients for facilities and SUS beds, and the facility-income correlation.

    The Gini coefficient is defined over all pairs of neighbourhoods. Sorting by supply per
    resident avoids the pairwise comparison: each neighbourhood contributes its supply times the
    difference between the populations ranked below and above it.
    """
    measures = ["facilities", "leitos_sus"]
    id_columns = ["municipio", "bairro_cod_correios", "populacao", "bairro_renda_media"]
    supply_rates = (
        _get_inhabited_neighbourhoods(Study(spark, source, month))
        .unpivot(id_columns, measures, "measure", "amount")
        .withColumn("rate", F.expr("amount / populacao"))
    )
    cumulative = running_total(
        supply_rates,
        ["municipio", "measure"],
        ["rate", "bairro_cod_correios"],
        F.col("populacao"),
    )
    correlation_filter = "measure = 'facilities' AND bairro_renda_media IS NOT NULL"
    terms = cumulative.selectExpr(
        "municipio",
        "measure",
        "double(amount) * (2 * before + populacao - total) AS advantage",
        "double(amount) * total AS weight",
        f"if({correlation_filter}, double(bairro_renda_media), NULL) AS income",
        f"if({correlation_filter}, rate, NULL) AS rate",
    )
    gini_columns = [
        safe_divide(
            F.expr(f"greatest(sum(advantage) FILTER (WHERE measure = '{measure}'), 0)"),
            F.expr(f"sum(weight) FILTER (WHERE measure = '{measure}')"),
        ).alias(f"gini_{measure}")
        for measure in measures
    ]
    correlation_sql = """if(
        count(income) >= 3 AND min(income) < max(income) AND min(rate) < max(rate),
        try_divide(covar_pop(income, rate), stddev_pop(income) * stddev_pop(rate)),
        NULL
    )"""
    return terms.groupBy("municipio").agg(
        F.expr("count_if(measure = 'facilities') AS neighbourhoods"),
        *gini_columns,
        F.expr(correlation_sql).alias("income_correlation"),
    )


def service_coverage_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List the SUS services that a neighbourhood lacks but its municipality offers elsewhere.

    Each gap includes the number of providers in the neighbourhood's region and municipality.
    """
    study = Study(spark, source)
    region_key = ["municipio", "regiao_nome"]
    neighbourhood_key = "bairro_cod_correios"
    facility_locations = study.placed.select(
        "co_unidade", *region_key, neighbourhood_key
    )
    neighbourhood_counts = materialize(
        lookup(
            distinct_public_offers(study.services),
            facility_locations,
            ["co_unidade"],
            "inner",
        )
        .groupBy(*region_key, neighbourhood_key, "co_servico")
        .count()
    )
    region_counts = neighbourhood_counts.groupBy(*region_key, "co_servico").agg(
        F.sum("count").alias("providers_in_region")
    )
    municipality_counts = neighbourhood_counts.groupBy("municipio", "co_servico").agg(
        F.sum("count").alias("providers_in_municipality")
    )
    gaps = lookup(
        study.neighbourhoods, municipality_counts, ["municipio"], "inner"
    ).join(neighbourhood_counts, [neighbourhood_key, "co_servico"], "left_anti")
    return lookup(gaps, region_counts, [*region_key, "co_servico"]).select(
        neighbourhood_key,
        "co_servico",
        *region_key,
        F.col("bairro_populacao").alias("populacao"),
        zero_if_null("providers_in_region").alias("providers_in_region"),
        "providers_in_municipality",
    )


def sole_sus_providers(spark: SparkSession, source: str) -> DataFrame:
    """Find the SUS services that a municipality would lose if a single facility closed.

    ``other_providers`` counts the potential substitutes that offer the service outside SUS.
    """
    at_risk_services = (
        aggregate_service_offers(Study(spark, source).services)
        .groupBy(extract_municipality_code().alias("municipio"), "co_servico")
        .agg(
            F.expr("max(co_unidade) FILTER (WHERE is_public) AS co_unidade"),
            F.expr("count_if(NOT is_public) AS other_providers"),
            F.expr("count_if(is_public) AS public_providers"),
        )
        .filter("public_providers = 1")
        .drop("public_providers")
    )
    return with_group_totals(
        materialize(at_risk_services),
        ["co_unidade"],
        F.count("*").alias("services_at_risk"),
    )


def approx_service_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many facilities and municipalities offer each service, by state and overall.

    A null state or service means "all". HyperLogLog sketches are built once and merged for the
    coarser totals, so only sketches are shuffled.
    """
    # Codes are hashed first because a sketch would skip the empty string.
    hashed_codes = {
        "facilities": F.xxhash64("co_unidade"),
        "municipalities": F.xxhash64(extract_municipality_code()),
    }
    return (
        Study(spark, source)
        .services.dropna(subset=["co_unidade", "co_servico"])
        .groupBy(
            extract_state_code().alias("estado"),
            F.lower("co_servico").alias("co_servico"),
        )
        .agg(
            *(
                F.hll_sketch_agg(code, SKETCH_LG_CONFIG_K).alias(name)
                for name, code in hashed_codes.items()
            )
        )
        .cube("estado", "co_servico")
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashed_codes
            )
        )
    )
