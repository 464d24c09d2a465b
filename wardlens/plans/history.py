"""Jobs that build the facility history (SCD Type 2) and monthly access metrics per region."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.measures import per_10k, sum_positive, sum_columns, zero_if_null
from wardlens.functions.months import index_of
from wardlens.operators import history
from wardlens.operators.beds import corrected_counts, aggregate_by_facility_month
from wardlens.operators.dimensions import reported_periods
from wardlens.operators.joins import lookup, disable_broadcast
from wardlens.operators.nearest import k_nearest, nearest
from wardlens.operators.proximity import (
    LOCATION_COLUMNS,
    aggregate_by_location,
    with_point,
)
from wardlens.operators.rules import apply_rulebook
from wardlens.plans.study import Study
from wardlens.sources.scratch import materialize
from wardlens.sources.store import Store

HISTORY_TABLE = "facility_history"
REGION_ACCESS_TABLE = "region_access_by_month"

# Residents have access if public beds are at most this far away.
ACCESS_KM = 2
# Number of nearest locations precomputed for all months. Affects performance only, not results.
NEAREST_CANDIDATE_COUNT = 4

_REGION_KEY = ["municipio", "regiao_nome"]


def facility_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish each facility's validity periods, with the beds reported during each period.

    A new ``version`` starts whenever the neighbourhood, name, types, SUS flag or location change.
    The first version has no lower bound, and the last is the facility's current state. Each month
    is assigned to the version valid at its start, in UTC. A rerun overwrites the table.
    """
    study = Study(spark, source)
    periods = history.build_validity_periods(
        history.extract_facility_states(study.cleaned, study.neighbourhoods)
    )
    return Store(spark, output).publish(
        HISTORY_TABLE, history.with_bed_months(periods, study.beds)
    )


def monitor_region_access(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish SUS beds and residents' distance to the nearest ones, per region and reported month.

    Each facility uses its location as of the start of the month and that month's corrected bed
    counts, with no forward fill. Residents lose access if they had beds within 2 km in the previous
    calendar month and no longer do; the metric is null if the previous month was not reported.
    A rerun overwrites the table.
    """
    study = Study(spark, source)
    reported_months = (month for (month,) in reported_periods(study.beds).collect())
    months = sorted(map(index_of, {study.month, *reported_months}))
    exploded_months = F.explode(F.lit(months))
    hospitals = _get_hospitals_by_month(study)

    population = study.neighbourhoods.groupBy(*_REGION_KEY).agg(
        sum_positive("bairro_populacao").alias("populacao")
    )
    hospitals_with_region = hospitals.join(study.neighbourhoods, "bairro_cod_correios")
    beds = hospitals_with_region.groupBy(*_REGION_KEY, "month").agg(
        *sum_columns("leitos_sus")
    )
    homes = with_point(study.neighbourhoods.filter("bairro_populacao > 0")).selectExpr(
        *_REGION_KEY, "bairro_cod_correios", "bairro_populacao AS residents", "point"
    )
    access = _aggregate_monthly_access(homes, hospitals, months)
    has_previous_month = (F.col("month") - 1).isin(months)
    monthly_metrics = (
        population.withColumn("month", exploded_months)
        .join(disable_broadcast(beds), [*_REGION_KEY, "month"], "left")
        .join(disable_broadcast(access), [*_REGION_KEY, "month"], "left")
        .fillna(0, ["leitos_sus", "residents_within_2km"])
        .select(
            *_REGION_KEY,
            F.expr("int(month DIV 12) AS ano"),
            F.expr("int(month % 12 + 1) AS mes"),
            "populacao",
            "leitos_sus",
            per_10k("leitos_sus").alias("leitos_sus_per_10k"),
            "mean_distance_km",
            "residents_within_2km",
            F.when(has_previous_month, zero_if_null("losing")).alias(
                "residents_losing_access"
            ),
        )
    )
    return Store(spark, output).publish(REGION_ACCESS_TABLE, monthly_metrics)


def _get_hospitals_by_month(study: Study) -> DataFrame:
    """Return the neighbourhood, location and bed count per facility and ``month`` with SUS beds."""
    bed_counts = corrected_counts(study.beds.filter("co_leito IS NOT NULL"))
    monthly_beds = aggregate_by_facility_month(
        bed_counts.filter("qt_sus > 0"), F.sum("qt_sus").alias("leitos_sus")
    )
    facility_keys = study.beds.filter("qt_sus > 0").select("co_unidade").distinct()
    registry = lookup(study.registry, facility_keys, ["co_unidade"], "inner")
    versions = apply_rulebook(registry, study.rulebook)
    states = materialize(
        history.extract_facility_states(versions, study.neighbourhoods)
    )
    hospitals = history.join_as_of_month_start(
        monthly_beds, history.build_validity_periods(states)
    )
    return materialize(
        hospitals.select(
            "month", "bairro_cod_correios", *LOCATION_COLUMNS, "leitos_sus"
        )
    )


def _compute_monthly_distances(
    homes: DataFrame, hospitals: DataFrame, months: list[int]
) -> DataFrame:
    """Return, per neighbourhood, a ``km`` map from month to the distance to the nearest SUS beds.

    A single k-nearest-neighbour search runs over all locations that have beds in any month. Its
    candidates resolve every month in which at least one of them has beds, and only the
    neighbourhood's remaining months fall back to a per-month search.
    """
    join_key = "bairro_cod_correios"
    origins = homes.select("bairro_cod_correios", "point")
    all_locations = aggregate_by_location(
        hospitals, F.sort_array(F.collect_set("month")).alias("target")
    )
    candidates = materialize(
        k_nearest(origins, all_locations, NEAREST_CANDIDATE_COUNT)
        .groupBy(join_key)
        .agg(F.expr("collect_list(struct(distance_km, target AS months)) AS spots"))
    )
    unresolved_months = F.explode(
        F.array_except(F.lit(months), F.flatten("spots.months"))
    ).alias("month")
    fallback_origins = materialize(
        candidates.select(join_key, unresolved_months).join(
            disable_broadcast(origins), join_key
        )
    )
    monthly_locations = aggregate_by_location(hospitals, keys=["month"]).withColumn(
        "target", F.lit(0)
    )
    fallback_matches = nearest(
        fallback_origins, monthly_locations, within=["month"]
    ).selectExpr(
        join_key, "array(struct(distance_km, array(month) AS months)) AS spots"
    )

    def min_distance(month: Column) -> Column:
        locations_with_beds = F.filter(
            "spots", lambda location: F.array_contains(location["months"], month)
        )
        return F.array_min(locations_with_beds["distance_km"])

    return (
        candidates.union(fallback_matches)
        .groupBy(join_key)
        .agg(F.flatten(F.collect_list("spots")).alias("spots"))
        .withColumn(
            "km",
            F.map_from_arrays(F.lit(months), F.transform(F.lit(months), min_distance)),
        )
        .drop("spots")
    )


def _aggregate_monthly_access(
    homes: DataFrame, hospitals: DataFrame, months: list[int]
) -> DataFrame:
    """Aggregate access metrics by region and month, exploding months only just before grouping."""
    distances = _compute_monthly_distances(homes, hospitals, months)
    has_access = (F.col("distance_km") <= ACCESS_KM).eqNullSafe(True)
    had_access = F.expr("try_element_at(km, month - 1)") <= ACCESS_KM
    return (
        homes.join(disable_broadcast(distances), "bairro_cod_correios", "left")
        .select(*_REGION_KEY, "residents", "km")
        .hint("rebalance", *_REGION_KEY)
        .withColumn("month", F.explode(F.lit(months)))
        .withColumn("distance_km", F.expr("try_element_at(km, month)"))
        .withColumn("loses", had_access & ~has_access)
        .groupBy(*_REGION_KEY, "month")
        .agg(
            F.expr("sum(residents * distance_km) / sum(residents) AS mean_distance_km"),
            F.sum(F.when(has_access, F.col("residents"))).alias("residents_within_2km"),
            F.expr("sum(residents) FILTER (WHERE loses) AS losing"),
        )
    )
