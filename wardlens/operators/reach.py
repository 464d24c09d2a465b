"""Catchment and coverage operators shared by the accessibility jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.measures import per_10k, sum_positive, sum_columns
from wardlens.operators.joins import lookup
from wardlens.operators.proximity import (
    LOCATION_COLUMNS,
    aggregate_by_location,
    join_within_distance,
    sum_within_distance,
    with_point,
)
from wardlens.operators.relational import union_all
from wardlens.sources.scratch import materialize, materialize_all


def join_to_neighbourhoods(
    neighbourhoods: DataFrame, location_metrics: DataFrame
) -> DataFrame:
    """Left-join per-location metrics to the neighbourhoods that have valid coordinates."""
    return lookup(
        neighbourhoods.filter("latitude IS NOT NULL"),
        location_metrics,
        LOCATION_COLUMNS,
    )


def aggregate_hospital_locations(facilities: DataFrame) -> DataFrame:
    """Return the locations with SUS beds, with their ``hospitals`` and ``leitos_sus`` totals."""
    hospitals = facilities.filter("leitos_sus > 0")
    return aggregate_by_location(
        hospitals, F.count("*").alias("hospitals"), *sum_columns("leitos_sus")
    )


def compute_catchment_access(
    neighbourhoods: DataFrame, facilities: DataFrame, distance_km: float
) -> DataFrame:
    """Compute the ``hospitals`` in range and SUS beds per 10,000 for each populated location.

    Uses the two-step floating catchment area (2SFCA) method: divide each hospital's beds by the
    population in its catchment, then sum those ratios over the hospitals in range of each location.
    Locations with no hospital in range are omitted.
    """
    demand = aggregate_by_location(
        neighbourhoods.filter("bairro_populacao > 0"), *sum_columns("bairro_populacao")
    )
    catchments = sum_within_distance(
        aggregate_hospital_locations(facilities),
        demand,
        distance_km,
        ["bairro_populacao"],
    )
    bed_ratios = catchments.withColumn(
        "access_per_10k", per_10k("leitos_sus", "bairro_populacao")
    )
    return sum_within_distance(
        demand.drop("bairro_populacao"),
        materialize(with_point(bed_ratios)),
        distance_km,
        ["hospitals", "access_per_10k"],
    )


def select_sites_greedily(
    neighbourhoods: DataFrame, facilities: DataFrame, distance_km: float, num_sites: int
) -> DataFrame:
    """Greedily select the neighbourhoods that cover the most uncovered residents.

    Residents are covered if SUS beds, or a selected site in their own municipality, are within
    ``distance_km``. Each iteration selects the next site for all municipalities at once. Gains are
    pre-aggregated by box, and only selected sites are joined to individual demand locations.
    """
    locations, hospitals = materialize_all(
        aggregate_by_location(
            neighbourhoods,
            F.min("bairro_cod_correios").alias("site"),
            sum_positive("bairro_populacao").alias("residents"),
            keys=["municipio"],
        ).drop(*LOCATION_COLUMNS),
        aggregate_hospital_locations(facilities),
    )
    candidates = locations.drop("residents")
    demand = locations.filter("residents > 0").withColumnRenamed("site", "home")
    covered = sum_within_distance(
        demand.select("home", "point"), hospitals, distance_km, ["hospitals"]
    )
    selections = []
    for pick_number in range(1, num_sites + 1):
        demand = materialize(demand.join(covered.select("home"), "home", "left_anti"))
        best = materialize(
            sum_within_distance(
                candidates, demand, distance_km, ["residents"], within=["municipio"]
            )
            .groupBy("municipio")
            .agg(F.expr("min(struct(-residents AS loss, site)) AS best"))
            .selectExpr("municipio", "best.site", "-best.loss AS gain")
        )
        selected_sites = candidates.join(best.select("site"), "site")
        covered = join_within_distance(
            selected_sites, demand, distance_km, ["municipio"]
        )
        selections.append(
            best.join(
                demand.groupBy("municipio").agg(*sum_columns("residents")), "municipio"
            ).selectExpr(
                "municipio",
                f"{pick_number} AS pick_number",
                "site AS bairro_cod_correios",
                "gain AS newly_covered",
                "residents - gain AS still_uncovered",
            )
        )
    return union_all(selections)
