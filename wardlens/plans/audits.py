"""Data quality audits of the sources, and of the warehouse rows dropped or duplicated by errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.defaults import DEFAULT_MONTH
from wardlens.functions.codes import extract_municipality_code
from wardlens.functions.constraints import max_length_condition
from wardlens.functions.labels import is_valid_flag, recode_unknown
from wardlens.functions.months import is_valid_month
from wardlens.functions.sphere import chord_distance, arc_to_chord_km, valid_coordinates
from wardlens.operators import checks, dimensions, facts
from wardlens.operators.beds import (
    BED_KEY,
    corrected_counts,
    has_valid_facility_month,
    with_median_beds,
)
from wardlens.operators.facilities import (
    get_latest_versions,
    flag_official_names,
    join_neighbourhoods,
)
from wardlens.operators.joins import lookup, with_group_totals
from wardlens.operators.proximity import (
    aggregate_by_location,
    sum_within_distance,
    with_point,
)
from wardlens.operators.relational import project_columns, union_all
from wardlens.operators.rules import annotate_registry
from wardlens.plans.study import Study
from wardlens.sources import star
from wardlens.sources.registry import scan_registry
from wardlens.sources.schemas import (
    ACCREDITATIONS,
    BEDS,
    CARE_FLAGS,
    FACILITIES,
    FACILITY_COLUMNS,
    GAZETTEER,
    RULES,
    SERVICES,
)
from wardlens.sources.scratch import materialize
from wardlens.sources.store import Store

QUARANTINE_TABLE = "lost_registry_rows"

NATURAL_KEYS = {
    FACILITIES: ("co_unidade",),
    BEDS: ("co_unidade", "competencia", "co_leito"),
    SERVICES: ("co_unidade", "co_servico"),
    ACCREDITATIONS: ("co_unidade", "co_habilitacao"),
    GAZETTEER: ("municipio_cod_correios", "bairro_nome"),
}
REQUIRED_COLUMNS = {
    FACILITIES: ("co_unidade", "no_bairro", "tipo_estabelecimento", "tipo_prestador"),
    BEDS: ("co_unidade", "competencia"),
    SERVICES: ("co_unidade", "co_servico", "ds_servico_especializado"),
    ACCREDITATIONS: ("co_unidade", "co_habilitacao", "no_habilitacao"),
}


def _union_findings(findings: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(table).alias("table_name"), "*")
        for table, df in findings.items()
    )


def audit_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate or incomplete natural keys, which would duplicate or drop fact rows."""
    max_key_length = max(map(len, NATURAL_KEYS.values()))
    findings = {}
    for table, key in NATURAL_KEYS.items():
        key_exprs = [*key, *["string(NULL)"] * (max_key_length - len(key))]
        violations = checks.check_primary_key(scan_registry(spark, source, table), key)
        findings[table] = violations.selectExpr(
            *(f"{expr} AS key_{i}" for i, expr in enumerate(key_exprs, 1)),
            "row_count",
            "has_null",
        )
    return _union_findings(findings)


def audit_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find orphaned detail rows, and municipalities or rule targets missing from the gazetteer."""
    study = Study(spark, source)
    findings = {
        table: checks.check_foreign_key(
            scan_registry(spark, source, table), study.registry, ["co_unidade"]
        ).select(extract_municipality_code(), "co_unidade", "row_count")
        for table in (BEDS, SERVICES, ACCREDITATIONS)
    }
    findings[FACILITIES] = checks.check_foreign_key(
        study.registry.select(extract_municipality_code().alias("municipio")),
        study.neighbourhoods,
        ["municipio"],
    ).select("municipio", "municipio", "row_count")
    findings[RULES] = checks.check_foreign_key(
        study.rules.selectExpr(
            "co_municipio AS municipio", "bairro_destino AS bairro_nome"
        ),
        study.neighbourhoods,
        ["municipio", "bairro_nome"],
    )
    columns = ("municipio", "missing_value", "row_count")
    return _union_findings({table: df.toDF(*columns) for table, df in findings.items()})


def audit_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Count null and empty values in each source column required by the loads."""
    return _union_findings(
        {
            table: checks.check_not_null(scan_registry(spark, source, table), columns)
            for table, columns in REQUIRED_COLUMNS.items()
        }
    )


def audit_column_types(spark: SparkSession, source: str) -> DataFrame:
    """Count values that exceed the warehouse's length limits or are invalid months or flags."""

    def build_length_checks(
        table: star.Table, column_mapping: dict[str, str]
    ) -> dict[str, Column]:
        limits = table.constraints.on_source(column_mapping).lengths
        return {
            column: F.expr(max_length_condition(column, limit))
            for column, limit in limits.items()
        }

    checks_by_table = {
        FACILITIES: {
            **build_length_checks(star.DIM_FACILITIES, dimensions.FACILITY_SOURCES),
            "atende_sus": is_valid_flag("atende_sus"),
        },
        GAZETTEER: build_length_checks(
            star.DIM_LOCALITIES, dimensions.LOCALITY_SOURCES
        ),
        BEDS: {"competencia": is_valid_month("competencia")},
        SERVICES: {flag: is_valid_flag(flag) for flag in CARE_FLAGS},
    }
    return _union_findings(
        {
            table: checks.check_column_types(
                scan_registry(spark, source, table), column_checks
            )
            for table, column_checks in checks_by_table.items()
        }
    )


def capacity_load_dropouts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Classify each registry row as loaded into the capacity fact, or by its first drop reason.

    Dropped rows are published to a quarantine table for repair, with their raw values and outcome.
    Returns row and facility counts per municipality and outcome.
    """
    study = Study(spark, source)
    localities = study.dimension(star.DIM_LOCALITIES).members.withColumnRenamed(
        "municipio_cod_correios", "municipio"
    )
    known_municipalities = localities.selectExpr(
        "municipio", "true AS is_listed"
    ).distinct()
    valid_facilities, _ = dimensions.split_valid_and_rejected(
        study.cleaned, star.DIM_FACILITIES, dimensions.FACILITY_SOURCES
    )
    valid_codes = valid_facilities.selectExpr(
        "co_unidade", "true AS is_admitted"
    ).distinct()

    annotated = lookup(
        annotate_registry(study.registry, study.rulebook), valid_codes, ["co_unidade"]
    )
    annotated = flag_official_names(
        lookup(annotated, known_municipalities, ["municipio"]), localities, "clean_name"
    )
    outcomes = annotated.selectExpr(
        *FACILITY_COLUMNS,
        "municipio",
        """CASE
            WHEN co_unidade IS NULL THEN 'null_code'
            WHEN deleted THEN 'deleted'
            WHEN is_admitted IS NULL THEN 'rejected'
            WHEN is_listed IS NULL THEN 'unknown_municipality'
            WHEN NOT is_official THEN 'unknown_neighbourhood'
            WHEN coalesce(tipo_estabelecimento, '') = '' THEN 'blank_facility_type'
            WHEN coalesce(tipo_prestador, '') = '' THEN 'blank_provider_type'
            ELSE 'loaded'
        END AS outcome""",
    )
    Store(spark, output).publish(
        QUARANTINE_TABLE, outcomes.filter("outcome != 'loaded'")
    )
    return outcomes.groupBy("municipio", "outcome").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("co_unidade").alias("facilities"),
    )


def reconcile_bed_totals(
    spark: SparkSession, source: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Reconcile each facility's reported beds with the capacity fact: equal, lost or multiplied."""
    study = Study(spark, source, month)
    source_totals = (
        study.beds.filter((F.col("competencia") == month) & F.isnotnull("co_unidade"))
        .groupBy("co_unidade")
        .agg(F.sum("qt_exist").alias("source_beds"))
    )
    fact_totals = study.capacity.groupBy(
        F.col("codigo_unidade").alias("co_unidade")
    ).agg(F.count("*").alias("capacity_rows"), F.sum("leitos").alias("fact_beds"))
    return (
        source_totals.join(fact_totals, "co_unidade", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "fact_beds - source_beds AS difference",
            """CASE
                WHEN capacity_rows = 0 THEN 'lost'
                WHEN fact_beds = source_beds THEN 'equal'
                ELSE 'multiplied'
            END AS verdict""",
        )
    )


def code_label_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find service and accreditation codes with multiple labels, and flag the most frequent label.

    Each extra label adds a dimension row, which fans out the code's fact rows.
    """
    study = Study(spark, source)
    catalogues = {
        "service": (study.services, dimensions.SERVICE_SOURCES),
        "accreditation": (study.accreditations, dimensions.ACCREDITATION_SOURCES),
    }
    raw_labels = union_all(
        project_columns(df, column_mapping, {"catalogue": F.lit(name)})
        for name, (df, column_mapping) in catalogues.items()
    )
    code_key = ["catalogue", "codigo"]
    label_counts = (
        raw_labels.dropna()
        .groupBy(*code_key, "descricao")
        .count()
        .withColumns({"codigo": F.lower("codigo"), "descricao": F.lower("descricao")})
        .groupBy(*code_key, "descricao")
        .agg(F.sum("count").alias("row_count"))
    )
    label_stats = with_group_totals(
        label_counts,
        code_key,
        F.count("*").alias("labels"),
        F.expr("min(struct(-row_count, descricao)).descricao AS usual"),
    )
    return label_stats.filter("labels > 1").selectExpr(
        *label_counts.columns, "descricao = usual AS is_usual"
    )


def audit_label_recoding(spark: SparkSession, source: str) -> DataFrame:
    """List the accreditation labels that the warehouse probably recodes incorrectly.

    The recoding replaces every label that sorts before the not-found sentinel, but keeps the
    sentinel itself. Each row shows the ``loaded`` label and the ``intended`` one, which results
    from replacing only the sentinel.
    """
    return (
        Study(spark, source)
        .accreditations.dropna(subset=["co_habilitacao", "no_habilitacao"])
        .groupBy("co_habilitacao", "no_habilitacao")
        .agg(F.count("*").alias("row_count"))
        .withColumn("loaded", recode_unknown("no_habilitacao", "<"))
        .withColumn("intended", recode_unknown("no_habilitacao", "="))
        .filter("loaded != intended")
    )


def detail_fact_inflation(spark: SparkSession, source: str) -> DataFrame:
    """Count the total and distinct rows of the two detail fact tables before loading them.

    For each fact and municipality, ``fact_rows`` is the number of rows a load writes and
    ``distinct_rows`` the number it writes with ``dedupe``. Duplicates are counted without being
    exploded into rows.
    """
    study = Study(spark, source)
    parents = facts.bucket_parents(
        study.capacity.select("id", "codigo_unidade", "registry_rows")
    )
    links = {
        star.FACT_SERVICES.name: facts.service_links(
            study.services, parents, study.dimension(star.DIM_SERVICES).members
        ),
        star.FACT_ACCREDITATIONS.name: facts.accreditation_links(
            study.accreditations,
            parents,
            study.dimension(star.DIM_ACCREDITATIONS).members,
        ),
    }
    return (
        _union_findings(
            {name: df.select("co_unidade", "copies") for name, df in links.items()}
        )
        .groupBy("table_name", extract_municipality_code().alias("municipio"))
        .agg(F.sum("copies").alias("fact_rows"), F.count("*").alias("distinct_rows"))
    )


def audit_coordinates(
    spark: SparkSession, source: str, distance_km: float = 25.0
) -> DataFrame:
    """Validate each facility's raw coordinates and list the implausible ones.

    A point is plausible if it is within ``distance_km`` of its neighbourhood's centre or, if there
    is none, of any centre in its municipality. The ``finding`` is ``swapped`` or ``wrong_sign`` if
    correcting that error makes the point plausible; ``latitude`` and ``longitude`` then hold the
    corrected values. Otherwise it is ``missing`` for a null or (0, 0), ``out_of_range``,
    ``unchecked`` if the municipality has no centre to compare with, or ``misplaced``.
    """
    study = Study(spark, source)
    latest_versions = get_latest_versions(study.cleaned).withColumn(
        "municipio", extract_municipality_code()
    )
    neighbourhood_centres = with_point(study.neighbourhoods).selectExpr(
        "bairro_cod_correios", "point AS centre"
    )
    facilities = materialize(
        lookup(
            join_neighbourhoods(latest_versions, study.neighbourhoods),
            neighbourhood_centres,
            ["bairro_cod_correios"],
        ).selectExpr(
            *("co_unidade", "municipio", "bairro_cod_correios", "centre"),
            *("nu_latitude AS y", "nu_longitude AS x"),
        )
    )
    candidates_sql = """stack(5,
        1, 'plausible',  y,  x,
        2, 'swapped',    x,  y,
        3, 'wrong_sign', -y, -x,
        4, 'wrong_sign', -y, x,
        5, 'wrong_sign', y,  -x
    ) AS (preference, finding, north, east)"""
    candidates = with_point(
        facilities.selectExpr("*", candidates_sql).withColumns(
            valid_coordinates("north", "east")
        )
    ).withColumn("reading", F.struct("preference", "finding", "latitude", "longitude"))

    centres = aggregate_by_location(
        study.neighbourhoods, F.count("*").alias("centres"), keys=["municipio"]
    )
    without_centre = candidates.filter("centre IS NULL").select(
        "co_unidade", "reading", "municipio", "point"
    )
    plausible_candidates = [
        candidates.filter(
            f"{chord_distance('point', 'centre')} <= {arc_to_chord_km(distance_km)}D"
        ),
        sum_within_distance(
            without_centre, centres, distance_km, ["centres"], within=["municipio"]
        ),
    ]
    best_candidates = (
        union_all(df.select("co_unidade", "reading") for df in plausible_candidates)
        .groupBy("co_unidade")
        .agg(F.min("reading").alias("best"))
    )
    municipalities_with_centre = centres.selectExpr(
        "municipio", "true AS has_centre"
    ).distinct()
    finding_sql = """CASE
        WHEN best IS NOT NULL THEN best.finding
        WHEN y IS NULL OR x IS NULL OR (y = 0 AND x = 0) THEN 'missing'
        WHEN abs(y) > 90 OR abs(x) > 180 THEN 'out_of_range'
        WHEN has_centre IS NULL THEN 'unchecked'
        ELSE 'misplaced'
    END AS finding"""
    return (
        lookup(
            facilities.join(best_candidates, "co_unidade", "left"),
            municipalities_with_centre,
            ["municipio"],
        )
        .selectExpr(
            "co_unidade",
            "bairro_cod_correios",
            finding_sql,
            "best.latitude",
            "best.longitude",
        )
        .filter("finding != 'plausible'")
    )


def audit_bed_counts(
    spark: SparkSession, source: str, spike_factor: float = 10.0
) -> DataFrame:
    """Find invalid or implausible bed counts that no later report has corrected.

    Checks the latest report for each facility, month and bed type, and returns one row per
    ``fault``: a count is ``missing`` or ``negative``, ``sus_exceeds_total``, or the total is a
    ``spike`` of over ``spike_factor`` times ``usual_beds``, the median of its other months.
    """
    reports = Study(spark, source).beds.filter(
        has_valid_facility_month() & F.isnotnull("co_leito")
    )
    total_beds = F.col("qt_exist")
    sus_beds = F.col("qt_sus")
    fault_conditions = {
        "missing": total_beds.isNull() | sus_beds.isNull(),
        "negative": (total_beds < 0) | (sus_beds < 0),
        "sus_exceeds_total": (total_beds >= 0) & (sus_beds > total_beds),
        "spike": total_beds > spike_factor * F.col("usual_beds"),
    }
    faults = F.array_compact(
        F.array(
            *(F.when(condition, fault) for fault, condition in fault_conditions.items())
        )
    )
    return with_median_beds(corrected_counts(reports)).select(
        *BED_KEY, F.explode(faults).alias("fault"), total_beds, sus_beds, "usual_beds"
    )
