"""Jobs that load the star schema: one table at a time, in full, or incrementally by month.

Every load is validated against the declared constraints and published atomically with the tables
it references, so a failed or interrupted load changes nothing. Keys are derived from content, so
they are stable across reruns. Facts are partitioned by month, and a load overwrites only its own
partitions. A fact load inserts missing dimension members and leaves existing ones unchanged; those
are updated only by a dimension load or a full build. Without a ``warehouse`` folder, the tables
are temporary and last until the application ends.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.defaults import DEFAULT_NEXT_MONTH, DEFAULT_MONTH, DEFAULT_MUNICIPALITY
from wardlens.functions.codes import extract_municipality_code
from wardlens.functions.keys import surrogate_key
from wardlens.functions.measures import sum_columns
from wardlens.operators import dimensions, members, reports
from wardlens.operators.checks import TableSize
from wardlens.operators.facts import denormalize_capacity, with_detail_counts
from wardlens.operators.joins import lookup, lookup_dimensions
from wardlens.operators.relational import project_columns, repeat_rows
from wardlens.plans import loading, mending
from wardlens.plans.study import Study
from wardlens.sources import star
from wardlens.sources.lookups import Keys
from wardlens.sources.scratch import materialize, run_concurrently
from wardlens.sources.store import Store


def build_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    month: str = DEFAULT_MONTH,
    cutoff: str | None = None,
) -> DataFrame:
    """Build, validate and publish all ten tables for one month.

    Returns each table's row, distinct key and orphaned row counts from validation. Other months,
    and dimension members that only they reference, are neither read nor counted. ``cutoff`` keeps
    only registry rows updated before that UTC day.
    """
    study = Study(spark, source, month, cutoff=cutoff)
    table_sizes = loading.build(Store(spark, warehouse), study)
    size_structs = [
        F.struct(*map(F.lit, (table.name, *size)))
        for table, size in table_sizes.items()
    ]
    schema_ddl = ", ".join(
        ["table_name string", *(f"{name} long" for name in TableSize._fields)]
    )
    sizes_array = F.array(
        *(size_struct.cast(f"struct<{schema_ddl}>") for size_struct in size_structs)
    )
    return spark.range(1, numPartitions=1).select(F.inline(sizes_array))


def append_warehouse_month(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    month: str = DEFAULT_NEXT_MONTH,
) -> DataFrame:
    """Append one month to a warehouse, loading missing dimension members and all three facts.

    The facts are matched against the stored dimensions. Existing members and other months are left
    unchanged, and a rerun overwrites this month only if its sources have changed. If ``warehouse``
    is given, it must already contain a warehouse.

    Returns capacity row, bed and detail row totals by stored month, municipality and provider type.
    ``new_member_rows`` counts the capacity rows whose facility version was inserted by that month.
    """
    store = Store(spark, warehouse)
    if warehouse:
        loading.require_warehouse(store)
    loading.append_month(store, Study(spark, source, month))

    published = store.latest()
    table_dfs = {table: published.read(table.name) for table in star.TABLES}
    facilities_df = members.with_provenance(published, star.DIM_FACILITIES).select(
        "id",
        extract_municipality_code("codigo_unidade").alias("municipio"),
        "arrival",
        "first_month",
    )
    parent_dfs = {
        "id_estabelecimento": facilities_df,
        "id_tempo": table_dfs[star.DIM_PERIODS],
        "id_tipo_prestador": table_dfs[star.DIM_PROVIDER_TYPES].toDF(
            "id", "tipo_prestador"
        ),
    }
    is_new_member = f"arrival = '{members.ADDED}' AND first_month = format_string('%04d/%02d', ano, mes)"
    return (
        lookup_dimensions(
            with_detail_counts(table_dfs[star.FACT_CAPACITY], table_dfs), parent_dfs
        )
        .groupBy("ano", "mes", "municipio", "tipo_prestador")
        .agg(
            *_build_capacity_aggregates(),
            F.count_if(F.expr(is_new_member)).alias("new_member_rows"),
        )
    )


def _build_capacity_aggregates() -> list[Column]:
    return [
        F.count("*").alias("capacity_rows"),
        *sum_columns("leitos", "leitos_sus", *star.DETAIL_COUNTS),
    ]


def run_city_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    municipality: str = DEFAULT_MUNICIPALITY,
    month: str = DEFAULT_MONTH,
) -> DataFrame:
    """Publish one city's warehouse and its three regional reports, replacing any earlier study.

    Returns capacity row, bed and detail row totals by region and provider type.
    """
    with Store(spark, output).release() as release:
        loading.drop_warehouse(release)
        table_dfs, _ = loading.WarehouseLoader(
            release, Study(spark, source, month, municipality)
        ).build()
        capacity_df = materialize(
            denormalize_capacity(table_dfs[star.FACT_CAPACITY], table_dfs)
        )
        localities_df = table_dfs[star.DIM_LOCALITIES].withColumnRenamed(
            "municipio_cod_correios", "municipio"
        )
        report_dfs = {
            "region_profile": reports.region_profile(localities_df),
            "region_provider_profile": reports.region_provider_profile(capacity_df),
            "region_provider_counts": reports.region_provider_counts(capacity_df),
        }
        run_concurrently(
            spark, [partial(release.replace, *report) for report in report_dfs.items()]
        )

    return (
        with_detail_counts(capacity_df, table_dfs)
        .groupBy("regiao_nome", "regiao_descricao", "tipo_prestador")
        .agg(*_build_capacity_aggregates())
    )


def _load_dimension(
    study: Study, warehouse: str | None, table: star.Table, **options
) -> DataFrame:
    return loading.load_dimension(
        Store(study.spark, warehouse), study, table, **options
    )


def load_dim_periods(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    month: str = DEFAULT_MONTH,
) -> DataFrame:
    """Load the time dimension: the study month and every well-formed month with bed reports."""
    study = Study(spark, source, month)
    period_rows = dimensions.reported_periods(study.beds).collect()
    months = {month, *(row.competencia for row in period_rows)}
    return _load_dimension(study, warehouse, star.DIM_PERIODS, months=months)


def load_dim_localities(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the locality dimension: one row per neighbourhood with names within length limits."""
    return _load_dimension(Study(spark, source), warehouse, star.DIM_LOCALITIES)


def load_dim_facilities(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the facility dimension: distinct cleaned registry rows with codes within length limits."""
    return _load_dimension(Study(spark, source), warehouse, star.DIM_FACILITIES)


def load_dim_facility_types(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the distinct non-empty facility types in the cleaned registry, ignoring case."""
    return _load_dimension(Study(spark, source), warehouse, star.DIM_FACILITY_TYPES)


def load_dim_provider_types(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the distinct non-empty provider types in the cleaned registry, ignoring case."""
    return _load_dimension(Study(spark, source), warehouse, star.DIM_PROVIDER_TYPES)


def load_dim_services(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Load the service dimension: one row per code and label, ignoring case."""
    return _load_dimension(Study(spark, source), warehouse, star.DIM_SERVICES)


def load_dim_accreditations(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    unknown_op: str = "<",
) -> DataFrame:
    """Load the accreditation dimension: one row per code and recoded label, ignoring case.

    Labels that sort before the not-found sentinel are recoded as "unknown". With ``unknown_op``
    set to ``=``, only the sentinel is recoded. Later loads into the warehouse reuse this setting.
    """
    study = Study(spark, source)
    return _load_dimension(
        study, warehouse, star.DIM_ACCREDITATIONS, unknown_op=unknown_op
    )


def load_fact_capacity(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    month: str = DEFAULT_MONTH,
) -> DataFrame:
    """Load the month's capacity fact: each facility's locality, types and bed totals.

    Returns the stored rows with foreign keys resolved to their dimension attributes.
    """
    fact = star.FACT_CAPACITY
    release = loading.load_fact(
        Store(spark, warehouse), Study(spark, source, month), fact
    ).release
    dimension_dfs = {table: release.read(table.name) for table in fact.parents.values()}
    return denormalize_capacity(release.read(fact.name, [month]), dimension_dfs).select(
        "id",
        "ano",
        "mes",
        "codigo_unidade",
        "nome_fantasia",
        "bairro_cod_correios",
        "tipo_estabelecimento",
        "tipo_prestador",
        "leitos",
        "leitos_sus",
        "atende_sus",
    )


def _load_detail_fact(
    study: Study, warehouse: str | None, table: star.Table, dedupe: bool
) -> DataFrame:
    load = loading.load_fact(Store(study.spark, warehouse), study, table, dedupe)
    locality_lookup = {"id_localidade": load.release.read(star.DIM_LOCALITIES.name)}
    capacity_df = lookup_dimensions(load.parents[study.month].rows, locality_lookup)
    parent_dfs = {
        foreign_key: (
            capacity_df
            if parent is star.FACT_CAPACITY
            else load.release.read(parent.name)
        )
        for foreign_key, parent in table.parents.items()
    }
    attribute_cols = [name for name in table.fields if name not in parent_dfs]
    return lookup_dimensions(
        load.release.read(table.name, [study.month]), parent_dfs
    ).select(
        "id",
        "codigo_unidade",
        "bairro_cod_correios",
        "codigo",
        "descricao",
        *attribute_cols,
    )


def load_fact_services(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    month: str = DEFAULT_MONTH,
    dedupe: bool = False,
) -> DataFrame:
    """Load the month's services fact: each capacity row's services, with four care flags.

    Duplicate source rows fan out into extra fact rows unless ``dedupe`` is set.
    """
    return _load_detail_fact(
        Study(spark, source, month), warehouse, star.FACT_SERVICES, dedupe
    )


def load_fact_accreditations(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    month: str = DEFAULT_MONTH,
    dedupe: bool = False,
) -> DataFrame:
    """Load the month's accreditations fact: the accreditations of each capacity row's facility.

    Duplicate source rows fan out into extra fact rows unless ``dedupe`` is set.
    """
    return _load_detail_fact(
        Study(spark, source, month), warehouse, star.FACT_ACCREDITATIONS, dedupe
    )


def backfill_capacity_months(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    reload: Sequence[str] = (),
    months_per_release: int = 12,
) -> DataFrame:
    """Backfill the capacity fact for every reported month that is missing or stale.

    A month is stale if its bed rows, the registry, the rules or the gazetteer have changed since
    it was loaded. Only changed capacity and detail rows are replaced; months listed in ``reload``
    are rewritten in full. Months are published in batches, so an interrupted backfill resumes
    where it left off. Returns the stored row and bed totals by municipality and month.
    """
    store = Store(spark, warehouse)
    fact = star.FACT_CAPACITY
    mending.backfill(store, Study(spark, source), reload, months_per_release)

    published = store.latest()
    parent_dfs = {
        key: published.read(fact.parents[key].name)
        for key in ("id_tempo", "id_localidade")
    }
    locality_totals_df = (
        published.read(fact.name)
        .groupBy(*parent_dfs)
        .agg(
            F.count("*").alias("capacity_rows"),
            F.count("leitos").alias("rows_with_beds"),
            *sum_columns("leitos", "leitos_sus"),
        )
    )
    return (
        lookup_dimensions(locality_totals_df, parent_dfs)
        .groupBy(F.col("municipio_cod_correios").alias("municipio"), "ano", "mes")
        .agg(*sum_columns("capacity_rows", "rows_with_beds", "leitos", "leitos_sus"))
    )


def match_loaded_facilities(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Preview a reload by repeating each distinct cleaned row once per matching dimension row.

    Rows are matched on facility code against the dimension in ``warehouse`` if given, otherwise
    against one built from the sources. When the source has few facilities, only their row groups
    are read from the stored dimension. Nothing is written.
    """
    study = Study(spark, source)
    table = star.DIM_FACILITIES
    if warehouse:
        facility_keys = Keys(study.registry.select("co_unidade"))
        versions_df = facility_keys.pick(
            Store(spark, warehouse).read(table.name), table.lookup_key
        )
    else:
        versions_df = study.dimension(table).members
    version_counts_df = (
        versions_df.groupBy("codigo_unidade").count().toDF("co_unidade", "matches")
    )
    matched_df = lookup(
        study.cleaned.distinct(), version_counts_df, ["co_unidade"], "inner"
    )
    key_exprs = {"id": surrogate_key("reload", *dimensions.VERSION_KEY_EXPRS, "copy")}
    preview_df = project_columns(
        repeat_rows(matched_df, "matches"), dimensions.FACILITY_SOURCES, key_exprs
    )
    return table.conform(preview_df)
