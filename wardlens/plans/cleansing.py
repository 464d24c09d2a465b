"""Jobs that clean the registry and support maintenance of the name standardisation rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.defaults import DEFAULT_MONTH
from wardlens.functions.codes import extract_municipality_code
from wardlens.functions.measures import sum_columns
from wardlens.functions.text import fold_name
from wardlens.operators.facilities import flag_official_names
from wardlens.operators.graphs import connected_components
from wardlens.operators.joins import lookup, disable_broadcast, with_group_totals
from wardlens.operators.relational import filter_municipality, sort_report, union_all
from wardlens.operators.rule_chains import (
    count_rule_hits,
    with_fired_rules,
    compute_rule_outcomes,
)
from wardlens.operators.rules import (
    apply_aliases,
    apply_qualified_aliases,
    get_resolution_paths,
)
from wardlens.operators.similarity import names_within_edits
from wardlens.plans.study import Study
from wardlens.sources.scratch import materialize, materialize_all
from wardlens.sources.store import Store

CLEAN_REGISTRY_TABLE = "clean_registry"

_SPELLING_KEY = ["municipio", "no_bairro"]


def clean_registry(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    municipality: str | None = None,
) -> DataFrame:
    """Standardise the free-text neighbourhood names and drop facilities matched by delete rules.

    The result is published atomically as a new table; the source is not modified. If
    ``municipality`` is given, only its rules are applied and other rows pass through unchanged.
    """
    cleaned = Study(spark, source, municipality=municipality).cleaned
    return Store(spark, output).publish(CLEAN_REGISTRY_TABLE, cleaned)


def current_facilities(
    spark: SparkSession, source: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Return each facility's latest cleaned version, with its neighbourhood, coordinates and beds.

    Unlike the capacity fact, this counts each facility exactly once, so the indicators build on it.
    """
    return Study(spark, source, month).current.select(
        "co_unidade",
        "municipio",
        "bairro_cod_correios",
        "regiao_nome",
        "no_fantasia",
        "tipo_estabelecimento",
        "tipo_prestador",
        "atende_sus",
        "latitude",
        "longitude",
        "leitos",
        "leitos_sus",
    )


def list_neighbourhoods(
    spark: SparkSession, source: str, municipality: str | None = None
) -> DataFrame:
    """List the raw neighbourhood spellings of each municipality, as the basis for writing rules."""
    rows_with_code = Study(spark, source).registry.filter("co_unidade IS NOT NULL")
    spellings = (
        filter_municipality(rows_with_code, municipality)
        .groupBy(extract_municipality_code().alias("municipio"), "no_bairro")
        .agg(F.count("*").alias("row_count"))
    )
    return sort_report(spellings, _SPELLING_KEY)


def rule_hit_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows and facilities on which each rule fires, including rules that never fire."""
    study = Study(spark, source)
    grouped_paths = get_resolution_paths(study.registry, study.rulebook).groupBy(
        "co_unidade", "municipio", "way"
    )
    delete_flags = study.rules.selectExpr("seq", "bairro_destino IS NULL AS deletes")
    hits = count_rule_hits(study.rules, study.rulebook, grouped_paths.count()).join(
        delete_flags, "seq"
    )
    return hits.select("seq", "municipio", "deletes", "rows_hit", "facilities_hit")


def resolve_rule_chains(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each rule's source spelling through all the rules to its final name.

    A rule is ``shadowed`` if an earlier rule rewrites or deletes its spelling. The ``status`` is
    ``unknown`` if the final name is not in the gazetteer, which excludes the affected facilities
    from the reports.
    """
    study = Study(spark, source)
    outcomes = compute_rule_outcomes(study.rules, study.rulebook)
    return flag_official_names(outcomes, study.neighbourhoods, "final_name").selectExpr(
        "seq",
        "municipio",
        "rules_fired",
        "shadowed",
        "final_name",
        "if(final_name IS NULL, 'deleted', if(is_official, 'known', 'unknown')) AS status",
    )


def trace_cleaning_changes(spark: SparkSession, source: str) -> DataFrame:
    """List each resolution path from a raw spelling to its cleaned name, with its row count.

    ``rules`` lists the rules that fire on the path, in order. ``clean_name`` is null for deletions.
    """
    study = Study(spark, source)
    grouped_paths = get_resolution_paths(study.registry, study.rulebook).groupBy(
        "municipio", "way", "clean_name"
    )
    changes = with_fired_rules(
        study.rules, study.rulebook, grouped_paths.count()
    ).filter("size(fired) > 0")
    return changes.selectExpr(
        "municipio",
        "way.spelling AS no_bairro",
        "array_join(fired, ' > ') AS rules",
        "clean_name",
        "count AS row_count",
    )


def compare_rule_kinds(spark: SparkSession, source: str) -> DataFrame:
    """Compare how many rows match an official name with and without each rule type.

    For each municipality with matches, counts them in the raw data, after plain aliases only,
    after street-number rules only, and after all rules.
    """
    study = Study(spark, source)
    variants = {
        "as_typed": study.registry,
        "with_aliases": apply_aliases(study.registry, study.rules),
        "with_number_rules": apply_qualified_aliases(study.registry, study.rules),
        "with_all_rules": study.cleaned,
    }
    all_variants = union_all(
        variant.withColumn("kind", F.lit(name)) for name, variant in variants.items()
    )
    spellings = all_variants.groupBy(
        extract_municipality_code().alias("municipio"), "no_bairro"
    ).agg(*(F.count_if(F.col("kind") == name).alias(name) for name in variants))
    official_spellings = flag_official_names(
        spellings, study.neighbourhoods, "no_bairro"
    ).filter("is_official")
    return official_spellings.groupBy("municipio").agg(*sum_columns(*variants))


def unmatched_neighbourhoods(spark: SparkSession, source: str) -> DataFrame:
    """List the spellings that match no neighbourhood even after cleaning.

    ``is_rule_target`` flags spellings that a rule itself produces, which indicates a faulty rule.
    """
    study = Study(spark, source)
    rule_targets = study.rules.selectExpr(
        "co_municipio AS municipio",
        "bairro_destino AS no_bairro",
        "true AS is_rule_target",
    )
    flagged = study.leftovers.join(rule_targets.distinct(), _SPELLING_KEY, "left")
    return flagged.fillna({"is_rule_target": False})


def suggest_alias_rules(
    spark: SparkSession, source: str, max_edits: int = 2
) -> DataFrame:
    """Suggest a rule mapping each unmatched spelling to its municipality's closest official name.

    Names are compared by edit distance, ignoring accents, case and leading or trailing spaces. The
    suggestion is null if no name is within ``max_edits``, and ambiguous if ``tied_candidates`` is
    greater than 1.
    """
    study = Study(spark, source)
    spellings, official_names = materialize_all(
        study.leftovers.select(*_SPELLING_KEY, fold_name("no_bairro").alias("typed")),
        study.neighbourhoods.select(
            "municipio",
            "bairro_cod_correios",
            "bairro_nome",
            fold_name("bairro_nome").alias("official"),
        ),
    )
    deduplicated_names = official_names.groupBy("municipio", "official").agg(
        F.expr("min(struct(bairro_cod_correios, bairro_nome)) AS first"),
        F.count("*").alias("tied_candidates"),
    )
    fuzzy_matches = names_within_edits(spellings, official_names, max_edits)
    suggestions = (
        lookup(
            fuzzy_matches,
            disable_broadcast(deduplicated_names),
            ["municipio", "official"],
            "inner",
        )
        .groupBy("municipio", "typed", "edit_distance")
        .agg(
            F.min("first").alias("first"),
            F.sum("tied_candidates").alias("tied_candidates"),
        )
        .groupBy("municipio", "typed")
        .agg(F.expr("min(struct(edit_distance, first, tied_candidates)) AS best"))
    )
    return lookup(spellings, suggestions, ["municipio", "typed"]).selectExpr(
        *_SPELLING_KEY,
        "best.first.*",
        "best.edit_distance",
        "coalesce(best.tied_candidates, 0) AS tied_candidates",
    )


def duplicate_facility_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group the codes that refer to the same facility, to avoid double counting.

    Codes are linked if they share a municipality, street and number, plus a trade or legal name.
    Groups are the connected components of those links. Each code is linked only to the minimum
    code with the same match key, which yields the same components as linking all pairs.
    """

    def normalize_sql(column: str) -> str:
        return f"nullif(lower(trim({column})), '')"

    match_key = ["municipio", "street", "number", "kind", "name"]
    match_records = (
        Study(spark, source)
        .registry.withColumn("municipio", extract_municipality_code())
        .selectExpr(
            "co_unidade AS node",
            "municipio",
            f"{normalize_sql('no_logradouro')} AS street",
            f"nullif({normalize_sql('nu_endereco')}, 's/n') AS number",
            f"posexplode(array({normalize_sql('no_fantasia')}, {normalize_sql('no_razao_social')})) AS (kind, name)",
        )
        .dropna()
    )
    duplicate_keys = (
        match_records.groupBy(*match_key)
        .agg(F.min("node").alias("other"), F.max("node").alias("last"))
        .filter("other != last")
    )
    edges = lookup(match_records, duplicate_keys, match_key, "inner").select(
        "node", "other"
    )
    groups = with_group_totals(
        materialize(connected_components(edges)),
        ["component"],
        F.min("node").alias("group_code"),
        F.count("*").alias("group_size"),
    )
    return groups.selectExpr("node AS co_unidade", "group_code", "group_size")
