"""Corrects manually entered neighbourhood names in the registry using a compiled rulebook."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.codes import extract_municipality_code
from wardlens.operators.rulebook import Rulebook, compile_rules


def _resolve_names(registry: DataFrame, rulebook: Rulebook) -> DataFrame:
    keyed_registry = registry.withColumn("municipio", extract_municipality_code())
    return rulebook.resolve(keyed_registry, ["municipio"], "no_bairro", "nu_endereco")


def annotate_registry(registry: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Add ``municipio``, ``clean_name`` and a ``deleted`` flag to every registry row."""
    deleted_sql = "is_known AND outcome IS NULL AS deleted"
    return _resolve_names(registry, rulebook).selectExpr(
        *registry.columns, "municipio", "outcome AS clean_name", deleted_sql
    )


def get_resolution_paths(registry: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Return the facility code, ``way`` and ``clean_name`` of rows whose spelling is in the rules.

    ``way`` identifies the resolution path: the spelling, plus the street number if a
    number-specific rule matches.
    """
    path_sql = "struct(no_bairro AS spelling, if(is_diverted, nu_endereco, NULL) AS number) AS way"
    matched_df = _resolve_names(registry, rulebook).filter("is_known")
    return matched_df.selectExpr(
        "co_unidade", "municipio", path_sql, "outcome AS clean_name"
    )


def apply_rulebook(registry: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Correct the registry's neighbourhood names and drop the rows that a rule deletes."""
    return (
        annotate_registry(registry, rulebook)
        .filter("NOT deleted")
        .withColumn("no_bairro", F.col("clean_name"))
        .selectExpr(*registry.columns)
    )


def apply_ordered_rules(registry: DataFrame, rules: DataFrame) -> DataFrame:
    """Compile and apply the rules, with the same result as running them sequentially."""
    return apply_rulebook(registry, compile_rules(rules))


def apply_aliases(registry: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply only the rules that rename a spelling regardless of street number."""
    aliases = rules.filter("nu_endereco IS NULL AND bairro_destino IS NOT NULL")
    return apply_ordered_rules(registry, aliases)


def apply_qualified_aliases(registry: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply only the rules that disambiguate a spelling by street number."""
    aliases = rules.filter("nu_endereco IS NOT NULL AND bairro_destino IS NOT NULL")
    return apply_ordered_rules(registry, aliases)


def delete_scoped(
    registry: DataFrame, excluded_names: Iterable[str], municipality: str
) -> DataFrame:
    """Drop a municipality's rows that name a listed place outside it. Rows with nulls are kept."""
    is_excluded = F.col("co_unidade").startswith(municipality) & F.col(
        "no_bairro"
    ).isin(list(excluded_names))
    return registry.filter(~is_excluded.eqNullSafe(True))
