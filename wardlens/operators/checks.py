"""Integrity checks. Parquet does not enforce constraints, so each check queries for violations."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from wardlens.operators.changes import checksum, row_hash
from wardlens.operators.relational import union_all
from wardlens.sources.lookups import Keys
from wardlens.sources.scratch import materialize
from wardlens.sources.star import DIM_PERIODS, FACT_CAPACITY, FACTS, TABLES, Table

Tables = Mapping[Table, DataFrame]
MonthSplit = tuple[list[str], list[str]]

_MONTH_KEY = "id_tempo"
_DIMENSION_KEYS = [key for key in FACT_CAPACITY.parents if key != _MONTH_KEY]


class IntegrityError(Exception):
    """Raised when tables violate their declared constraints."""


class TableSize(NamedTuple):
    """Counts for a table that passed its checks and therefore has no orphan rows."""

    row_count: int = 0
    distinct_ids: int = 0
    orphan_rows: int = 0


def check_primary_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``row_count`` and ``has_null``."""
    return (
        rows.groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "has_null", F.expr(" OR ".join(f"{column} IS NULL" for column in key))
        )
        .filter("row_count > 1 OR has_null")
    )


def check_foreign_key(
    child: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return child keys missing from the parent, with ``row_count``. Null keys are ignored."""
    child_keys = (
        child.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"))
    )
    # An anti join would be pushed below the aggregation and shuffle every child row.
    parent_keys = parent.select(*key).distinct().withColumn("known", F.lit(True))
    return (
        child_keys.join(parent_keys, list(key), "left")
        .filter("known IS NULL")
        .drop("known")
    )


def _aggregate_per_column(
    rows: DataFrame, measures: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Aggregate several columns in one scan, and return one row per column."""
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(measure.alias(name) for name, measure in column_measures.items()),
        )
        for column, column_measures in measures.items()
    ]
    return rows.agg(F.array(*column_stats).alias("findings")).select(
        F.inline("findings")
    )


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``total_rows``, ``null_rows`` and ``empty_rows`` for each string column."""
    return _aggregate_per_column(
        rows,
        {
            column: {
                "total_rows": F.count("*"),
                "null_rows": F.count_if(F.isnull(column)),
                "empty_rows": F.count_if(F.col(column) == ""),
            }
            for column in columns
        },
    )


def check_column_types(rows: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Return each column's checked and invalid value counts, and its minimum invalid value.

    Nulls are ignored. To validate a cast, pass ``col(name).try_cast(type).isNotNull()``.
    """
    bad_values = {
        column: F.when(~is_valid, F.col(column).cast("string"))
        for column, is_valid in predicates.items()
    }
    return _aggregate_per_column(
        rows,
        {
            column: {
                "checked_rows": F.count(column),
                "bad_rows": F.count(bad_value),
                "least_bad_value": F.min(bad_value),
            }
            for column, bad_value in bad_values.items()
        },
    )


def _table_name() -> Column:
    """Map the ``position`` index to its table name. Indices are cheaper to shuffle than names."""
    names = ", ".join(f"'{table.name}'" for table in TABLES)
    return F.expr(f"elt(position + 1, {names}) AS table_name")


def mark_duplicate_months(
    capacity: DataFrame, validated: DataFrame | None = None, is_whole: bool = False
) -> DataFrame:
    """Flag months whose dimension keys duplicate those of an unflagged month, by checksum.

    A month with a constraint violation is never flagged, so later checks only reread the ids of
    flagged months. These are listed under ``months`` in the flag's metadata. ``validated`` holds
    stored months with known-valid foreign keys; a month that duplicates one of them is flagged too.

    Months written in full are usually identical and have no stored ids to compare against. With
    ``is_whole``, one scan therefore checks both month equality and id uniqueness, and the metadata
    records whether the ids are ``distinct``.
    """
    totals = _get_totals_if_ids_unique(capacity) if is_whole else None
    month_split = totals and _compare_months_from_totals(capacity, validated, totals)
    duplicates, unflagged = month_split or _compare_months(capacity, validated)
    # Parquet can skip row groups for a list of months to include, but not a long exclusion list.
    is_duplicate = ~(F.col(_MONTH_KEY).isin(unflagged) | F.isnull(_MONTH_KEY))
    metadata = {"months": duplicates, "distinct": totals is not None}
    return capacity.select("*", is_duplicate.alias("is_repeat", metadata=metadata))


def _get_totals_if_ids_unique(capacity: DataFrame) -> Row | None:
    """Return overall totals observed during the id uniqueness check, or None if it fails."""
    rows = capacity.select(
        "id",
        _MONTH_KEY,
        row_hash(_DIMENSION_KEYS).alias("digest"),
        F.expr(FACT_CAPACITY.constraints.breach()).alias("breach"),
    )
    observation = Observation()
    observed = rows.observe(
        observation,
        F.count("*").alias("rows"),
        checksum(F.col("digest")).alias("references"),
        F.count("breach").alias("breaches"),
        F.collect_set(_MONTH_KEY).alias("months"),
    )
    return (
        Row(**observation.get)
        if _verify_unique_by_hash({FACT_CAPACITY: observed}, {})
        else None
    )


def _compare_months_from_totals(
    capacity: DataFrame, validated: DataFrame | None, totals: Row
) -> MonthSplit | None:
    """Fast path for :func:`_compare_months` when the totals are a multiple of one month's."""
    if totals.breaches:
        return None
    months = sorted(totals.months)
    unflagged = months[:1] if validated is None else []
    baseline = (
        capacity.filter(F.col(_MONTH_KEY).isin(unflagged)) if unflagged else validated
    )
    row_count, key_checksum = baseline.agg(
        F.count("*"), checksum(row_hash(_DIMENSION_KEYS))
    ).first()
    expected = row_count * len(months), int(key_checksum or 0) * len(months)
    if (totals.rows, int(totals.references)) != expected:
        return None
    return months[len(unflagged) :], unflagged


def _compare_months(capacity: DataFrame, validated: DataFrame | None) -> MonthSplit:
    """Split the months into those that duplicate another month and those that do not."""
    key_checksum = checksum(row_hash(_DIMENSION_KEYS))
    violation_count = F.count(F.expr(FACT_CAPACITY.constraints.breach()))
    summary = F.struct(F.count("*"), key_checksum)
    rows = capacity.withColumn("is_new", F.lit(True))
    if validated is not None:
        rows = rows.unionByName(validated.withColumn("is_new", F.lit(False)))
    stats = rows.groupBy("is_new", _MONTH_KEY).agg(summary, violation_count).collect()
    new_months = [
        (month, signature, violations)
        for is_new, month, signature, violations in stats
        if is_new
    ]
    valid_months = {
        month: signature
        for month, signature, violations in new_months
        if not violations
    }
    canonical_months = {signature: month for month, signature in valid_months.items()}
    canonical_months |= {
        signature: None for is_new, _, signature, _ in stats if not is_new
    }
    duplicates = [
        month
        for month, signature in valid_months.items()
        if canonical_months[signature] != month
    ]
    return duplicates, [
        month for month, _, _ in new_months if month not in (None, *duplicates)
    ]


def _is_marked_distinct(rows: DataFrame) -> bool:
    return "is_repeat" in rows.columns and rows.schema["is_repeat"].metadata["distinct"]


def _get_duplicate_month_keys(rows: DataFrame) -> DataFrame:
    """Return the month keys flagged by :func:`mark_duplicate_months`, reading only metadata."""
    months = F.lit(rows.schema["is_repeat"].metadata["months"]).cast("array<string>")
    return rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(months).alias(_MONTH_KEY)
    )


def _select_key_references(rows: DataFrame, column: str) -> DataFrame:
    """Select a key column, skipping the redundant references of duplicate months."""
    if column == "id" or "is_repeat" not in rows.columns:
        return rows.select(column)
    references = rows.filter("NOT is_repeat").select(column)
    return (
        references.union(_get_duplicate_month_keys(rows))
        if column == _MONTH_KEY
        else references
    )


def _find_unreferenced_tables(
    candidates: Collection[Table], tables: Collection[Table]
) -> set[Table]:
    return set(candidates) - {
        parent for table in tables for parent in table.parents.values()
    }


def _verify_unique_by_hash(added: Tables, kept: Tables) -> dict[Table, TableSize]:
    """Return the size of each added table whose id hashes are unique, including against kept ids.

    Distinct hashes prove distinct ids at a quarter of the bytes. Other tables fall back to a full
    id comparison, so a hash collision never fails a load.
    """

    def hash_ids(tables: Tables) -> DataFrame:
        ids = union_all(
            _column_key_records(rows, "id", table) for table, rows in tables.items()
        )
        return ids.select("position", _key_hash())

    if not added:
        return {}
    keys = hash_ids(added)
    if stored := {table: kept[table] for table in added if table in kept}:
        keys = materialize(keys)
        keys = keys.union(Keys(keys.select("key")).pick(hash_ids(stored), "key"))
    counts = keys.repartition("key").groupBy("position", "key").count()
    sizes = counts.groupBy("position").agg(F.sum("count"), F.count("*")).collect()
    return {
        TABLES[position]: TableSize(rows, ids)
        for position, rows, ids in sizes
        if rows == ids
    }


def _key_hash() -> Column:
    return F.xxhash64("position", "text").alias("key")


def _build_key_records(tables: Tables, verified: Collection[Table] = ()) -> DataFrame:
    """Unpivot each row into records for its primary key, foreign keys and any violation.

    Primary keys and violations have a ``weight`` of 1, and foreign keys a weight of 0. Primary keys
    of the ``verified`` tables are omitted.
    """
    records = []
    for table, rows in tables.items():
        if "is_repeat" in rows.columns:
            records.append(
                _column_key_records(
                    _get_duplicate_month_keys(rows), _MONTH_KEY, DIM_PERIODS
                )
            )
            if table not in verified:
                records.append(
                    _column_key_records(rows.filter("is_repeat"), "id", table)
                )
            rows = rows.filter("NOT is_repeat")
        stack_args = [f"{TABLES.index(table)}, {table.constraints.breach()}, true, 1"]
        if table not in verified:
            stack_args.append(f"{TABLES.index(table)}, id, false, 1")
        for key, parent in table.parents.items():
            stack_args.append(f"{TABLES.index(parent)}, {key}, false, 0")
        unpivot_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, text, is_breach, weight)"
        records.append(rows.selectExpr(unpivot_expr))
    return union_all(records)


def _column_key_records(rows: DataFrame, column: str, table: Table) -> DataFrame:
    """Build key records from one column: ``id`` defines the table's keys, others reference them."""
    weight = str(int(column == "id"))
    records = _select_key_references(rows, column).selectExpr(
        str(TABLES.index(table)), column, "false", weight
    )
    return records.toDF("position", "text", "is_breach", "weight")


def _foreign_key_records(tables: Tables, parent: Table) -> list[DataFrame]:
    return [
        _column_key_records(rows, key, parent)
        for table, rows in tables.items()
        for key, referenced in table.parents.items()
        if referenced is parent
    ]


def _aggregate_key_records(statements: DataFrame) -> DataFrame:
    """Return one record per key or violation, with the weights summed."""
    non_null = statements.filter("text IS NOT NULL")
    return non_null.groupBy("position", "text", "is_breach").agg(
        F.sum("weight").alias("weight")
    )


def _summarise_key_records(statements: DataFrame) -> DataFrame:
    """Count keys and rows by table and ``problem``, which is null for valid keys.

    One aggregation checks all constraints, and partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    problem = """CASE
        WHEN is_breach THEN text
        WHEN weight = 0 THEN 'id is referred to but absent'
        WHEN weight > 1 THEN 'id is repeated'
    END"""
    return (
        _aggregate_key_records(statements)
        .groupBy(_table_name(), F.expr(problem).alias("problem"))
        .agg(
            F.expr("sum(if(is_breach, weight, 1)) AS cases"),
            F.sum("weight").alias("rows"),
        )
    )


def _require_no_problem(statements: DataFrame) -> list[Row]:
    counts = _summarise_key_records(statements).collect()
    errors = sorted(
        f"{name}: {problem} ({n})" for name, problem, n, _ in counts if problem
    )
    if errors:
        raise IntegrityError("; ".join(errors))
    return counts


def count_constraint_violations(tables: Tables) -> DataFrame:
    """Count violations of every constraint declared on the tables, by table and ``problem``.

    ``tables`` must include the parents of each table.
    """
    return (
        _summarise_key_records(_build_key_records(tables))
        .filter("problem IS NOT NULL")
        .drop("rows")
    )


def require_integrity(tables: Tables) -> dict[Table, TableSize]:
    """Validate all constraints and return each table's size, counted during validation.

    Raises :class:`IntegrityError`, listing each violated constraint, if any check fails.
    """
    leaf_tables = _find_unreferenced_tables(FACTS, tables)
    verified_sizes = _verify_unique_by_hash(
        {t: rows for t, rows in tables.items() if t in leaf_tables}, {}
    )
    counts = _require_no_problem(_build_key_records(tables, verified_sizes))
    sizes_by_name = {name: TableSize(rows, keys) for name, _, keys, rows in counts}
    return {
        table: sizes_by_name.get(table.name, TableSize()) for table in tables
    } | verified_sizes


def _filter_to_matching_keys(
    lookup_records: list[DataFrame], candidates: list[DataFrame]
) -> DataFrame:
    """Filter ``candidates`` to the keys in ``lookup_records``, shuffling few non-matching rows.

    ``lookup_records`` are read more than once, so they should be materialized.
    """
    keys = Keys(union_all(lookup_records).select(_key_hash()))
    return keys.pick(
        union_all(candidates).dropna().select("*", _key_hash()), "key"
    ).drop("key")


def _store_unresolved_key_records(
    statements: DataFrame, recheck_tables: Collection[Table]
) -> DataFrame:
    """Materialize :func:`_aggregate_key_records`, dropping keys that are defined exactly once.

    Keys of ``recheck_tables`` are retained, as other rows may still define or reference them.
    """
    needs_recheck = F.col("position").isin(
        [TABLES.index(table) for table in recheck_tables]
    )
    return materialize(
        _aggregate_key_records(statements).filter(
            F.expr("is_breach OR weight != 1") | needs_recheck
        )
    )


def build_incremental_key_records(
    added: Tables, kept: Tables, removed: Tables, distinct: Collection[Table] = ()
) -> list[DataFrame]:
    """Build key records for the ``added`` rows, plus the ``kept`` rows' records for affected keys.

    Kept rows are searched for references to ``removed`` keys, and for definitions of those keys or
    of any key that added rows define or reference. Added ids of the ``distinct`` tables are known
    to be new and unique. Added rows are read once, as their records also serve as the lookup keys.
    """
    records = (
        [
            _build_key_records(
                added, _find_unreferenced_tables(distinct, [*added, *kept])
            )
        ]
        if added
        else []
    )
    parents_with_deletes = [
        table for table in removed if _foreign_key_records(kept, table)
    ]
    recheck_tables = {
        *parents_with_deletes,
        *(table for table in added if table in kept and table not in distinct),
    }
    lookup_tables = [
        table
        for table in kept
        if table in recheck_tables or _foreign_key_records(added, table)
    ]
    if lookup_tables:
        records = [_store_unresolved_key_records(df, recheck_tables) for df in records]
    if parents_with_deletes:
        removed_keys = [
            _column_key_records(removed[table], "id", table)
            for table in parents_with_deletes
        ]
        references = [
            df
            for table in parents_with_deletes
            for df in _foreign_key_records(kept, table)
        ]
        records.append(
            materialize(_filter_to_matching_keys(removed_keys, references).distinct())
        )
    existing_keys = [
        _column_key_records(kept[table], "id", table) for table in lookup_tables
    ]
    return (
        [*records, _filter_to_matching_keys(records, existing_keys)]
        if existing_keys
        else records
    )


def require_incremental_integrity(added: Tables, kept: Tables, removed: Tables) -> None:
    """Validate added and kept rows like :func:`require_integrity`, assuming a valid prior state.

    Shuffle volume scales with the size of the change, not of the stored data.
    """
    verified = {
        t for t, rows in added.items() if t not in kept and _is_marked_distinct(rows)
    }
    unverified = {
        t: rows for t, rows in added.items() if t in FACTS and t not in verified
    }
    distinct = {*verified, *_verify_unique_by_hash(unverified, kept)}
    if records := build_incremental_key_records(added, kept, removed, distinct):
        _require_no_problem(union_all(records))
