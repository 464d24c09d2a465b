"""Maintains the members of a stored dimension and tracks which load inserted each one.

A member stays in the partition of the load that first inserted it, regardless of later loads. A
member that the sources no longer define is *inactive*: it is retained for the facts that reference
it and listed in a small companion table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.sources.scratch import materialize
from wardlens.sources.star import Table
from wardlens.sources.store import (
    FILE_COLUMN,
    ROW_INDEX_COLUMN,
    PARTITION_COLUMN,
    Release,
    Snapshot,
)

# The type of load that inserted a member: initial load, incremental load or correction.
FOUNDED = "founded"
ADDED = "added"
CORRECTED = "corrected"


def inactive_table_name(dimension: Table) -> str:
    """Return the name of the table of inactive member IDs, which exists only if there are any."""
    return f"lapsed_{dimension.name}"


def get_active_members(snapshot: Snapshot, dimension: Table) -> DataFrame:
    """Return the stored members, excluding inactive ones."""
    members = snapshot.read(dimension.name)
    if inactive_table_name(dimension) not in snapshot:
        return members
    return members.join(
        snapshot.read(inactive_table_name(dimension)), "id", "left_anti"
    )


def with_provenance(snapshot: Snapshot, dimension: Table) -> DataFrame:
    """Return all stored members with their load type (``arrival``) and ``first_month``.

    ``first_month`` is the month whose load inserted the member, or null if it was not loaded with
    any month's facts.
    """
    label_parts = F.split(PARTITION_COLUMN, " ")
    members = snapshot.read(dimension.name, located=True)
    enriched = members.withColumns(
        {"arrival": label_parts[0], "first_month": F.get(label_parts, 1)}
    )
    return enriched.drop(PARTITION_COLUMN, FILE_COLUMN, ROW_INDEX_COLUMN)


def merge_members(
    release: Release, dimension: Table, defined: DataFrame, month: str | None
) -> None:
    """Insert new members from ``defined`` and mark stored members absent from it as inactive.

    Existing members are never rewritten, so they keep their keys, spellings and provenance.
    """
    if not release.paths(dimension.name):
        release.append(dimension.name, defined, [_partition_label(FOUNDED, month)])
        return
    stored = release.read(dimension.name).selectExpr("id", "true AS is_stored")
    unmatched = materialize(
        defined.withColumn("is_defined", F.lit(True))
        .join(stored, "id", "full")
        .filter("is_defined IS NULL OR is_stored IS NULL")
    )
    new_count, inactive_count = unmatched.agg(
        F.count("is_defined"), F.count("is_stored")
    ).first()
    if new_count:
        new_members = dimension.conform(unmatched.filter("is_defined"))
        release.append(dimension.name, new_members, [_partition_label(ADDED, month)])
    release.withdraw(inactive_table_name(dimension))
    if inactive_count:
        release.replace(
            inactive_table_name(dimension), unmatched.filter("is_stored").select("id")
        )


def rebuild_members(
    release: Release,
    dimension: Table,
    defined: DataFrame,
    in_use: DataFrame,
    month: str | None,
) -> None:
    """Overwrite the dimension with the ``defined`` members plus any inactive ones still in use.

    ``in_use`` holds the ``id`` of every member that a fact still references. Provenance is
    preserved.
    """
    name = dimension.name
    if not release.paths(name):
        release.append(name, defined, [_partition_label(FOUNDED, month)])
        return
    defined = materialize(defined)
    stored = release.read(name, located=True).drop(FILE_COLUMN, ROW_INDEX_COLUMN)
    inactive = materialize(
        stored.join(defined, "id", "left_anti").join(
            in_use.distinct(), "id", "left_semi"
        )
    )
    new_partition = _partition_label(ADDED, month)
    active = defined.join(stored.select("id", PARTITION_COLUMN), "id", "left").fillna(
        {PARTITION_COLUMN: new_partition}
    )
    release.replace(
        name, active.unionByName(inactive), {*release.slices(name), new_partition}
    )
    release.withdraw(inactive_table_name(dimension))
    if not inactive.isEmpty():
        release.replace(inactive_table_name(dimension), inactive.select("id"))


def _partition_label(load_type: str, month: str | None) -> str:
    return f"{load_type} {month}" if month else load_type
