"""Shared load path for writing, validating and publishing all warehouse tables.

Every fact load first inserts missing dimension members, leaving existing members unchanged. A
dimension is rebuilt only when explicitly requested. Dimensions and months are published with
fingerprints of their sources so that later loads can skip unchanged data. The cleaned registry
that each month was loaded from is stored as a snapshot (the *ledger*) for change detection.
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators import dimensions, facts
from wardlens.operators.checks import (
    TableSize,
    mark_duplicate_months,
    require_integrity,
    require_incremental_integrity,
)
from wardlens.operators.members import (
    get_active_members,
    inactive_table_name,
    merge_members,
    rebuild_members,
)
from wardlens.operators.relational import union_all
from wardlens.plans.study import DIMENSION_SOURCES, Lineage, Study
from wardlens.sources import schemas, star
from wardlens.sources.lookups import EveryKey, Keys
from wardlens.sources.scratch import once, run_concurrently
from wardlens.sources.store import PARTITION_COLUMN, Release, Snapshot, Store

# The cleaned registry used to build facts, with one partition per registry state used by a month.
LEDGER_TABLE = "loaded_registry"
# Metadata key that determines which accreditation labels this warehouse recodes as unknown.
UNKNOWN_OP = "unknown_op"

# The dimension that each detail fact links capacity rows to.
CATALOGUE_BY_FACT = {
    star.FACT_SERVICES: star.DIM_SERVICES,
    star.FACT_ACCREDITATIONS: star.DIM_ACCREDITATIONS,
}

TableFrames = dict[star.Table, DataFrame]


def get_rejected_table_name(dimension: star.Table) -> str:
    """Return the name of the table that holds the dimension's rejected source rows."""
    return f"rejected_{dimension.name}"


def require_warehouse(store: Store) -> Snapshot:
    """Return the store's latest snapshot, raising ``LookupError`` if it has no warehouse."""
    if star.FACT_CAPACITY.name not in (snapshot := store.latest()):
        raise LookupError(f"no warehouse has been published in {store.uri}")
    return snapshot


def drop_warehouse(release: Release) -> None:
    """Drop the existing warehouse tables and their metadata from the release."""
    for month in release.slices(star.FACT_CAPACITY.name):
        release.notes.pop(month, None)
    for table in star.TABLES:
        release.notes.pop(table.name, None)
        release.withdraw(table.name)
        release.withdraw(inactive_table_name(table))


def get_required_dimensions(tables: Collection[star.Table]) -> list[star.Table]:
    """Return the dimensions that are in ``tables`` or transitively referenced by them."""
    required = set(tables)
    for table in reversed(star.TABLES):
        if table in required:
            required.update(table.parents.values())
    return [table for table in star.DIMENSIONS if table in required]


def get_stored_detail_facts(
    snapshot: Snapshot, months: Collection[str]
) -> list[star.Table]:
    """Return the detail facts that contain any of the months and so depend on its capacity rows."""
    return [
        fact
        for fact in star.DETAIL_FACTS
        if set(months) & set(snapshot.slices(fact.name))
    ]


def get_metadata(snapshot: Snapshot, key: str) -> dict:
    """Return a month's or dimension's mutable metadata. Changes made on a release are published."""
    return snapshot.notes.setdefault(key, {})


def get_month_lineage(snapshot: Snapshot, month: str) -> Lineage | None:
    """Return the lineage of the month's capacity rows, or None if it is unknown."""
    stored_lineage = get_metadata(snapshot, month).get("origin")
    return stored_lineage and Lineage(*stored_lineage)


def validate_changes(
    release: Release,
    removed: TableFrames | None = None,
    validated_rows: DataFrame | None = None,
) -> None:
    """Check the integrity of the release's added and ``removed`` rows against its retained rows.

    Fact keys include the month, so unchanged months are not read. If the release removes no
    dimension members, a published month of capacity rows can be passed as ``validated_rows`` to
    skip rechecking the foreign keys that new months share with it.
    """
    added = {
        t: rows for t in star.TABLES if (rows := release.added(t.name)) is not None
    }
    changed_months = {
        month for fact in star.FACTS for month in release.changed_slices(fact.name)
    }
    retained = {
        t: release.kept(t.name, changed_months if t in star.FACTS else None)
        for t in star.TABLES
    }
    retained = {table: rows for table, rows in retained.items() if rows is not None}
    capacity = star.FACT_CAPACITY
    removed = removed or {}
    for tables in (
        (added, retained) if set(removed) & set(star.DIMENSIONS) else (added,)
    ):
        if (
            len(changed_months) > 1 or validated_rows is not None
        ) and capacity in tables:
            has_complete_months = capacity not in retained
            tables[capacity] = mark_duplicate_months(
                tables[capacity], validated_rows, has_complete_months
            )
    require_incremental_integrity(added, retained, removed)


class WarehouseLoader:
    """Load a study's sources into the warehouse within a single release."""

    def __init__(self, release: Release, study: Study):
        star.create_warehouse(release)
        self.release = release
        self.study = study
        self.spark = release.spark
        self.parents: dict[str, facts.BucketedParents] = {}
        # Tables are built concurrently, so make sure their shared ledger is written only once.
        self.ledger = once(self._store_ledger)

    def _store_ledger(self) -> DataFrame:
        registry_state = self.study.registry_state
        if registry_state not in self.release.slices(LEDGER_TABLE):
            self.release.replace(LEDGER_TABLE, self.study.fact_rows, [registry_state])
        return self.release.read(LEDGER_TABLE, [registry_state])

    def drop_unused_ledgers(self) -> None:
        """Drop the ledger partitions that no stored month references."""
        months = self.release.slices(star.FACT_CAPACITY.name)
        used_states = {
            lineage.registry
            for month in months
            if (lineage := get_month_lineage(self.release, month))
        }
        self.release.withdraw(
            LEDGER_TABLE, set(self.release.slices(LEDGER_TABLE)) - used_states
        )

    def add_periods(self, months: Collection[str]) -> None:
        """Append any missing months to the time dimension."""
        table = star.DIM_PERIODS
        missing = dimensions.dim_periods(
            dimensions.seed_periods(self.spark, months)
        ).members
        if self.release.paths(table.name):
            missing = missing.join(self.release.read(table.name), "id", "left_anti")
            if missing.isEmpty():
                return
        star.append_table(self.release, table, missing)

    def update_dimensions(
        self,
        tables: Collection[star.Table],
        months: Collection[str],
        rebuild: bool = False,
        with_facts: bool = True,
    ) -> None:
        """Merge new members into the dimensions, or ``rebuild`` them, and quarantine rejected rows.

        New members are associated with the study month only if ``with_facts`` is true. A dimension
        that is already up to date with its source fingerprint is skipped.
        """
        self.study.list_sources(
            *(source for t in tables for source in DIMENSION_SOURCES[t])
        )
        month = self.study.month if with_facts else None
        tasks = [
            (
                partial(self.add_periods, months)
                if table is star.DIM_PERIODS
                else partial(self._update_dimension, table, month, rebuild)
            )
            for table in tables
        ]
        run_concurrently(self.spark, tasks)

    def _update_dimension(
        self, table: star.Table, month: str | None, rebuild: bool
    ) -> None:
        release = self.release
        metadata = get_metadata(self.release, table.name)
        unknown_op = release.notes.get(UNKNOWN_OP, "<")

        def compute_fingerprint() -> str:
            options = unknown_op if table is star.DIM_ACCREDITATIONS else ""
            return self.study.fingerprint(*DIMENSION_SOURCES[table]) + options

        if (
            metadata
            and metadata["origin"] == compute_fingerprint()
            and (metadata["as_defined"] or not rebuild)
        ):
            return
        metadata["as_defined"] = rebuild or not release.paths(table.name)

        if month and table in (star.DIM_FACILITIES, *star.TYPE_DIMENSIONS):
            self.study.store_cleaned()
        registry = self.ledger() if month and table in star.TYPE_DIMENSIONS else None
        members, rejected = self.study.dimension(
            table, unknown_op, registry, with_rejected=True
        )
        if rebuild:
            referenced_keys = self._keys_in_use(table, month)
            writes = [
                partial(
                    rebuild_members, release, table, members, referenced_keys, month
                )
            ]
        else:
            writes = [partial(merge_members, release, table, members, month)]
        if rejected is not None:
            writes.append(
                partial(release.replace, get_rejected_table_name(table), rejected)
            )
        metadata["origin"] = run_concurrently(
            self.spark, [compute_fingerprint, *writes]
        )[0]

    def _keys_in_use(
        self, dimension: star.Table, replaced_month: str | None
    ) -> DataFrame:
        return union_all(
            self.release.read(
                fact.name, set(self.release.slices(fact.name)) - {replaced_month}
            )
            .select(foreign_key)
            .toDF("id")
            for fact in star.FACTS
            for foreign_key, parent in fact.parents.items()
            if parent is dimension
        )

    def current(self, dimension: star.Table, months: Collection[str]) -> DataFrame:
        """Return the dimension's active members, filtered to ``months`` for the time dimension."""
        members = get_active_members(self.release, dimension)
        if dimension is not star.DIM_PERIODS:
            return members
        return members.filter(F.format_string("%04d/%02d", "ano", "mes").isin(*months))

    def is_appended(self, month: str) -> bool:
        return get_metadata(self.release, month).get("appended", False)

    def _matchable(self, dimension: star.Table, is_appended: bool) -> DataFrame:
        """Return the members that facts may reference: all for an appended month, on any reload."""
        if is_appended:
            return self.release.read(dimension.name)
        if dimension is star.DIM_LOCALITIES:
            # Stored neighbourhoods keep their original name, which may have changed in the source.
            return self.study.dimension(dimension).members
        return get_active_members(self.release, dimension)

    def capacity_rows(
        self, months: Collection[str], facility_keys: Keys | EveryKey
    ) -> DataFrame:
        """Build the facilities' capacity rows from the sources, with the month as partition key."""
        registry = facility_keys.pick(self.ledger(), "co_unidade")
        beds = facility_keys.pick(self.study.in_scope(self.study.beds), "co_unidade")
        facility_dim, frames = star.DIM_FACILITIES, []
        for is_appended in {self.is_appended(month) for month in months}:
            matching_months = [
                month for month in months if self.is_appended(month) == is_appended
            ]
            members = {
                t: self._matchable(t, is_appended) for t in facts.MATCHED_DIMENSIONS
            }
            members[facility_dim] = facility_keys.pick(
                members[facility_dim], facility_dim.lookup_key
            )
            rows = facts.fact_capacity(registry, beds, members, matching_months)
            frames.append(
                star.FACT_CAPACITY.conform(rows, f"competencia AS {PARTITION_COLUMN}")
            )
        return union_all(frames)

    def write_capacity(self, lineage_by_month: Mapping[str, Lineage]) -> None:
        """Overwrite the capacity partitions of the given months and record their lineage."""
        rows = self.capacity_rows(lineage_by_month, EveryKey())
        self.release.replace(star.FACT_CAPACITY.name, rows, list(lineage_by_month))
        self.note_origins(lineage_by_month)

    def note_origins(self, lineage_by_month: Mapping[str, Lineage]) -> None:
        """Record the lineage of each month's capacity rows and drop unused ledger partitions."""
        for month, lineage in lineage_by_month.items():
            get_metadata(self.release, month).update(
                origin=lineage, deliveries=[], appended_from=None
            )
        self.drop_unused_ledgers()

    def _detail_origin(self, table: star.Table) -> str:
        """Return the fingerprint of the fact's catalogue, which shares its source and loads first."""
        return get_metadata(self.release, CATALOGUE_BY_FACT[table].name)["origin"]

    def note_details(self, tables: Collection[star.Table], month: str) -> None:
        """Record the source fingerprints of these detail facts for the month."""
        fingerprints = {
            f"origin {table.name}": self._detail_origin(table) for table in tables
        }
        get_metadata(self.release, month).update(fingerprints, appended_from=None)

    def outdated_details(self, month: str) -> list[star.Table]:
        """Return the detail facts whose source has changed since the month was loaded."""
        metadata = get_metadata(self.release, month)
        stored_facts = get_stored_detail_facts(self.release, [month])
        return [
            t
            for t in stored_facts
            if metadata.get(f"origin {t.name}") != self._detail_origin(t)
        ]

    def detail_source(self, table: star.Table) -> DataFrame:
        """Return the in-scope source rows of a detail fact."""
        rows = (
            self.study.services
            if table is star.FACT_SERVICES
            else self.study.accreditations
        )
        return self.study.in_scope(rows)

    def details(
        self,
        table: star.Table,
        month: str,
        source: DataFrame,
        parents: facts.BucketedParents,
    ) -> DataFrame:
        """Build a detail fact's rows using the load options recorded for the month."""
        build_fact = (
            facts.fact_services
            if table is star.FACT_SERVICES
            else facts.fact_accreditations
        )
        members = self._matchable(CATALOGUE_BY_FACT[table], self.is_appended(month))
        return build_fact(source, parents, members, self._is_deduped(table, month))

    def links(self, table: star.Table, month: str, source: DataFrame) -> DataFrame:
        """Return distinct :meth:`details` for the month's :attr:`parents`, counted in ``copies``."""
        build_links = (
            facts.service_links
            if table is star.FACT_SERVICES
            else facts.accreditation_links
        )
        members = self._matchable(CATALOGUE_BY_FACT[table], self.is_appended(month))
        links = build_links(source, self.parents[month], members)
        return (
            links.withColumn("copies", F.lit(1))
            if self._is_deduped(table, month)
            else links
        )

    def _is_deduped(self, table: star.Table, month: str) -> bool:
        return get_metadata(self.release, month).get(f"dedupe {table.name}", False)

    def write_details(self, tables: Collection[star.Table], month: str) -> None:
        """Overwrite the month's partition of each detail fact, sharing one :attr:`parents` table."""
        if not tables:
            return
        capacity = self.release.read(star.FACT_CAPACITY.name, [month])
        facilities = self.release.read(star.DIM_FACILITIES.name)
        self.parents[month] = facts.bucket_stored_parents(
            capacity, facilities, self.ledger()
        )
        self.note_details(tables, month)

        def write_fact(table: star.Table) -> None:
            rows = self.details(
                table, month, self.detail_source(table), self.parents[month]
            )
            self.release.replace(table.name, rows, [month])

        run_concurrently(self.spark, [partial(write_fact, table) for table in tables])

    def stage(
        self,
        tables: Collection[star.Table],
        dedupe: bool | None = False,
        rebuild: bool = False,
    ) -> None:
        """Write the given facts for the study month, refreshing stale dependencies first.

        If the capacity rows are overwritten, the month's stored detail facts are reloaded too. Those
        not in ``tables`` keep their previous deduplication setting, as do all if ``dedupe`` is None.
        """
        capacity = star.FACT_CAPACITY
        month = self.study.month
        detail_facts = [table for table in tables if table in star.DETAIL_FACTS]
        if dedupe is not None:
            get_metadata(self.release, month).update(
                {f"dedupe {t.name}": dedupe for t in detail_facts}
            )
        dependent_facts = get_stored_detail_facts(self.release, [month])

        required_dimensions = get_required_dimensions(
            [capacity, *tables, *dependent_facts]
        )
        tasks = [
            partial(self.update_dimensions, required_dimensions, [month], rebuild),
            partial(self.study.capacity_origins, [month]),
        ]
        _, lineage_by_month = run_concurrently(self.spark, tasks)
        if (
            capacity in tables
            or get_month_lineage(self.release, month) != lineage_by_month[month]
        ):
            self.write_capacity(lineage_by_month)
            detail_facts = [
                table
                for table in star.DETAIL_FACTS
                if table in {*detail_facts, *dependent_facts}
            ]
        self.write_details(detail_facts, month)

    def build(self) -> tuple[TableFrames, dict[star.Table, TableSize]]:
        """Rebuild and fully validate all ten tables for the study month; return them with sizes.

        Raises ``IntegrityError`` if a declared constraint is violated, which rolls back the
        release.
        """
        month = self.study.month
        get_metadata(self.release, month).update(appended=False)
        self.stage(star.FACTS, rebuild=True)
        tables = {table: self.current(table, [month]) for table in star.DIMENSIONS}
        tables |= {fact: self.release.read(fact.name, [month]) for fact in star.FACTS}
        return tables, require_integrity(tables)


def build(store: Store, study: Study) -> dict[star.Table, TableSize]:
    """Build the warehouse with :meth:`WarehouseLoader.build` and publish it."""
    with store.release() as release:
        return WarehouseLoader(release, study).build()[1]


def load_fact(
    store: Store, study: Study, fact: star.Table, dedupe: bool = False
) -> WarehouseLoader:
    """Stage one fact with :meth:`WarehouseLoader.stage`, then validate and publish atomically."""
    with store.release() as release:
        loader = WarehouseLoader(release, study)
        loader.stage([fact], dedupe)
        validate_changes(release)
        return loader


def append_month(store: Store, study: Study) -> None:
    """Validate and atomically publish the study month's new dimension members and three facts.

    This is a no-op if the month was appended from the same source files and has not changed since.
    """
    source_fingerprint = study.fingerprint(
        *(table for table in schemas.SCHEMAS if table != schemas.MAPS)
    )
    if (
        get_metadata(store.latest(), study.month).get("appended_from")
        == source_fingerprint
    ):
        return
    with store.release() as release:
        get_metadata(release, study.month).update(appended=True)
        WarehouseLoader(release, study).stage(star.FACTS, dedupe=None)
        get_metadata(release, study.month).update(appended_from=source_fingerprint)
        validate_changes(release)


def load_dimension(
    store: Store,
    study: Study,
    table: star.Table,
    months: Collection[str] = (),
    **notes: str,
) -> DataFrame:
    """Rebuild, validate and publish one dimension without modifying facts; return its members."""
    with store.release() as release:
        release.notes.update(notes)
        loader = WarehouseLoader(release, study)
        loader.update_dimensions([table], months, rebuild=True, with_facts=False)
        validate_changes(release)
        return loader.current(table, months)
