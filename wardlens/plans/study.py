"""Lazy access to a folder's source tables and the derived tables shared across jobs."""

import hashlib
import threading
from collections.abc import Collection, Mapping
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.defaults import DEFAULT_MONTH
from wardlens.functions.months import parse_month
from wardlens.functions.sphere import valid_coordinates
from wardlens.operators import dimensions, facilities
from wardlens.operators.beds import bed_checksums
from wardlens.operators.changes import checksum, row_hash
from wardlens.operators.dimensions import Dimension
from wardlens.operators.facts import summarise_registry, build_report_capacity
from wardlens.operators.geocoding import POINTS_TABLE, with_geocoded_points
from wardlens.operators.joins import lookup
from wardlens.operators.relational import filter_municipality
from wardlens.operators.rulebook import Rulebook, compile_rules
from wardlens.operators.rules import apply_rulebook
from wardlens.sources import schemas, star
from wardlens.sources.registry import fingerprint_files, list_files, scan_registry
from wardlens.sources.scratch import materialize, once
from wardlens.sources.store import Store

_CLEANING_SOURCES = (schemas.FACILITIES, schemas.RULES)
_TYPE_COLUMNS = ("tipo_estabelecimento", "tipo_prestador")

# The source tables that each dimension is built from.
DIMENSION_SOURCES = {
    star.DIM_PERIODS: (),
    star.DIM_LOCALITIES: (schemas.GAZETTEER,),
    star.DIM_FACILITIES: _CLEANING_SOURCES,
    star.DIM_FACILITY_TYPES: _CLEANING_SOURCES,
    star.DIM_PROVIDER_TYPES: _CLEANING_SOURCES,
    star.DIM_SERVICES: (schemas.SERVICES,),
    star.DIM_ACCREDITATIONS: (schemas.ACCREDITATIONS,),
}


class Lineage(NamedTuple):
    """Fingerprints of the inputs to a month's capacity rows; ``beds`` is None if unknown."""

    registry: str
    gazetteer: int
    beds: int | None


class Study:
    """Lazily built source and derived tables for one source folder and month.

    ``municipality`` restricts the rules, the gazetteer and the facility dimension, and therefore
    the facts, to that municipality. The other dimensions cover the whole registry. ``cutoff``
    keeps only registry rows updated before that UTC day. ``elsewhere`` maps table names to folders
    that override ``source``. ``points`` is a geocoding output folder whose coordinates replace
    those in the registry.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        month: str = DEFAULT_MONTH,
        municipality: str | None = None,
        cutoff: str | None = None,
        elsewhere: Mapping[str, str] | None = None,
        points: str | None = None,
    ):
        parse_month(month)
        self.spark = spark
        self.source = source
        self.month = month
        self.municipality = municipality
        self.cutoff = cutoff
        self.points = points
        self._folders = dict.fromkeys(schemas.SCHEMAS, source) | dict(elsewhere or {})
        self._listings: dict[str, DataFrame] = {}
        self._file_prints: dict[str, str] = {}
        self._listing = threading.Lock()
        # Loads build several tables concurrently, so ensure the rules are compiled only once.
        self._compile = once(lambda: compile_rules(self.rules))
        self._stored_cleaned = once(lambda: materialize(self.cleaned))

    def list_sources(self, *tables: str) -> None:
        """Cache the file listings of source tables for :meth:`fingerprint`, if not yet cached.

        Call this before reading the tables, so a file arriving in between is later seen as a change.
        """
        with self._listing:
            for table in set(tables) - set(self._listings):
                self._listings[table] = list_files(
                    self.spark, self._folders[table], table
                )

    def fingerprint(self, *tables: str) -> str:
        """Return a hash of the study's scope and the file metadata of the given source tables."""
        self.list_sources(*tables)
        with self._listing:
            if pending := {
                t: self._listings[t]
                for t in set(self._listings) - set(self._file_prints)
            }:
                self._file_prints |= fingerprint_files(pending)
        hash_inputs = (
            self.municipality,
            [self._file_prints[table] for table in tables],
        )
        if self.cutoff and schemas.FACILITIES in tables:
            hash_inputs += (self.cutoff,)
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()

    @property
    def registry_state(self) -> str:
        """The :meth:`fingerprint` of the cleaned registry's source tables."""
        return self.fingerprint(*_CLEANING_SOURCES)

    def capacity_origins(
        self, months: Collection[str], include_reported: bool = False
    ) -> dict[str, Lineage]:
        """Return the lineage each month's capacity rows would have if they were loaded now.

        ``include_reported`` adds all well-formed months with bed reports, from the same scan. Bed
        rows are checksummed by content, so a late-arriving file affects only the months it covers.
        Neighbourhood names are checksummed the same way, so population updates affect no month.
        """
        self.list_sources(*_CLEANING_SOURCES)
        reported_checksums = bed_checksums(
            self.beds, None if include_reported else months
        )
        checksums = dict.fromkeys(months, 0) | reported_checksums
        shared_fingerprints = self.registry_state, self._names_checksum
        return {
            month: Lineage(*shared_fingerprints, bed_checksum)
            for month, bed_checksum in sorted(checksums.items())
        }

    @cached_property
    def _names_checksum(self) -> int:
        checksum_expr = checksum(
            row_hash(["id", "municipio_cod_correios", "bairro_nome"])
        )
        return int(
            self.dimension(star.DIM_LOCALITIES).members.agg(checksum_expr).first()[0]
            or 0
        )

    def _scan(self, table: str) -> DataFrame:
        return scan_registry(self.spark, self._folders[table], table)

    def in_scope(self, rows: DataFrame, column: str | None = None) -> DataFrame:
        """Filter ``rows`` to the study's municipality, or return all of them if none is set."""
        return filter_municipality(rows, self.municipality, column)

    @cached_property
    def registry(self) -> DataFrame:
        """The raw facility registry, filtered by the cutoff if one is set."""
        df = self._scan(schemas.FACILITIES)
        return (
            df.filter(facilities.is_updated_before(self.cutoff)) if self.cutoff else df
        )

    @cached_property
    def beds(self) -> DataFrame:
        """The bed reports for all months."""
        return self._scan(schemas.BEDS)

    @cached_property
    def services(self) -> DataFrame:
        """The services that facilities offer."""
        return self._scan(schemas.SERVICES)

    @cached_property
    def accreditations(self) -> DataFrame:
        """The accreditations that facilities hold."""
        return self._scan(schemas.ACCREDITATIONS)

    @cached_property
    def maps(self) -> DataFrame:
        """The TopoJSON documents of the regions."""
        return self.in_scope(self._scan(schemas.MAPS), "co_municipio")

    @cached_property
    def rules(self) -> DataFrame:
        """The correction rules for neighbourhood names."""
        return self.in_scope(self._scan(schemas.RULES), "co_municipio")

    @cached_property
    def gazetteer(self) -> DataFrame:
        """The raw neighbourhood reference table."""
        return self.in_scope(self._scan(schemas.GAZETTEER), "municipio_cod_correios")

    @cached_property
    def neighbourhoods(self) -> DataFrame:
        """The gazetteer with ``municipio`` and validated ``latitude`` and ``longitude`` columns."""
        return self.gazetteer.withColumnRenamed(
            "municipio_cod_correios", "municipio"
        ).withColumns(valid_coordinates("bairro_latitude", "bairro_longitude"))

    @cached_property
    def region_populations(self) -> DataFrame:
        """The total ``populacao`` by ``municipio`` and ``regiao_nome``."""
        totals_df = self.neighbourhoods.groupBy("municipio", "regiao_nome").sum(
            "bairro_populacao"
        )
        return totals_df.toDF("municipio", "regiao_nome", "populacao")

    @cached_property
    def rulebook(self) -> Rulebook:
        """The compiled rules."""
        return self._compile()

    @cached_property
    def cleaned(self) -> DataFrame:
        """The registry with the correction rules applied."""
        return apply_rulebook(self.registry, self.rulebook)

    def store_cleaned(self) -> None:
        """Materialize :attr:`cleaned` so that later consumers do not repeat its shuffles.

        Skipped for a single municipality, where recomputing its rows is cheaper than materializing
        the national registry.
        """
        if self.municipality is None:
            self.cleaned = self._stored_cleaned()

    @cached_property
    def leftovers(self) -> DataFrame:
        """The spellings that still match no neighbourhood after the rules are applied."""
        return facilities.find_unmatched_spellings(self.cleaned, self.neighbourhoods)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """The cleaned registry columns needed to build facts, plus a row hash in ``digest``.

        Rows outside the study's municipality contribute only their facility and provider types.
        """
        digest = row_hash(schemas.FACILITY_COLUMNS).alias("digest")
        df = self.cleaned.select(
            "co_unidade", "no_bairro", *_TYPE_COLUMNS, "atende_sus", digest
        )
        if self.municipality is None:
            return df
        types_df = df.select(*_TYPE_COLUMNS).distinct()
        return self.in_scope(df).unionByName(types_df, allowMissingColumns=True)

    def dimension(
        self,
        table: star.Table,
        unknown_op: str = "<",
        fact_rows: DataFrame | None = None,
        with_rejected: bool = False,
    ) -> Dimension:
        """Build any dimension except the time dimension from the source tables.

        Pass a materialized :attr:`fact_rows` to avoid a registry scan for the type dimensions. Set
        ``with_rejected`` when reading both members and rejected rows, so that the services or
        accreditations source is scanned only once.
        """

        def get_type_source() -> DataFrame:
            return self.cleaned if fact_rows is None else fact_rows

        def prepare_detail_source(
            rows: DataFrame, column_mapping: Mapping[str, str]
        ) -> DataFrame:
            return (
                materialize(
                    dimensions.deduplicate_source_rows(rows, table, column_mapping)
                )
                if with_rejected
                else rows
            )

        builders = {
            star.DIM_LOCALITIES: lambda: dimensions.dim_localities(self.gazetteer),
            star.DIM_FACILITIES: lambda: dimensions.dim_facilities(
                self.in_scope(self.cleaned)
            ),
            star.DIM_FACILITY_TYPES: lambda: dimensions.dim_facility_types(
                get_type_source()
            ),
            star.DIM_PROVIDER_TYPES: lambda: dimensions.dim_provider_types(
                get_type_source()
            ),
            star.DIM_SERVICES: lambda: dimensions.dim_services(
                prepare_detail_source(self.services, dimensions.SERVICE_SOURCES)
            ),
            star.DIM_ACCREDITATIONS: lambda: dimensions.dim_accreditations(
                prepare_detail_source(
                    self.accreditations, dimensions.ACCREDITATION_SOURCES
                ),
                unknown_op,
            ),
        }
        return builders[table]()

    @cached_property
    def capacity(self) -> DataFrame:
        """The month's denormalized capacity rows, built from a single scan of the registry.

        Each type is labelled with its lexicographically smallest spelling nationwide, so the
        registry summary covers the whole country even for a single-city study.
        """
        summary_df = materialize(summarise_registry(self.cleaned))
        localities_df = self.dimension(star.DIM_LOCALITIES).members
        return build_report_capacity(
            summary_df, self.in_scope(self.beds), localities_df, self.month
        )

    def _newest(self, registry_df: DataFrame) -> DataFrame:
        latest_df = facilities.standardize(
            facilities.get_latest_versions(self.in_scope(registry_df))
        )
        if self.points:
            geocoded_df = Store(self.spark, self.points).read(POINTS_TABLE)
            latest_df = with_geocoded_points(latest_df, geocoded_df)
        return facilities.with_beds(latest_df, self.beds, self.month)

    @cached_property
    def latest(self) -> DataFrame:
        """The latest cleaned version of each facility, with coordinates and the month's beds."""
        return self._newest(self.cleaned)

    @cached_property
    def hospitals(self) -> DataFrame:
        """The :attr:`latest` facilities with SUS beds, filtered before any other processing."""
        sus_beds_df = self.beds.filter(
            (F.col("competencia") == self.month) & (F.col("qt_sus") > 0)
        )
        codes_df = sus_beds_df.select("co_unidade").distinct()
        registry_df = lookup(self.registry, codes_df, ["co_unidade"], "inner")
        return self._newest(apply_rulebook(registry_df, self.rulebook))

    @cached_property
    def current(self) -> DataFrame:
        """:attr:`latest` joined to each facility's neighbourhood and region, null if unmatched."""
        return facilities.join_neighbourhoods(self.latest, self.neighbourhoods)

    @cached_property
    def placed(self) -> DataFrame:
        """The :attr:`current` facilities that matched a neighbourhood."""
        return self.current.filter("bairro_cod_correios IS NOT NULL")

    @cached_property
    def supply(self) -> DataFrame:
        """Every neighbourhood with its facility and bed totals, defaulting to 0."""
        totals_by_name_df = self.latest.groupBy("municipio", "no_bairro").agg(
            *facilities.supply_measures()
        )
        totals_df = facilities.join_neighbourhoods(
            totals_by_name_df, self.neighbourhoods
        ).select("bairro_cod_correios", *facilities.SUPPLY)
        supply_df = self.neighbourhoods.join(totals_df, "bairro_cod_correios", "left")
        return supply_df.fillna(0, facilities.SUPPLY)
