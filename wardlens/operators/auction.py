"""Assigns residents to capacity-constrained hospitals at near-minimum total distance.

Implements an auction based on Bertsekas and Castañon, "The Auction Algorithm for the
Transportation Problem" (1989). Each home has a *level*, its budget in kilometres, and its bid for a
hospital is that level minus the distance. A full hospital's price is its lowest accepted bid. A
home with unassigned residents picks the hospital with the lowest distance plus price, raises its
level one step (the bid increment) above that cost, and displaces the lowest bidder. Prices only
rise, so at convergence no resident can improve by more than a step, and the total is within one
step per resident of the optimum.

Hospitals are partitioned into tiles along a space-filling curve. In each pass, every tile runs a
local auction in which all waiting homes bid simultaneously, with prices in other tiles held fixed.
Tile boundaries shift between passes, so a shortage that spans one is soon resolved in a single tile.

Any set of prices gives a lower bound on the optimum. The algorithm periodically attempts a closing
phase that assigns the remaining residents to spare capacity. If that total is provably within
tolerance, it stops early, avoiding the many passes in which the last few residents displace each
other.
"""

import itertools
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.operators.joins import lookup, disable_broadcast
from wardlens.operators.relational import get_shuffle_partitions
from wardlens.operators.running import running_total
from wardlens.sources.scratch import materialize
from wardlens.sources.shipping import ship_library

EDGES_PER_TILE = 200_000
# Maximum bidding rounds per pass. A tile then resumes in the next pass with refreshed prices.
ROUNDS_PER_PASS = 2_000
# Keep the bid increment at one metre or more, even if all distances are close to zero.
MIN_BID_INCREMENT_KM = 0.001

_ALLOCATION_COLUMNS = ["home", "hospital", "km", "room", "before", "taken", "level"]
_RESULT_COLUMNS = ["home", "hospital", "km", "taken"]


def assign_residents(
    ways: DataFrame,
    unserved_km: float,
    tolerance: float,
    edges_per_tile: int = EDGES_PER_TILE,
) -> DataFrame:
    """Return each used edge with the number of residents assigned to it in ``taken``.

    Each row of ``ways`` is an edge of length ``km`` from a ``home`` with ``residents`` to a
    ``hospital`` with capacity ``room`` and a ``curve`` index. Each unassigned resident costs
    ``unserved_km``, and the total cost is within ``tolerance`` of the optimum. No resident is left
    unassigned if a shorter edge leads to spare capacity.
    """
    ship_library(ways.sparkSession)
    ways = materialize(ways)
    edge_counts = ways.groupBy(F.lit(0).alias("all"), "curve", "hospital").count()
    offsets = running_total(edge_counts, ["all"], ["curve", "hospital"], F.col("count"))
    ways = materialize(
        lookup(ways, offsets.select("hospital", "before"), ["hospital"], "inner")
    )

    # Initial lower bound: assign every resident to the nearest hospital, ignoring capacity.
    nearest = ways.groupBy("home", "residents").agg(
        F.least(F.min("km"), F.lit(unserved_km))
    )
    totals = nearest.toDF("home", "residents", "km").selectExpr(
        "coalesce(sum(residents), 0)", "coalesce(sum(residents * km), 0)"
    )
    residents, lower_bound = totals.first()

    allocations = _empty_allocations(ways.limit(0))
    for pass_index in itertools.count():
        shift = int(pass_index * 0.618 % 1 * edges_per_tile)
        tile = F.expr(f"(before + {shift}) DIV {edges_per_tile}")
        bidding = _AuctionPass(ways, allocations, tile, unserved_km)
        if not bidding.busy_tiles:
            return allocations.select(*_RESULT_COLUMNS)
        if pass_index:
            lower_bound = max(lower_bound, bidding.lower_bound())
        step = max(tolerance * lower_bound / residents, MIN_BID_INCREMENT_KM)
        # Try closing only after 2, 4, 8, ... passes, so failed attempts add little overhead.
        if pass_index > 1 and pass_index.bit_count() == 1:
            filled = allocations
            while (
                closing := _AuctionPass(ways, filled, tile, unserved_km, is_closed=True)
            ).busy_tiles:
                filled = closing.settle(step)
            saved_km = filled.agg(
                F.sum(F.col("taken") * (unserved_km - F.col("km")))
            ).first()[0]
            if residents * unserved_km - saved_km <= (1 + tolerance) * lower_bound:
                return filled.select(*_RESULT_COLUMNS)
        allocations = bidding.settle(step)


class _AuctionPass:
    """One pass: prices, bidder states and tiles with waiting residents, given the allocations."""

    def __init__(
        self,
        ways: DataFrame,
        allocations: DataFrame,
        tile: Column,
        unserved_km: float,
        is_closed: bool = False,
    ):
        self.ways = ways
        self.held = allocations
        self.tile = tile
        self.unserved_km = unserved_km
        self.is_closed = is_closed
        self.prices = materialize(_compute_prices(allocations, is_closed))
        tiled = ways.withColumn("tile", tile)
        self.standings = materialize(
            _compute_bidder_states(tiled, allocations, self.prices, unserved_km)
        )
        active_tiles = self.standings.filter("waiting > 0").select("tile").distinct()
        self.busy_tiles = [row.tile for row in active_tiles.collect()]

    def lower_bound(self) -> float:
        """Return the dual bound: total cost at the best offers minus total price times capacity."""
        negated_revenue = self.prices.selectExpr("-price * room")
        return (
            self.standings.select("outlay")
            .union(negated_revenue)
            .agg(F.sum("outlay"))
            .first()[0]
        )

    def settle(self, step: float) -> DataFrame:
        """Return the allocations after auctioning the busy tiles. No other tile is shuffled."""
        ways = (
            _empty_allocations(self.ways).union(self.held).withColumn("tile", self.tile)
        )
        is_busy = F.col("tile").isin(self.busy_tiles)
        num_partitions = get_shuffle_partitions(ways)
        edges, bidders = (
            df.filter(is_busy).repartition(num_partitions, "tile").groupBy("tile")
            for df in (ways, self.standings)
        )
        solve_tile = partial(
            fill_tile if self.is_closed else settle_tile, step, self.unserved_km
        )
        schema = ", ".join(" ".join(column) for column in self.held.dtypes)
        updated = edges.cogroup(bidders).applyInArrow(solve_tile, schema)
        return materialize(
            updated.union(self.held.filter(~self.tile.isin(self.busy_tiles)))
        )


def _empty_allocations(ways: DataFrame) -> DataFrame:
    return ways.selectExpr(*_ALLOCATION_COLUMNS[:-2], "0L AS taken", "0D AS level")


def _summarise_homes(allocations: DataFrame) -> DataFrame:
    return allocations.groupBy("home").agg(
        F.max("level").alias("level"), F.sum("taken").alias("placed")
    )


def _compute_prices(allocations: DataFrame, is_closed: bool = False) -> DataFrame:
    """Return each used hospital's ``price`` and ``room``. When closed, full ones cost infinity."""
    lowest_bid = "double('inf')" if is_closed else "min(level - km)"
    return (
        lookup(
            allocations.drop("level"),
            disable_broadcast(_summarise_homes(allocations)),
            ["home"],
        )
        .groupBy("hospital", "room")
        .agg(F.expr(f"if(sum(taken) = room, {lowest_bid}, 0) AS price"))
    )


def _compute_bidder_states(
    ways: DataFrame, allocations: DataFrame, prices: DataFrame, unserved_km: float
) -> DataFrame:
    """Return the ``level``, best offer ``elsewhere`` and ``waiting`` count per home and tile.

    Unassigned residents wait in the tile with the best offer, if it is below ``unserved_km``. That
    row also carries ``outlay``, the cost of all the home's residents at this offer.
    """
    offer_window = Window.partitionBy("home").orderBy("offer", "tile")
    is_best = F.row_number().over(offer_window) == 1
    best = F.min("offer").over(offer_window)
    second_best = F.lead("offer", default=float("inf")).over(offer_window)
    unassigned = F.col("residents") - F.col("placed")
    return (
        lookup(ways, prices.drop("room"), ["hospital"])
        .groupBy("home", "residents", "tile")
        .agg(F.expr("min(km + coalesce(price, 0)) AS offer"))
        .join(disable_broadcast(_summarise_homes(allocations)), "home", "left")
        .fillna(0, ["level", "placed"])
        .select(
            *("home", "tile", "level"),
            F.when(is_best, second_best).otherwise(best).alias("elsewhere"),
            F.when(is_best & (best < unserved_km), unassigned)
            .otherwise(0)
            .alias("waiting"),
            F.when(
                is_best, F.col("residents") * F.least(best, F.lit(unserved_km))
            ).alias("outlay"),
        )
    )


def settle_tile(
    step: float, unserved_km: float, ways: pa.Table, standings: pa.Table
) -> pa.Table:
    """Run one pass, stopping early if all waiting homes prefer another tile or no assignment."""
    auction = _TileAuction(ways, standings)
    auction.run(step, unserved_km)
    return auction.holdings()


def fill_tile(
    step: float, unserved_km: float, ways: pa.Table, standings: pa.Table
) -> pa.Table:
    """Assign waiting residents to spare capacity without displacing existing allocations."""
    auction = _TileAuction(ways, standings)
    assigned, auction.taken = auction.taken, np.zeros_like(auction.taken)
    np.subtract.at(auction.room, auction.hospital, assigned)
    auction.elsewhere[:] = np.inf
    auction.run(step, unserved_km)
    auction.taken += assigned
    return auction.holdings()


class _TileAuction:
    """One tile's auction state as NumPy arrays of edges (sorted by home), homes and hospitals."""

    def __init__(self, ways: pa.Table, standings: pa.Table):
        sort_keys = [
            ("home", "ascending"),
            ("hospital", "ascending"),
            ("taken", "descending"),
        ]
        ways, standings = ways.sort_by(sort_keys).combine_chunks(), standings.sort_by(
            "home"
        )
        home, hospital = (
            ways[column].chunk(0).dictionary_encode().indices.to_numpy()
            for column in _ALLOCATION_COLUMNS[:2]
        )
        # Deduplicate: a used edge appears twice, first with its allocation and then without.
        is_first = (np.diff(home, prepend=-1) != 0) | (
            np.diff(hospital, prepend=-1) != 0
        )
        ways, self.home, self.hospital = (
            ways.filter(is_first),
            home[is_first],
            hospital[is_first],
        )
        self.ways = ways.select(_ALLOCATION_COLUMNS[:-2])
        self.km = ways["km"].to_numpy()
        self.taken = ways["taken"].to_numpy().copy()
        self.bounds = np.searchsorted(self.home, range(self.home[-1] + 2))
        self.level, self.elsewhere, self.waiting = (
            standings[name].to_numpy().copy()
            for name in ("level", "elsewhere", "waiting")
        )
        self.room = np.zeros(self.hospital.max() + 1, np.int64)
        self.room[self.hospital] = ways["room"].to_numpy()

    def run(self, step: float, unserved_km: float) -> None:
        """Alternate between a bidding phase for all waiting homes and an assignment phase."""
        prices = np.where(self.room > 0, 0, np.inf)
        is_bidding = np.ones(len(self.level), bool)
        used_edges = self._admit(np.flatnonzero(self.taken), prices)
        for _ in range(ROUNDS_PER_PASS):
            bidders = np.flatnonzero(is_bidding & (self.waiting > 0))
            if not len(bidders):
                return
            edges, offers = self._best_offers(bidders, prices)
            can_bid = (offers < unserved_km) & (
                offers <= self.elsewhere[bidders] + step / 3
            )
            is_bidding[bidders] = can_bid
            bidders = bidders[can_bid]
            edges = edges[can_bid]
            offers = offers[can_bid]

            level = self.level[bidders]
            new_level = np.minimum(offers, self.elsewhere[bidders]) + step
            self.level[bidders] = np.where(level < offers + step / 2, new_level, level)
            used_edges = np.concatenate([used_edges, edges[self.taken[edges] == 0]])
            self.taken[edges] += self.waiting[bidders]
            self.waiting[bidders] = 0
            used_edges = self._admit(used_edges, prices)

    def _best_offers(
        self, bidders: np.ndarray, prices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each bidder's edge with the lowest distance plus price, and that cost."""
        edge_counts = self.bounds[bidders + 1] - self.bounds[bidders]
        starts = np.cumsum(edge_counts) - edge_counts
        edges = np.arange(edge_counts.sum()) + np.repeat(
            self.bounds[bidders] - starts, edge_counts
        )
        offers = self.km[edges] + prices[self.hospital[edges]]
        min_offers = np.minimum.reduceat(offers, starts)
        best_indices = np.flatnonzero(offers == np.repeat(min_offers, edge_counts))
        return edges[best_indices[np.searchsorted(best_indices, starts)]], min_offers

    def _admit(self, edges: np.ndarray, prices: np.ndarray) -> np.ndarray:
        """Accept each hospital's highest bids, reprice the full ones, and return the used edges."""
        hospitals = self.hospital[edges]
        bids = self.level[self.home[edges]] - self.km[edges]
        # Complex numbers sort lexicographically, and a stable sort is fast on nearly sorted input.
        order = np.argsort(hospitals - 1j * bids, kind="stable")
        edges = edges[order]
        hospitals = hospitals[order]
        bids = bids[order]
        demand = self.taken[edges]
        prior_demand = np.cumsum(demand) - demand
        prior_demand -= np.maximum.accumulate(
            np.where(np.diff(hospitals, prepend=-1), prior_demand, 0)
        )
        available = self.room[hospitals] - prior_demand
        self.taken[edges] = admitted = np.clip(available, 0, demand)
        np.add.at(self.waiting, self.home[edges], demand - admitted)
        is_marginal = (admitted > 0) & (admitted == available)
        prices[hospitals[is_marginal]] = bids[is_marginal]
        return edges[admitted > 0]

    def holdings(self) -> pa.Table:
        """Return the used edges with their resident count (``taken``) and home's ``level``."""
        edges = self.ways.append_column("taken", [self.taken])
        return edges.append_column("level", [self.level[self.home]]).filter(
            self.taken > 0
        )
