"""Mix sources to target weights using balanced sampling.

A source's sampling rate is its target divided by its size. Each document is included
``floor(rate)`` times, plus once more with probability equal to the rate's fractional part.
Independent draws would deviate from the target through sampling variance; the cube method keeps
both word and document counts on target.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm import cube
from wardlens.llm.words import WORD_PATTERN
from wardlens.operators.relational import union_all
from wardlens.operators.running import running_total
from wardlens.sources.scratch import materialize
from wardlens.sources.shipping import ship_library

MAX_UNITS_PER_CELL = 2_048

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    cell_units: int = MAX_UNITS_PER_CELL,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its ``copies``.

    ``weights`` maps sources to weights, defaulting to 0; a sequence is assigned round-robin to the
    sources in code-point order. ``budget`` times the total size is allocated by weight. Each source
    is capped at ``max_repeats`` times its own size, and the excess is redistributed to the others.

    A null source is treated as its own source and sorts last. A null size counts as 0, and a source
    of size 0 gets no copies. Every row is a separate sampling unit, including duplicates and rows
    with a null id. The result depends on the rows and the seed, not on row order or partitioning.
    Input columns with the same names as the added ones are overwritten. An empty table produces no
    rows. Texts are only counted and passed through, so only Spark's row size limit applies.
    """
    rows = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
            "source",
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            F.struct("*").alias("doc"),
        )
    )
    sources, max_source_rows = _compute_source_targets(
        rows, weights, budget, max_repeats
    )
    units = rows.drop("doc").join(sources, F.col("source").eqNullSafe(F.col("name")))
    ranked = running_total(units, ["stratum"], ["draw", "size", "row"], F.lit(1))
    rate = F.expr(f"least(coalesce(try_divide(target, source_size), 0), {max_repeats})")
    sampling_frame = ranked.select(
        *("row", "stratum", "size", "source_size", "target"),
        F.col("before").alias("rank"),
        (rate - F.floor(rate)).alias("chance"),
    )
    added_cols = ("size", "source_size", "target", "copies")
    copy_counts = (
        _draw_balanced_sample(sampling_frame, max_source_rows, cell_units, seed)
        .withColumn("copies", F.floor(rate) + F.col("chance").cast("long"))
        .select("row", *added_cols)
    )
    doc = F.col("doc")
    for column in added_cols:
        doc = doc.withField(column, F.col(column))
    return (
        rows.select("row", "doc")
        .join(copy_counts, "row")
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Build the mixture by repeating each row from :func:`mix_sources` ``copies`` times."""
    return mixed.select(
        F.inline(F.array_repeat(F.struct("*"), F.col("copies").cast("int")))
    )


def _compute_source_targets(
    rows: DataFrame, weights: Weights, budget: float, max_repeats: int
) -> tuple[DataFrame, int]:
    """Return the per-source targets and the highest row count of any source.

    The DataFrame has columns ``name``, ``stratum``, ``source_size`` and ``target``.
    """
    source_sizes = rows.groupBy(F.col("source").alias("name")).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("units")
    )
    keyed = source_sizes.withColumns({"corpus": F.lit(0), "unnamed": F.isnull("name")})
    sources = materialize(
        running_total(keyed, ["corpus"], ["unnamed", "name"], F.lit(1))
        .withColumnRenamed("before", "stratum")
        .select(
            "name",
            "stratum",
            "source_size",
            "units",
            _source_weight(weights).alias("weight"),
        )
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)

    # Water-filling: the level is the target per unit of weight. It rises as sources hit their cap.
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level, max_source_rows = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
            F.max("units"),
        ).first()
        if next_level is None or next_level <= level:
            target = F.least(cap, weight * level).alias("target")
            return (
                sources.select("name", "stratum", "source_size", target),
                max_source_rows or 0,
            )
        level = next_level


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("stratum") % len(weights)
        ]
    cases = [
        F.when(F.col("name").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def _draw_balanced_sample(
    units: DataFrame, max_source_rows: int, cell_units: int, seed: int
) -> DataFrame:
    """Round each inclusion probability (``chance``) to 0 or 1, using a tree of bounded-size cells.

    The flight phase runs independently on each cell of consecutive ranks and leaves a few units
    undecided. These are merged across cells to form the next level, and the landing phase runs once
    a cell spans a whole source.
    """
    ship_library(units.sparkSession)
    decided, cell_span = [], cell_units
    while cell_span < max_source_rows:
        flight_result = materialize(
            _run_flight_phase_per_cell(units, cell_span, seed, landing=False)
        )
        decided.append(flight_result.filter("chance IN (0, 1)"))
        units = flight_result.filter("chance NOT IN (0, 1)")
        cell_span *= max(cell_units // cube.LANDING_UNITS, 2)
    return union_all(
        [*decided, _run_flight_phase_per_cell(units, cell_span, seed, landing=True)]
    )


def _run_flight_phase_per_cell(
    units: DataFrame, cell_span: int, seed: int, landing: bool
) -> DataFrame:
    def sample_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("rank")
        cell_key = [cell[column][0].as_py() for column in ("stratum", "cell")]
        rng = np.random.default_rng([seed, cell_span, *cell_key])
        sizes = cell["size"].to_numpy()
        probabilities = cube.run_flight_phase(cell["chance"].to_numpy(), sizes, rng)
        if landing:
            probabilities = cube.run_landing_phase(probabilities, sizes, rng)
        return cell.set_column(
            cell.column_names.index("chance"), "chance", [np.abs(probabilities)]
        )

    cells = units.withColumn("cell", F.expr(f"rank DIV {cell_span}"))
    schema = ", ".join(f"{name} {dtype}" for name, dtype in cells.dtypes)
    return cells.groupBy("stratum", "cell").applyInArrow(sample_cell, schema)
