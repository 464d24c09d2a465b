"""Forecasts many short monthly time series at once.

Bed totals are stable for long periods, but missed reports and data entry errors cause single-month
outliers. The forecast is therefore a weighted average of the last total and the median of recent
totals. The weight and window size are chosen per horizon to minimise absolute error in a backtest
over the history of all series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pairs of (median window size in months, weight of the median against the last total).
CANDIDATES = ((1, 0.0), (3, 0.5), (3, 1.0), (5, 0.5), (5, 1.0))


def _candidate_forecast(window_months: int, median_weight: float) -> Column:
    """Build a candidate's forecast from ``recent``, an array of the latest totals, newest first."""
    sorted_totals = f"sort_array(slice(recent, 1, {window_months}))"
    size = f"least(size(recent), {window_months})"
    median = (
        f"({sorted_totals}[({size} - 1) DIV 2] + {sorted_totals}[{size} DIV 2]) / 2"
    )
    return F.expr(f"{1 - median_weight}D * recent[0] + {median_weight}D * {median}")


def forecast(
    history: DataFrame, series_col: str, last_month: int, horizons: Sequence[int]
) -> DataFrame:
    """Return ``last_total`` and ``forecast`` per series for each ``month = last_month + horizon``.

    ``history`` has a ``total`` per series and integer ``month``, possibly with gaps. Months after
    ``last_month`` are ignored.
    """
    series_window = Window.partitionBy(series_col).orderBy("month")
    trailing_window = series_window.rowsBetween(
        1 - max(months for months, _ in CANDIDATES), Window.currentRow
    )
    backtest_df = history.filter(F.col("month") <= last_month).select(
        series_col,
        "month",
        F.reverse(F.collect_list("total").over(trailing_window)).alias("recent"),
        *(
            F.max("total").over(series_window.rangeBetween(h, h)).alias(f"after_{h}")
            for h in horizons
        ),
    )
    predictions = [_candidate_forecast(*candidate) for candidate in CANDIDATES]
    errors_by_horizon = backtest_df.agg(
        *(
            F.array(*(F.sum(F.abs(p - F.col(f"after_{h}"))) for p in predictions))
            for h in horizons
        )
    ).first()

    forecasts = []
    for horizon, errors in zip(horizons, errors_by_horizon):
        best_index = 0 if None in errors else errors.index(min(errors))
        month = F.lit(last_month + horizon).alias("month")
        forecasts.append(F.struct(month, predictions[best_index].alias("forecast")))
    latest_df = backtest_df.groupBy(series_col).agg(
        F.max_by("recent", "month").alias("recent")
    )
    return latest_df.select(
        series_col, F.expr("recent[0] AS last_total"), F.inline(F.array(*forecasts))
    )
