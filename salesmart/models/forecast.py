"""Forecast daily revenue per region as company-wide seasonality times the region's level.

Small regions are too sparse to estimate their own seasonality, so it is fitted across all regions.
The fit uses one total per day, regardless of sales volume. It covers the full history, with recent
days weighted most heavily.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import round_to_cents
from salesmart.operators.scratch import materialize
from salesmart.reports.regions import daily_revenue
from salesmart.sources.star import Star

# Half-lives, in days, of the decay weights for seasonality and for a region's level.
PATTERN_HALF_LIFE = 3 * 365
LEVEL_HALF_LIFE = 45
# Longer periods without sales are treated as missing data and excluded from the seasonality fit.
LONGEST_CLOSURE_DAYS = 28
# Length of the quarter-end window, when sales teams close more deals.
QUARTER_END_DAYS = 6
# L2 penalty that shrinks each calendar effect towards zero, with the weight of one typical day.
RIDGE = 1.0
# The fit has converged once no coefficient changes by more than this.
TOLERANCE = 1e-10
MAX_ITERATIONS = 200


def forecast_regional_revenue(star: Star, cutoff: date, days: int = 28) -> DataFrame:
    """Return forecast and actual revenue per region for the `days` after `cutoff`.

    Only regions with sales by `cutoff` are included. Later data does not affect the forecast.
    """
    daily = materialize(daily_revenue(star)).withColumn(
        "offset", F.datediff("date", F.lit(cutoff))
    )
    offset = F.col("offset")
    history = daily.where(offset <= 0)
    totals = dict(history.groupBy(offset).sum("revenue").collect())

    fitted, projected = _fit_seasonality(totals, cutoff, days)
    day_shares = F.lit(
        (projected / (fitted @ _decay_weights(len(fitted), LEVEL_HALF_LIFE))).tolist()
    )
    return (
        history.groupBy("region_name")
        .agg(
            F.sum(F.col("revenue") * F.pow(2.0, offset / LEVEL_HALF_LIFE)).alias(
                "level"
            )
        )
        .select(
            "region_name", "level", F.posexplode(day_shares).alias("position", "share")
        )
        .withColumn("date", F.date_add(F.lit(cutoff), F.col("position") + 1))
        .join(daily, ["region_name", "date"], "left")
        .select(
            "region_name",
            "date",
            F.coalesce("revenue", F.lit(0.0)).alias("actual_revenue"),
            round_to_cents(F.col("level") * F.col("share")).alias("forecast_revenue"),
        )
    )


def _fit_seasonality(
    totals: dict[int, float], cutoff: date, days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected relative daily revenue from the first sale to `cutoff`, and for `days` after.

    `totals` maps day offsets from `cutoff` to revenue. The model is a log-linear Poisson
    regression, which handles zero-revenue days, fitted by Newton's method.
    """
    observed = np.array(
        [totals.get(offset, 0.0) for offset in range(min(totals, default=0), 1)]
    )
    design = np.array(
        [
            _calendar_features(cutoff, offset)
            for offset in range(1 - len(observed), days + 1)
        ]
    )
    train_design = design[: len(observed)]
    effects = np.zeros(design.shape[1])
    normalized = observed / (observed.mean() or 1.0)
    run_ids = np.cumsum(observed > 0)
    is_recorded = (observed > 0) | (
        np.bincount(run_ids)[run_ids] <= LONGEST_CLOSURE_DAYS
    )
    weighted = train_design.T * (
        is_recorded * _decay_weights(len(observed), PATTERN_HALF_LIFE)
    )
    for _ in range(MAX_ITERATIONS):
        expected = np.exp(train_design @ effects)
        hessian = weighted @ (expected[:, None] * train_design) + RIDGE * np.eye(
            len(effects)
        )
        step = np.linalg.solve(
            hessian, weighted @ (normalized - expected) - RIDGE * effects
        )
        effects += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() <= TOLERANCE:
            seasonality = np.exp(design @ effects)
            return seasonality[: len(observed)], seasonality[len(observed) :]
    raise ArithmeticError(
        f"the calendar pattern did not converge in {MAX_ITERATIONS} iterations"
    )


def _decay_weights(days: int, half_life: int) -> np.ndarray:
    """Return exponential decay weights for the last `days`, ending with 1 for the latest day."""
    return np.exp2(np.arange(1 - days, 1) / half_life)


def _calendar_features(cutoff: date, offset: int) -> list[float]:
    """Return a day's features: intercept, trend, quarter-end flag, and one-hot weekday and month.

    The trend is in years, and saturates over a decade so that an outlier date cannot cause overflow.
    """
    day = cutoff + timedelta(days=offset)
    is_month_end = (day + timedelta(days=QUARTER_END_DAYS)).month != day.month
    is_quarter_end = is_month_end and day.month % 3 == 0
    weekdays = (day.weekday() == weekday for weekday in range(7))
    months = (day.month == month for month in range(1, 13))
    return [1.0, 10 * np.tanh(offset / 3650), is_quarter_end, *weekdays, *months]
