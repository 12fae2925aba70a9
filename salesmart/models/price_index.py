"""Compare sales reps' prices, controlling for product mix.

The model is a ridge regression of the centred log unit price on a product effect and a rep effect.
Product effects can be written in terms of rep effects, which leaves one linear system `S b = t` in
the rep effects `b`. It is solved by the single-reduction variant of preconditioned conjugate
gradients (Chronopoulos and Gear, 1989). The solver is matrix-free: `S` is applied by passes over
the deal counts per product and rep, and all vectors are columns of a per-rep DataFrame.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salesmart.operators.lookup import join_lookups
from salesmart.operators.scratch import Scratch, materialize

# L2 penalty on each effect.
RIDGE = 1.0
# Maximum relative error allowed in a price index.
TOLERANCE = 5e-4
MAX_ITERATIONS = 1_000


def rep_price_index(facts: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return each rep's `deals` and `price_index`; above 1 means higher like-for-like prices than peers."""
    deal_stats = materialize(
        facts.where((F.col("units_sold") > 0) & (F.col("revenue_usd") > 0))
        .where(F.isnotnull("rep_id") & F.isnotnull("product_key"))
        .groupBy("product_key", "rep_id")
        .agg(
            F.count("*").alias("deals"),
            F.avg(F.log("revenue_usd") - F.log("units_sold")).alias("log_price"),
        )
    )
    reps = _solve_rep_effects(deal_stats, tolerance)
    centred_effect = F.col("effect") - reps.agg(F.avg("effect")).scalar()
    return reps.select("rep_id", "deals", F.exp(centred_effect).alias("price_index"))


def _solve_rep_effects(deal_stats: DataFrame, tolerance: float) -> DataFrame:
    """Solve for each rep's `effect`.

    The inverse of `S` has no negative entries, so every effect's error lies between the minimum and
    maximum of `residual / row_sum`. That spread bounds the index error and is the stopping criterion.
    """
    mean = (
        deal_stats.agg(
            F.sum(F.col("deals") * F.col("log_price")) / F.sum("deals")
        ).first()[0]
        or 0.0
    )
    initial = deal_stats.withColumns(
        {"residual": F.col("log_price") - mean, "row_sum": F.lit(1.0)}
    )
    reps = materialize(
        _remove_product_effects(initial, "residual", "row_sum").withColumns(
            {"row_sum": F.col("row_sum") + RIDGE}
            | dict.fromkeys(["effect", "direction", "s_direction"], F.lit(0.0))
        )
    )

    residual = F.col("residual")
    preconditioned = F.col("guess")
    error = residual / F.col("row_sum")
    alpha = rho = previous_reps = None
    scratch = Scratch(deal_stats.sparkSession)
    for _ in range(MAX_ITERATIONS):
        metrics = Observation()
        reps = scratch.table(
            _with_preconditioned_residual(deal_stats, reps).observe(
                metrics,
                F.sum(residual * preconditioned).alias("fit"),
                F.sum(F.col("s_guess") * preconditioned).alias("curvature"),
                (F.max(error) - F.min(error)).alias("spread"),
            )
        )
        scratch.release(previous_reps)
        previous_reps = reps
        if (metrics.get.get("spread") or 0.0) <= tolerance:
            return reps
        beta = metrics.get["fit"] / rho if rho else 0.0
        rho = metrics.get["fit"]
        alpha = rho / (
            metrics.get["curvature"] - (beta * rho / alpha if alpha else 0.0)
        )
        reps = reps.withColumns(
            {
                "direction": preconditioned + beta * F.col("direction"),
                "s_direction": F.col("s_guess") + beta * F.col("s_direction"),
            }
        ).withColumns(
            {
                "effect": F.col("effect") + alpha * F.col("direction"),
                "residual": residual - alpha * F.col("s_direction"),
            }
        )
    raise ArithmeticError(
        f"the rep effects did not converge in {MAX_ITERATIONS} iterations"
    )


def _with_preconditioned_residual(deal_stats: DataFrame, reps: DataFrame) -> DataFrame:
    """Add `guess`, the residual preconditioned by deal count, and `s_guess`, its product with `S`."""
    reps = reps.withColumn("guess", F.col("residual") / (F.col("deals") + RIDGE)).drop(
        "s_guess"
    )
    joined = join_lookups(
        deal_stats, {"rep_id": reps.select("rep_id", F.col("guess").alias("s_guess"))}
    )
    matvec = _remove_product_effects(joined, "s_guess").drop("deals")
    return reps.join(matvec, "rep_id").withColumn(
        "s_guess", F.col("s_guess") + RIDGE * F.col("guess")
    )


def _remove_product_effects(deal_stats: DataFrame, *columns: str) -> DataFrame:
    """Subtract product effects from each column and sum the deal-weighted residuals per rep."""
    deals = F.col("deals")
    effects = deal_stats.groupBy("product_key").agg(
        *(
            (F.sum(deals * F.col(c)) / (F.sum(deals) + RIDGE)).alias(f"{c}_effect")
            for c in columns
        )
    )
    residual_sums = [
        F.sum(deals * (F.col(c) - F.col(f"{c}_effect"))).alias(c) for c in columns
    ]
    with_effects = join_lookups(deal_stats, {"product_key": effects}, "inner")
    return with_effects.groupBy("rep_id").agg(
        F.sum(deals).alias("deals"), *residual_sums
    )
