"""Identify, quantify, rank and describe growth opportunities for the dashboard's insight panel.

Sales are bucketed into 13-week periods counting back from the latest sale date, so every period is
complete and has the same weekday mix. Period 0 is the latest, and period 4 is one year earlier.
Each finding is valued in dollars for a single period, which makes findings comparable.
Findings that are not statistically significant are marked tentative and ranked last.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import (
    round_to_cents,
    percent,
    percent_change,
    sum_or_zero,
)
from salesmart.functions.rules import UNKNOWN
from salesmart.operators.actions import run_concurrently
from salesmart.operators.frames import union_all
from salesmart.operators.ordering import with_running_totals
from salesmart.operators.scratch import materialize
from salesmart.reports.products import product_demand_spikes
from salesmart.sources.star import Star

PERIOD_DAYS = 91
PERIODS = range(5)
# Minimum number of orders or buyers required to include a group in a comparison.
MIN_SAMPLE_SIZE = 30
# Gaps are reported from a z-score of 1, but are tentative below 3 because of multiple comparisons.
NOTABLE_SCORE, CLEAR_SCORE = 1, 3
# A spike is still actionable if its week began within this many days.
RECENT_SPIKE_DAYS = 28


def revenue_growth_insights(star: Star) -> DataFrame:
    """Return all findings ranked by `opportunity_usd`, tentative last. Callers apply any limit."""
    spark = star.facts.sparkSession
    (as_of_date,) = star.sales("date").agg(F.max("date")).first()
    markets, customer_stats = run_concurrently(
        spark,
        lambda: materialize(
            _aggregate_by_period(star, as_of_date, "region_name", "channel")
        ),
        lambda: materialize(_aggregate_by_acquisition_channel(star, as_of_date)),
    )
    markets = markets.where(F.col("region_name") != UNKNOWN)
    findings_by_kind = {
        "lagging_region": _find_lagging_regions(markets),
        "channel_gap": _find_channel_gaps(markets),
        "demand_spike": _find_recent_spikes(star, as_of_date),
        "rising_customer_value": _find_rising_customer_value(customer_stats),
        "lapsed_customers": _find_lapsed_customers(customer_stats),
    }
    findings = materialize(
        union_all(
            df.select(F.lit(kind).alias("kind"), "*")
            for kind, df in findings_by_kind.items()
        )
    )
    sort_order = [
        "is_tentative",
        F.desc("opportunity_usd"),
        "kind",
        "subject",
        "finding",
    ]
    ranked = with_running_totals(findings, sort_order, {"rank": F.lit(1)})
    return ranked.select("rank", *findings.columns).orderBy("rank")


def _aggregate_by_period(
    star: Star, as_of_date: date | None, *group_columns: str
) -> DataFrame:
    """Aggregate each group's sales into `orders_<period>` and `revenue_<period>` columns."""
    period = F.floor(F.datediff(F.lit(as_of_date), "date") / PERIOD_DAYS)
    return (
        star.sales(*group_columns, "date", "revenue_usd")
        .where(period < len(PERIODS))
        .groupBy(*group_columns)
        .agg(
            *(F.count_if(period == n).alias(f"orders_{n}") for n in PERIODS),
            *(
                sum_or_zero(F.when(period == n, F.col("revenue_usd"))).alias(
                    f"revenue_{n}"
                )
                for n in PERIODS
            ),
        )
    )


def _sum_over_periods(measure: str, periods: range) -> Column:
    return sum(F.col(f"{measure}_{n}") for n in periods)


def _aggregate_by_acquisition_channel(star: Star, as_of_date: date | None) -> DataFrame:
    """Aggregate per-period buyer spend and lapsed customer metrics by acquisition channel."""
    prior_periods = range(1, 5)
    is_lapsed = (F.col("orders_0") == 0) & (
        _sum_over_periods("orders", prior_periods) >= len(prior_periods)
    )
    spend = [F.when(F.col(f"orders_{n}") > 0, F.col(f"revenue_{n}")) for n in PERIODS]
    return (
        _aggregate_by_period(star, as_of_date, "customer_key")
        .join(star.customers.where(F.isnotnull("acquisition_channel")), "customer_key")
        .groupBy("acquisition_channel")
        .agg(
            *(
                F.count_if(F.col(f"orders_{n}") > 0).alias(f"buyers_{n}")
                for n in PERIODS
            ),
            *(F.avg(spend[n]).alias(f"spend_{n}") for n in PERIODS),
            *(F.var_pop(spend[n]).alias(f"variance_{n}") for n in PERIODS),
            F.count_if(is_lapsed).alias("lapsed"),
            F.sum(
                F.when(
                    is_lapsed,
                    _sum_over_periods("revenue", prior_periods) / len(prior_periods),
                )
            ).alias("lapsed_revenue"),
        )
    )


def _find_lagging_regions(markets: DataFrame) -> DataFrame:
    """Find regions with lower year-over-year growth than all other regions combined."""
    measures = ["orders_0", "orders_4", "revenue_0", "revenue_4"]
    agg_exprs = [F.sum(name).cast("double").alias(name) for name in measures]
    region_totals = markets.groupBy("region_name").agg(*agg_exprs)
    grand_totals = markets.agg(F.struct(*agg_exprs)).scalar()
    other_totals = {name: F.col("everywhere")[name] - F.col(name) for name in measures}
    expected_revenue = F.try_divide(
        F.col("revenue_4") * other_totals["revenue_0"], other_totals["revenue_4"]
    )
    z_score = _compute_shortfall_z_score(
        F.col("orders_0"),
        F.col("orders_0") + F.col("orders_4"),
        other_totals["orders_0"],
        other_totals["orders_0"] + other_totals["orders_4"],
    )
    return _format_findings(
        region_totals.withColumn("everywhere", grand_totals),
        score=z_score,
        subject=F.col("region_name"),
        dollars=expected_revenue - F.col("revenue_0"),
        finding=F.format_string(
            "Revenue in %s changed by %+.0f%% on the year, against %+.0f%% in the other regions.",
            "region_name",
            percent_change(F.col("revenue_0"), F.col("revenue_4")),
            percent_change(other_totals["revenue_0"], other_totals["revenue_4"]),
        ),
        action=F.format_string(
            "Look into sales coverage and pricing in %s.", "region_name"
        ),
    )


def _find_channel_gaps(markets: DataFrame) -> DataFrame:
    """Find channels with a lower trailing-year order share in one region than in the others."""
    year_periods = range(4)
    annual_totals = markets.where(F.isnotnull("channel")).withColumns(
        {
            measure: _sum_over_periods(measure, year_periods).cast("double")
            for measure in ("orders", "revenue")
        }
    )
    region_totals = annual_totals.groupBy("region_name").agg(
        F.sum("orders").alias("region_orders"), F.sum("revenue").alias("region_revenue")
    )
    total_orders = annual_totals.agg(F.sum("orders")).scalar()
    channel_totals = annual_totals.groupBy("channel").agg(
        F.sum("orders").alias("channel_orders")
    )
    # Cross join channels with the small set of regions to include pairs that have no orders.
    region_array = region_totals.agg(F.collect_list(F.struct("*"))).scalar()
    region_counts = F.coalesce("orders", F.lit(0.0)), F.col("region_orders")
    other_counts = (
        F.col("channel_orders") - region_counts[0],
        F.col("all_orders") - region_counts[1],
    )
    share_gap = F.try_divide(*other_counts) - F.try_divide(*region_counts)
    return _format_findings(
        channel_totals.select("*", F.inline(region_array))
        .join(annual_totals, ["region_name", "channel"], "left")
        .withColumn("all_orders", total_orders),
        score=_compute_shortfall_z_score(*region_counts, *other_counts),
        subject=F.concat_ws(" / ", "region_name", "channel"),
        dollars=share_gap * F.col("region_revenue") / len(year_periods),
        finding=F.format_string(
            "%s takes %.1f%% of the orders in %s, against %.1f%% in the other regions.",
            "channel",
            percent(*region_counts),
            "region_name",
            percent(*other_counts),
        ),
        action=F.format_string(
            "Raise marketing spend on %s in %s.", "channel", "region_name"
        ),
    )


def _find_recent_spikes(star: Star, as_of_date: date | None) -> DataFrame:
    """Find products with a recent demand spike, valued as excess units times mean unit price."""
    spikes = (
        product_demand_spikes(star)
        .where(F.datediff(F.lit(as_of_date), "week_start") <= RECENT_SPIKE_DAYS)
        .groupBy("product_sku")
        .agg(
            F.max(F.struct("week_start", "units", "baseline", "rise_pct")).alias(
                "spike"
            )
        )
    )
    unit_prices = (
        star.facts.where(F.col("units_sold") > 0)
        .groupBy("product_key")
        .agg((F.sum("revenue_usd") / F.sum("units_sold")).alias("price"))
        .join(star.products, "product_key")
    )
    return _format_findings(
        spikes.join(unit_prices, "product_sku"),
        subject=F.col("product_sku"),
        dollars=(F.col("spike.units") - F.col("spike.baseline")) * F.col("price"),
        finding=F.format_string(
            "%s sold %.0f%% more units than usual in the week of %s.",
            "product_sku",
            "spike.rise_pct",
            F.col("spike.week_start").cast("string"),
        ),
        action=F.format_string("Secure stock of %s and promote it now.", "product_sku"),
    )


def _find_rising_customer_value(customer_stats: DataFrame) -> DataFrame:
    """Find acquisition channels where spend per buyer is higher than both 6 and 12 months ago."""
    current_spend, half_year_ago_spend, year_ago_spend = (
        F.col(f"spend_{n}") for n in (0, 2, 4)
    )
    variance = sum(F.try_divide(f"variance_{n}", f"buyers_{n}") for n in (0, 4))
    has_min_sample = F.least("buyers_0", "buyers_2", "buyers_4") >= MIN_SAMPLE_SIZE
    return _format_findings(
        customer_stats.where(has_min_sample & (current_spend > half_year_ago_spend)),
        score=F.coalesce(
            F.try_divide(current_spend - year_ago_spend, F.sqrt(variance)),
            F.lit(CLEAR_SCORE),
        ),
        subject=F.col("acquisition_channel"),
        dollars=(current_spend - year_ago_spend) * F.col("buyers_0"),
        finding=F.format_string(
            "Buyers acquired through %s each spend %.0f%% more than a year ago.",
            "acquisition_channel",
            percent_change(current_spend, year_ago_spend),
        ),
        action=F.format_string(
            "Shift acquisition budget towards %s.", "acquisition_channel"
        ),
    )


def _find_lapsed_customers(customer_stats: DataFrame) -> DataFrame:
    """Report regular customers with no orders in the latest period, valued at prior mean spend."""
    return _format_findings(
        customer_stats,
        subject=F.col("acquisition_channel"),
        dollars=F.col("lapsed_revenue"),
        finding=F.format_string(
            f"{PERIOD_DAYS} days brought no order from %d of the regulars acquired through %s.",
            "lapsed",
            "acquisition_channel",
        ),
        action=F.format_string(
            "Run a win-back campaign for %s customers.", "acquisition_channel"
        ),
    )


def _compute_shortfall_z_score(
    count: Column, total: Column, other_count: Column, other_total: Column
) -> Column:
    """Compute the two-proportion z-score, positive when `count / total` is the lower proportion."""
    pooled_rate = F.try_divide(count + other_count, total + other_total)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide(total + other_total, total * other_total)
    )
    shortfall = F.try_divide(other_count, other_total) - F.try_divide(count, total)
    return F.when(
        F.least(total, other_total) >= MIN_SAMPLE_SIZE,
        F.try_divide(shortfall, F.sqrt(variance)),
    )


def _format_findings(
    df: DataFrame,
    subject: Column,
    dollars: Column,
    finding: Column,
    action: Column,
    score: Column | int = CLEAR_SCORE,
) -> DataFrame:
    """Project notable findings with a positive dollar value to the common output schema.

    Omit `score` for descriptive findings that need no significance test.
    """
    return df.where(
        (F.lit(score) >= NOTABLE_SCORE) & (round_to_cents(dollars) > 0)
    ).select(
        subject.alias("subject"),
        round_to_cents(dollars).alias("opportunity_usd"),
        (F.lit(score) < CLEAR_SCORE).alias("is_tentative"),
        finding.alias("finding"),
        action.alias("suggested_action"),
    )
