"""Up-sell recommendations from association rules: "customers who bought this also bought that".

A product's score for a customer is the summed confidence of the rules that recommend it based on
their purchases. If the rules yield too few candidates, the most popular products are the fallback.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.actions import run_concurrently
from salesmart.operators.frames import union_all
from salesmart.operators.lookup import join_lookups
from salesmart.operators.ordering import with_running_totals, top_per_group
from salesmart.operators.overlap import mine_association_rules
from salesmart.operators.scratch import materialize
from salesmart.reports.products import purchases
from salesmart.sources.star import Star

# Rule thresholds: customers who bought both products, and their share of the antecedent's buyers.
MIN_SUPPORT = 3
MIN_CONFIDENCE = 0.05
# Popularity ranks are generated in chunks of this size to distribute them across tasks.
_RUN = 1024


def recommend_products(star: Star, cutoff: date, count: int = 5) -> DataFrame:
    """Recommend the top `count` products that each customer had not bought by `cutoff`.

    `bought_later` flags purchases after `cutoff`, which do not affect the recommendations.
    """
    is_history = F.col("date") <= cutoff
    sales = star.sales("customer_key", "product_key", "date")
    purchased = purchases(star.with_facts(sales.where(is_history)))
    rules, popularity = run_concurrently(
        purchased.sparkSession,
        lambda: materialize(_mine_rules(purchased)),
        lambda: materialize(_rank_by_popularity(purchased)),
    )

    rule_candidates = join_lookups(
        purchased.toDF("basket", "cause"), {"cause": rules}, "inner"
    ).drop("cause")
    fallback_candidates = _popular_candidates(purchased, popularity, count)
    scored = (
        union_all(
            [
                rule_candidates,
                fallback_candidates,
                purchased.withColumn("owns", F.lit(True)),
            ]
        )
        .groupBy("basket", "item")
        .agg(
            F.sum("confidence").alias("score"),
            F.min("place").alias("place"),
            (F.count("owns") == 0).alias("is_new"),
        )
        .where("is_new")
    )
    sort_order = [
        F.round("score", 9).desc_nulls_last(),
        F.asc_nulls_last("place"),
        "item",
    ]
    recommended = top_per_group(scored, ["basket"], sort_order, count, "position")
    return _with_outcomes(
        star,
        materialize(recommended.select("basket", "position", "item")),
        sales.where(~is_history),
    )


def _with_outcomes(
    star: Star, recommended: DataFrame, holdout_sales: DataFrame
) -> DataFrame:
    """Look up customer ids and SKUs, and flag the recommendations that were later purchased."""
    skus = star.products.select(F.col("product_key").alias("item"), "product_sku")
    customers = star.customers.select(
        F.col("customer_key").alias("basket"), "customer_id"
    )
    holdout = (
        holdout_sales.select("customer_key", "product_key")
        .distinct()
        .toDF("basket", "item")
    )
    return (
        join_lookups(recommended, {"item": skus}, "inner")
        .join(holdout.withColumn("later", F.lit(True)), ["basket", "item"], "left")
        .join(customers, "basket")
        .withColumn("bought_later", F.isnotnull("later"))
        .select("customer_id", "position", "product_sku", "bought_later")
    )


def _mine_rules(purchased: DataFrame) -> DataFrame:
    """Mine association rules; `confidence` is the share of `cause` buyers who also bought `item`."""
    return mine_association_rules(purchased, MIN_SUPPORT, MIN_CONFIDENCE).select(
        F.col("item_a").alias("cause"),
        F.col("item_b").alias("item"),
        (F.col("shared") / F.col("baskets_a")).alias("confidence"),
    )


def _rank_by_popularity(purchased: DataFrame) -> DataFrame:
    """Rank products by number of buyers, with `place` starting at 1."""
    buyer_counts = purchased.groupBy("item").count()
    return with_running_totals(
        buyer_counts, [F.desc("count"), "item"], {"place": F.lit(1)}
    ).drop("count")


def _popular_candidates(
    purchased: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Return the top n + `count` products for a customer who bought n, so at least `count` are new."""
    rank_chunk = F.sequence("first", F.least(F.col("first") + _RUN - 1, "last"))
    ranks = (
        purchased.groupBy("basket")
        .agg((F.count("*") + count).alias("last"))
        .withColumn("first", F.explode(F.sequence(F.lit(1), "last", F.lit(_RUN))))
        .repartition("basket", "first")
        .select("basket", F.explode(rank_chunk).alias("place"))
    )
    return join_lookups(ranks, {"place": popularity}, "inner")
