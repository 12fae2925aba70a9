"""Product families: groups of products linked by the customers they share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.components import connected_components
from salesmart.operators.lookup import join_lookups
from salesmart.operators.overlap import find_overlapping_pairs
from salesmart.reports.products import MIN_COMMON_BUYERS, purchases, with_skus
from salesmart.sources.star import Star


def build_product_families(
    star: Star, min_buyers: int = MIN_COMMON_BUYERS, min_jaccard: float = 0.2
) -> DataFrame:
    """Return every product with its family's smallest SKU and size.

    Two products share an edge if they have at least `min_buyers` in common and their buyer sets
    have a Jaccard similarity of at least `min_jaccard`. Each connected component is a family.
    """
    edges = with_skus(
        star, find_overlapping_pairs(purchases(star), min_buyers, min_jaccard)
    )
    members = connected_components(edges.select("sku_a", "sku_b")).toDF(
        "product_sku", "family_sku"
    )
    sizes = members.groupBy("family_sku").agg((F.count("*") + 1).alias("family_size"))
    assignments = star.products.join(members, "product_sku", "left").select(
        "product_sku", F.coalesce("family_sku", "product_sku").alias("family_sku")
    )
    return join_lookups(assignments, {"family_sku": sizes}).select(
        "product_sku",
        "family_sku",
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )
