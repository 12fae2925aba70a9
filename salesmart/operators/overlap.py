"""Exact mining of frequently co-occurring item pairs, without a full self-join on baskets.

This is a set-overlap join using prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). For an
item that needs an overlap of k, up to k - 1 of its largest baskets form its suffix and the rest its
prefix. A qualifying pair's smallest shared basket is in both prefixes, so only prefixes generate
candidates. A relative overlap threshold makes k grow with item frequency, so very large baskets
generate no candidates at all. Suffix baskets are joined back in when candidates are verified.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.frames import union_all
from salesmart.operators.lookup import join_lookups
from salesmart.operators.ordering import top_per_group
from salesmart.operators.scratch import materialize

# A basket's pairs are distributed across tasks in tiles of about this many items per side.
TILE_SIDE = 512

_PAIR_COLUMNS = ["item_a", "item_b", "baskets_a", "baskets_b"]


class _PrefixSplit(NamedTuple):
    """`entries` has each (`basket`, `item`) with the basket `size`; `is_held` flags suffix rows.

    `items` has each item's basket count (`baskets`), their 64-bit `signature`, the start of its
    suffix (`cut`), and the count and signature of its suffix baskets (`held`, `held_signature`).
    """

    entries: DataFrame
    items: DataFrame


def find_overlapping_pairs(
    basket_items_df: DataFrame,
    min_shared: int,
    min_jaccard: float = 0.0,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return one row per unordered pair of items that share at least `min_shared` baskets.

    `basket_items_df` must have distinct, non-null (`basket`, `item`) rows. It is read several times,
    so it should be materialized. Pairs must also have a Jaccard similarity of at least
    `min_jaccard`. Output columns are `item_a`, `item_b`, `baskets_a`, `baskets_b` and `shared`.
    """

    def meets_thresholds(overlap: Column) -> Column:
        union_size = F.col("baskets_a") + F.col("baskets_b") - overlap
        return (overlap >= min_shared) & (overlap / union_size >= min_jaccard)

    split = _split_prefixes(basket_items_df, min_shared, min_jaccard)
    prefixes_df = join_lookups(
        split.entries.where("NOT is_held"), {"item": split.items}, "inner"
    )
    return _verify_candidates(
        _generate_candidates(_build_tiles(prefixes_df, tile_side), min_jaccard),
        split,
        meets_thresholds,
    )


def mine_association_rules(
    basket_items_df: DataFrame, min_shared: int, min_confidence: float
) -> DataFrame:
    """Like `find_overlapping_pairs`, but return ordered pairs where the rule `item_a` -> `item_b`
    has a confidence of at least `min_confidence`.
    """

    def meets_thresholds(overlap: Column) -> Column:
        return (overlap >= min_shared) & (
            overlap / F.col("baskets_a") >= min_confidence
        )

    split = _split_prefixes(basket_items_df, min_shared, min_confidence)
    enriched_df = join_lookups(split.entries, {"item": split.items}, "inner")
    item = F.struct(*split.items.columns)
    num_buckets = F.ceil(F.col("size") / TILE_SIDE)
    item_bucket = F.pmod(F.xxhash64("item"), num_buckets)
    all_buckets = F.sequence(F.lit(0), num_buckets - 1)
    antecedents_df = enriched_df.where("NOT is_held").select(
        "basket",
        item_bucket.alias("row"),
        F.explode(all_buckets).alias("column"),
        item.alias("a"),
    )
    probe_keys_df = materialize(antecedents_df.select("basket", "row").distinct())
    consequents_df = join_lookups(
        enriched_df, {"basket": probe_keys_df}, "inner"
    ).select("basket", "row", item_bucket.alias("column"), item.alias("b"))
    tile_key = ["basket", "row", "column"]
    candidates_df = antecedents_df.repartition(
        _num_partitions(basket_items_df), *tile_key
    ).join(consequents_df.hint("merge"), tile_key)
    return _verify_candidates(
        candidates_df.where("a.item != b.item"), split, meets_thresholds
    )


def _num_partitions(df: DataFrame) -> int:
    """Return a fixed partition count; AQE would coalesce tiles by input size despite their large output."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _signature_bit() -> Column:
    return F.expr("shiftleft(1L, pmod(hash(basket), 64))")


def _split_prefixes(
    basket_items_df: DataFrame, min_shared: int, min_overlap_ratio: float
) -> _PrefixSplit:
    """Split each item's baskets into a prefix and a suffix.

    The suffix has the `min_shared` - 1 largest baskets, plus as many whole groups of same-size
    baskets as `min_overlap_ratio` allows. Counting by size avoids sorting a hot item's baskets.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2: below that, every pair in a basket counts"
        )
    sizes_df = materialize(
        basket_items_df.groupBy("basket").agg(F.count("*").alias("size"))
    )
    sort_key = F.struct("size", "basket")
    with_size_df = join_lookups(basket_items_df, {"basket": sizes_df}, "inner")
    largest_baskets_df = top_per_group(
        with_size_df, ["item"], [sort_key.desc()], min_shared - 1, "rank"
    )

    item_window = Window.partitionBy("item")
    basket_count, running_count = (
        F.sum("count").over(w)
        for w in (item_window, item_window.orderBy(F.desc("size")))
    )
    size_counts_df = (
        with_size_df.groupBy("item", "size").count().withColumn("baskets", basket_count)
    )
    size_counts_df = size_counts_df.withColumn(
        "too_many", running_count / F.col("baskets") >= min_overlap_ratio
    )
    cutoffs_df = materialize(
        union_all([largest_baskets_df, size_counts_df])
        .groupBy("item")
        .agg(
            F.max("baskets").alias("baskets"),
            F.min(F.when(~F.col("too_many").eqNullSafe(True), sort_key)).alias("cut"),
        )
        .where(F.col("baskets") >= min_shared)
    )
    is_suffix = (sort_key >= F.col("cut")).alias("is_held")
    entries_df = materialize(
        join_lookups(with_size_df, {"item": cutoffs_df}, "inner").select(
            *with_size_df.columns, is_suffix
        )
    )
    signatures_df = entries_df.groupBy("item").agg(
        F.bit_or(_signature_bit()).alias("signature"),
        F.count_if("is_held").alias("held"),
        F.bit_or(F.when(F.col("is_held"), _signature_bit())).alias("held_signature"),
    )
    items_df = cutoffs_df.join(signatures_df, "item")
    return _PrefixSplit(entries_df, materialize(items_df))


def _build_tiles(prefixes_df: DataFrame, tile_side: int) -> DataFrame:
    """Hash each basket into buckets of about `tile_side` items and collect one tile per bucket pair.

    Items within a tile are sorted by suffix cutoff, ascending.
    """
    num_buckets = F.ceil(F.col("size") / tile_side)
    tile_key = ["basket", "row", "column"]
    entry = F.struct(
        "cut", "item", "baskets", "signature", "held", "held_signature", "strip"
    )
    return (
        prefixes_df.withColumn("strip", F.pmod(F.xxhash64("item"), num_buckets))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .withColumns(
            {"row": F.least("strip", "other"), "column": F.greatest("strip", "other")}
        )
        .repartition(_num_partitions(prefixes_df), *tile_key)
        .groupBy(*tile_key)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )


def _generate_candidates(tiles_df: DataFrame, min_jaccard: float) -> DataFrame:
    """Emit a candidate pair (`a`, `b`) once for each basket that is in both items' prefixes.

    `a` is the item with the lower suffix cutoff. None of its prefix baskets can be in the suffix
    of `b`, so only the suffix of `a` remains to be verified.
    """
    belongs_to_tile = (F.col("row") == F.col("column")) | (
        F.col("a.strip") != F.col("b.strip")
    )
    size_ratio = F.least("a.baskets", "b.baskets") / F.greatest(
        "a.baskets", "b.baskets"
    )
    return (
        tiles_df.select("*", F.posexplode("entries").alias("index_a", "a"))
        .select("*", F.posexplode("entries").alias("index_b", "b"))
        .where(
            (F.col("index_a") < F.col("index_b"))
            & belongs_to_tile
            & (size_ratio >= min_jaccard)
        )
    )


def _verify_candidates(
    candidates_df: DataFrame,
    split: _PrefixSplit,
    meets_thresholds: Callable[[Column], Column],
) -> DataFrame:
    """Filter pairs on exact overlap: their candidate rows plus the suffix baskets of `a` containing `b`."""
    # Prunes most candidates: each bit missing from b's signature is a basket that does not contain b.
    missing_bits = F.bit_count(
        F.col("a.held_signature").bitwiseAND(F.bitwise_not("b.signature"))
    )
    pair_cols = [
        F.col(f"{side}.{name}") for name in ("item", "baskets") for side in "ab"
    ]
    pair_counts_df = materialize(
        candidates_df.select(*pair_cols, "b.signature", F.col("a.held") - missing_bits)
        .toDF(*_PAIR_COLUMNS, "signature_b", "possible")
        .groupBy(*_PAIR_COLUMNS, "signature_b", "possible")
        .agg(F.count("*").alias("shared"))
        .where(meets_thresholds(F.col("shared") + F.col("possible")))
    )
    suffix_a_df = split.entries.where("is_held").select(
        F.col("item").alias("item_a"), "basket"
    )
    baskets_b_df = split.entries.select(F.col("item").alias("item_b"), "basket")
    probes_df = join_lookups(pair_counts_df, {"item_a": suffix_a_df}, "inner")
    probes_df = probes_df.where(F.col("signature_b").bitwiseAND(_signature_bit()) != 0)
    matches_df = join_lookups(
        probes_df, {("item_b", "basket"): baskets_b_df}, "semi"
    ).withColumn("shared", F.lit(1))
    totals_df = (
        union_all([pair_counts_df, matches_df])
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
    return totals_df.where(meets_thresholds(F.col("shared")))
