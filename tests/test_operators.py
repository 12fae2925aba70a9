"""Test the generic operators against brute-force results, including on skewed keys."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from salesmart.operators.components import connected_components
from salesmart.operators.files import HadoopFiles
from salesmart.operators.lookup import join_lookups
from salesmart.operators.median import exact_median
from salesmart.operators.ordering import with_running_totals
from salesmart.operators.overlap import mine_association_rules, find_overlapping_pairs
from salesmart.operators.scratch import Scratch, materialize, get_checkpoint_dir
from salesmart.sources.tables import Table
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

VALUES = Table("", "values", {"key": "bigint", "value": "double"})
BASKET_ITEMS = Table("", "contents", {"basket": "bigint", "item": "bigint"})
POINTS = Table("", "points", {"x": "double", "y": "double"})


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (a third of its keys are 7, a third null) and a lookup table."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(9_000, numPartitions=60).selectExpr("id", key_expr)
    return skewed_df, spark.range(0, 9_000, 7).selectExpr("id AS key", "-id AS found")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(skewed, how):
    skewed_df, lookup_df = skewed
    assert collect_sorted_rows(
        join_lookups(skewed_df, {"key": lookup_df}, how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different", "identical"]
)
def test_salted_lookup_spreads_hot_and_null_keys_across_partitions(skewed, columns):
    skewed_df, lookup_df = skewed
    joined_df = join_lookups(skewed_df.select(columns), {"key": lookup_df})
    rows_per_partition = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(rows_per_partition.values()) < 1.6 * 9_000 / 8
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_small_table_lookup_avoids_shuffle(skewed):
    skewed_df, lookup_df = skewed
    assert "hashpartitioning" not in get_executed_plan(
        join_lookups(skewed_df, {"key": lookup_df})
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("count", [0, 3, 500])
def test_running_totals_continue_across_partitions(frame, count):
    rng = random.Random(count)
    rows = [(key, float(rng.choice([0, 1, 1, 250]))) for key in range(count)]
    totals_df = with_running_totals(
        frame(VALUES, rows),
        [F.desc("value"), "key"],
        {"n": F.lit(1), "sum": F.col("value")},
    )
    rows.sort(key=lambda row: (-row[1], row[0]))
    running_sums = accumulate(value for _, value in rows)
    assert_same_rows(
        collect_sorted_rows(totals_df),
        [(*row, n, total) for n, (row, total) in enumerate(zip(rows, running_sums), 1)],
    )


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(frame, accuracy):
    rng = random.Random(accuracy)
    groups = {
        size: [rng.lognormvariate(0, 2) for _ in range(size)] for size in range(1, 60)
    }
    groups[0] = [rng.gauss(0, 1) for _ in range(20_000)]
    groups[-1] = [1.0] * 500 + [9.0] * 500
    groups[-2] = [4.0] * 101
    values_df = frame(
        VALUES, [(key, value) for key, values in groups.items() for value in values]
    )
    medians_df = exact_median(values_df.repartition(5), "key", "value", accuracy)
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(v) for key, v in groups.items()
    }


def generate_random_baskets(seed):
    """Return random (basket, item) rows and a mapping from each item to its baskets."""
    rng = random.Random(seed)
    basket_sizes = [60, 55, 40, 40, 35, *(rng.randint(1, 8) for _ in range(80))]
    rows = [
        (basket, item)
        for basket, n in enumerate(basket_sizes)
        for item in rng.sample(range(60), n)
    ]
    baskets_by_item = defaultdict(set)
    for basket, item in rows:
        baskets_by_item[item].add(basket)
    return rows, baskets_by_item


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(2, 0.0), (2, 0.5), (3, 0.0), (3, 0.25), (5, 0.0)]
)
def test_overlapping_pairs_match_brute_force(frame, min_shared, min_jaccard):
    rows, baskets_by_item = generate_random_baskets(min_shared)
    expected = [
        (a, b, shared_count)
        for a, b in combinations(sorted(baskets_by_item), 2)
        if (shared_count := len(baskets_by_item[a] & baskets_by_item[b])) >= min_shared
        and shared_count / len(baskets_by_item[a] | baskets_by_item[b]) >= min_jaccard
    ]

    pairs = find_overlapping_pairs(
        frame(BASKET_ITEMS, rows), min_shared, min_jaccard, tile_side=7
    ).collect()
    assert expected
    assert sorted((*sorted([p.item_a, p.item_b]), p.shared) for p in pairs) == expected
    assert all(p.baskets_a == len(baskets_by_item[p.item_a]) for p in pairs)
    assert all(p.baskets_b == len(baskets_by_item[p.item_b]) for p in pairs)


def test_association_rules_match_brute_force(frame, monkeypatch):
    monkeypatch.setattr("salesmart.operators.overlap.TILE_SIDE", 7)
    rows, baskets_by_item = generate_random_baskets(0)
    expected = [
        (a, b, len(baskets_by_item[a]), len(baskets_by_item[b]), shared_count)
        for a, b in permutations(baskets_by_item, 2)
        if (shared_count := len(baskets_by_item[a] & baskets_by_item[b]))
        >= max(3, len(baskets_by_item[a]) / 2)
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(mine_association_rules(frame(BASKET_ITEMS, rows), 3, 0.5)),
        expected,
    )


def test_baskets_containing_every_item_generate_no_candidate_pairs(spark):
    """A self-join on the three full baskets would produce 10^9 rows and no qualifying pairs."""
    items_df = spark.range(50_000).select(F.col("id").alias("item"))
    single_item_baskets_df = items_df.select(
        F.explode(F.sequence(F.col("item") * 20, F.col("item") * 20 + 19)), "item"
    )
    full_baskets_df = items_df.select(F.explode(F.lit([-1, -2, -3])), "item")
    basket_items_df = materialize(
        single_item_baskets_df.union(full_baskets_df).toDF("basket", "item")
    )
    assert find_overlapping_pairs(basket_items_df, 3, min_jaccard=0.2).collect() == []
    assert (
        mine_association_rules(basket_items_df, 3, min_confidence=0.2).collect() == []
    )


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    """A self-join on these twelve baskets of at least 50,000 items each would produce 10^11 rows."""
    items_df = spark.range(500_000).select(F.col("id").alias("item"))
    basket_items_df = (
        items_df.select(F.lit(-1).cast("bigint").alias("basket"), "item")
        .union(items_df.select(F.col("item") % 10, "item"))
        .union(items_df.select(F.lit(-2), F.col("item") + 500_000))
        .union(spark.sql("VALUES (99, 1), (99, 11), (99, 12)"))
    )
    pairs = find_overlapping_pairs(materialize(basket_items_df), 3).collect()
    assert [(sorted([p.item_a, p.item_b]), p.shared) for p in pairs] == [([1, 11], 3)]


def test_connected_components_on_path_star_and_cycle_graphs(frame):
    nodes = random.Random(0).sample(range(1_000), 700)
    path = nodes[:150]
    star = nodes[150:696]
    cycle = nodes[696:699]
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        *combinations(cycle, 2),
    ]
    edges += [edges[0], edges[0][::-1], (nodes[699], nodes[699])]
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        collect_sorted_rows(connected_components(frame(BASKET_ITEMS, edges))), expected
    )


def test_scratch_context_deletes_only_its_own_tables(spark):
    external_df = materialize(spark.range(3))
    with Scratch(spark) as scratch:
        file, *_ = scratch.table(external_df).inputFiles()
        scratch.release(external_df)
    assert not HadoopFiles(spark, file).exists(file) and external_df.count() == 3


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_checkpoint_dir_is_required_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
