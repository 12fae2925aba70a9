"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order, and the resulting stream is repeated and
split into blocks. A source's target is divided by 1, 3, 5, ... for its first, second, third block,
and blocks are allocated to the highest quotients. Splitting the allocations into shards in that
order gives every shard whole-block quotas, and every prefix of shards has the target mix. A seeded
permutation then determines which blocks each source supplies.

Only DataFrame operations are used. Sources are stored as rows, so there can be millions of them.
Ranks and running totals are computed over range partitions to handle skew toward a single source.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.columns import (
    document_key,
    sanitize_text,
    unique_column_name,
    word_count,
)
from salesmart.operators.lookup import join_lookups
from salesmart.operators.ordering import with_running_totals
from salesmart.operators.scratch import Scratch, materialize

# A prime larger than any block count, so striding by it visits each block exactly once.
_STRIDE = 1_000_000_000_000_000_003
_QUOTIENTS_PER_ROW = 256


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample `share` of the corpus's words, each at most `max_repeats` times."""

    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 128
    shard_blocks: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_repeats, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "share may not be negative, and repeats and sizes must be positive"
            )


class MixPlan(NamedTuple):
    """The sampling plan for a source mix.

    `documents` has one row per input row: `doc_id`, `size`, `source_size`, the source's `target`,
    the number of words `taken`, `source` and `key`. `quotas` has the number of `blocks` per `shard`
    and `source`. Each row of `pieces` maps `n_words` words of `doc_id`, starting at the zero-based
    `first_word`, to word `position` of `shard`.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign each `source` a `weight` by repeating `cycle` in code point order, nulls last."""
    order_by = [F.asc_nulls_last("source")]
    ranked = with_running_totals(
        docs.select("source").distinct(), order_by, {"rank": F.lit(1)}
    )
    index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, cycle))), index).alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Build a mix plan for `docs` from `weights`, a table of `source` and `weight`.

    Null or blank texts have size 0 and are never sampled. Null is treated as a regular source.
    Sources with no positive weight or no words have target 0, and multiple weights for a source are
    summed. Duplicate rows count as separate documents. Quotient ties are broken by source order.
    A source's last block is partial only when `max_repeats` truncates it. The plan is independent
    of partitioning, extra columns are ignored, and empty input produces an empty plan.
    """
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = scratch.table(
            docs.select(
                "doc_id",
                document_key().alias("key"),
                _source_key(),
                word_count(sanitize_text()).alias("size"),
            )
        )
        sources = materialize(
            _compute_source_targets(doc_sizes, weights, config, scratch)
        )
        streams = materialize(_with_stream_offsets(doc_sizes, sources, config))
        blocks = materialize(_select_blocks(_apportion(sources, config), config))
        pieces = materialize(_pieces(streams, blocks, config))

    words_taken = pieces.groupBy("rank", "offset", "size").agg(
        F.sum("n_words").alias("taken")
    )
    documents = streams.join(words_taken, ["rank", "offset", "size"], "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source_key.source",
        "key",
    )
    quotas = blocks.groupBy("shard", "rank").agg(F.count("*").alias("blocks"))
    return MixPlan(
        documents,
        quotas.join(sources, "rank").select("shard", "source_key.source", "blocks"),
        pieces.select("shard", "position", "doc_id", "first_word", "n_words"),
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the rows sampled by the mix, adding or overwriting the `size` and `taken` columns.

    Rows are deduplicated by id, text and source, with `taken` summed across duplicates.
    """
    key_col = unique_column_name(docs, "key")
    plan_col = unique_column_name(docs, "plan")
    sampled = (
        plan_mix(docs, weights, config)
        .documents.where("taken > 0")
        .groupBy(F.struct("key", _source_key()).alias(key_col))
        .agg(
            F.struct(F.max("size").alias("size"), F.sum("taken").alias("taken")).alias(
                plan_col
            )
        )
    )
    return (
        docs.withColumn(key_col, F.struct(document_key().alias("key"), _source_key()))
        .join(sampled, key_col)
        .dropDuplicates([key_col])
        .withColumns({name: F.col(plan_col)[name] for name in ("size", "taken")})
        .drop(key_col, plan_col)
    )


def _source_key() -> Column:
    """Build a null-safe join key for `source` that sorts null sources last."""
    source = F.col("source").cast("string")
    return F.struct(source.isNull().alias("unknown"), source.alias("source")).alias(
        "source_key"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Compute each source's `source_size`, `target`, `rank` and `words_before` in rank order.

    Uses water-filling: repeatedly redistributing the excess of capped sources converges to one
    level of words per unit of weight. When sorted by limit per unit of weight, capped sources come
    first. Assuming the first n are capped gives a lower bound on the level, exact for the right n.
    """
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_source_key())
        .agg(F.sum("weight").alias("w"))
    )
    sources = scratch.table(
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source_key", "left")
        .select(
            "source_key",
            "source_size",
            F.zeroifnull("w").cast("double").alias("weight"),
        )
        .withColumn(
            "limit", F.expr(f"IF(weight > 0, source_size * {config.max_repeats}, 0)")
        )
    )
    total_words, total_limit = (
        total or 0 for total in sources.groupBy().sum("source_size", "limit").first()
    )
    order_by = [F.desc(F.col("limit") / F.col("weight")), F.col("source_key")]
    uncapped_totals = {"open_limit": F.col("limit"), "open_weight": F.col("weight")}
    remaining_budget = total_words * config.share - (total_limit - F.col("open_limit"))
    levels = with_running_totals(sources.where("weight > 0"), order_by, uncapped_totals)
    level = levels.agg(
        F.zeroifnull(F.max(remaining_budget / F.col("open_weight")))
    ).first()[0]

    running_totals = {"rank": F.lit(1), "words_so_far": F.col("source_size")}
    return with_running_totals(sources, ["source_key"], running_totals).select(
        "source_key",
        "source_size",
        F.least(F.col("limit").cast("double"), F.col("weight") * level).alias("target"),
        "rank",
        (F.col("words_so_far") - F.col("source_size")).alias("words_before"),
    )


def _with_stream_offsets(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each document's source statistics and its word `offset` in the source's stream."""
    order_by = ["source_key", F.xxhash64("key", F.lit(config.seed)), "key"]
    end_offsets = with_running_totals(doc_sizes, order_by, {"end": F.col("size")})
    return (
        join_lookups(end_offsets, {"source_key": sources}, "inner")
        .withColumn("offset", F.col("end") - F.col("size") - F.col("words_before"))
        .drop("end", "words_before")
    )


def _apportion(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate blocks by highest quotient, indexed from 0 per source (`turn`) and overall (`seat`).

    A source can receive at most its proportional share of `n_seats + n_sources / 2` seats, which
    bounds the number of quotients generated for it.
    """
    eligible = sources.where("target > 0")
    n_sources, total_words = eligible.agg(
        F.count("*"), F.sum(F.col("target").cast("decimal(38,6)"))
    ).first()
    total_words = float(total_words or 0)
    n_seats = round(round(total_words, 3) / config.block_words)
    n_quotients = F.least(
        F.ceil(F.col("target") * ((n_seats + n_sources / 2) / (total_words or 1))) + 1,
        F.ceil(F.col("source_size") * config.max_repeats / config.block_words),
    )
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), F.col("bids") - 1, F.lit(_QUOTIENTS_PER_ROW)
    )
    indices = F.sequence(
        "first", F.least(F.col("first") + _QUOTIENTS_PER_ROW, "bids") - 1
    )
    candidates = (
        eligible.select("rank", "source_size", "target", n_quotients.alias("bids"))
        .withColumn("first", F.explode(chunk_starts))
        .repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .select("rank", "source_size", "target", F.explode(indices).alias("turn"))
    )
    order_by = [F.desc(F.col("target") / (2 * F.col("turn") + 1)), "rank"]
    ranked = with_running_totals(candidates, order_by, {"seat": F.lit(1)})
    return ranked.where(F.col("seat") <= n_seats).withColumn("seat", F.col("seat") - 1)


def _select_blocks(allocations: DataFrame, config: MixConfig) -> DataFrame:
    """Return the `rank`, `block`, `shard` and `slot` of each allocation.

    Blocks are permuted within each pass over the source, so no word repeats until every word has
    been sampled. A block that crosses the end of a pass is not permuted and stays last.
    """
    block_size = config.block_words
    n_blocks = F.col("next") - F.col("first")
    step = (F.col("turn") - F.col("first")).cast("decimal(18,0)") * F.pmod(
        F.lit(_STRIDE), n_blocks
    )
    start = F.pmod(F.xxhash64("rank", "repeat", F.lit(config.seed)), n_blocks)
    permuted = F.col("first") + ((step % n_blocks).cast("long") + start) % n_blocks
    return (
        allocations.withColumn("repeat", F.expr(f"turn * {block_size} DIV source_size"))
        .withColumn(
            "first",
            F.expr(f"(repeat * source_size + {block_size - 1}) DIV {block_size}"),
        )
        .withColumn("next", F.expr(f"(repeat + 1) * source_size DIV {block_size}"))
        .select(
            "rank",
            F.when(F.expr("turn < next"), permuted)
            .otherwise(F.col("turn"))
            .alias("block"),
            F.expr(f"seat DIV {config.shard_blocks}").alias("shard"),
            (F.col("seat") % config.shard_blocks).alias("slot"),
        )
    )


def _pieces(streams: DataFrame, blocks: DataFrame, config: MixConfig) -> DataFrame:
    """Return the word spans where the selected blocks overlap each repetition of a document."""
    block_size = config.block_words
    max_offsets = blocks.groupBy("rank").agg(
        ((F.max("block") + 1) * block_size).alias("reach")
    )
    repeats = F.explode(F.sequence(F.lit(0), F.lit(config.max_repeats - 1)))
    block_ids = F.expr(
        f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size}))"
    )
    block_start = F.col("block") * block_size
    start = F.greatest("start", block_start)
    end = F.least(F.col("start") + F.col("size"), block_start + block_size)
    return (
        join_lookups(
            streams.where("size > 0"), {"rank": materialize(max_offsets)}, "inner"
        )
        .withColumn("repeat", repeats)
        .withColumn("start", F.col("repeat") * F.col("source_size") + F.col("offset"))
        .where("start < reach")
        .withColumn("block", block_ids)
        .join(blocks, ["rank", "block"])
        .select(
            "shard",
            (F.col("slot") * block_size + start - block_start).alias("position"),
            "doc_id",
            (start - F.col("start")).alias("first_word"),
            (end - start).alias("n_words"),
            "rank",
            "offset",
            "size",
        )
    )
