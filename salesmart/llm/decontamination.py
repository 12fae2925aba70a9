"""Detect benchmark contamination in training documents with spaced-seed hashing.

Tokens are lowercased runs of letters, marks and digits, so matching ignores punctuation and layout.
A document overlaps a benchmark item where `window` consecutive tokens match with at most
`substitutions` mismatches. A mask hashes some positions of a window and ignores the others; the
masks guarantee that at least one avoids every mismatch, wherever they fall. Joining items and
documents on these hashes therefore finds every overlap, and each hit is verified from its context.

The implementation uses only DataFrame operations and never shuffles the documents.
"""

from dataclasses import dataclass
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.columns import document_key, sanitize_text, unique_column_name
from salesmart.operators.frames import evaluate_once, union_all
from salesmart.operators.scratch import materialize

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Benchmark tokens per broadcast block: about 100 MB of seeds with the default masks.
BLOCK_TOKENS = 125_000


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class SeedConfig:
    """Overlap criteria and spaced-seed masks. In a mask, 1 hashes a position and 0 ignores it.

    An item shorter than `window` must match exactly and in full. One shorter than `min_tokens` is
    never matched, because it is too likely to occur by chance.
    """

    masks: tuple[str, ...] = ("10111111", "11101111", "11110010011")
    window: int = 13
    substitutions: int = 2
    min_tokens: int = 8

    def __post_init__(self) -> None:
        if not min(map(len, self.masks)) <= self.min_tokens <= self.window <= 31:
            raise ValueError(
                "a mask must fit min_tokens, that the window, and that 31 tokens"
            )
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(
                all(
                    shift + offset not in mismatches for offset in _hashed_offsets(mask)
                )
                for mask in self.masks
                for shift in range(self.window - len(mask) + 1)
            ):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def lead(self) -> int:
        """Maximum number of tokens between the start of a window and a seed hit inside it."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SeedConfig = SeedConfig(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document, item and contiguous span of overlapping tokens: `doc_id`, `key`,
    `item_id`, `first_token` (zero-based) and `n_tokens`.

    `benchmark` has `item_id` and `text`. It is counted, then broadcast in blocks of about
    `block_tokens` tokens. Each block scans the documents separately, so no job holds more than one.
    Texts are searched in full. Null and empty texts never match, duplicate rows in either table
    count once, other columns are ignored, and the result is empty if either table is empty.
    """
    items = materialize(_item_contexts(benchmark, config))
    num_blocks = max(ceil(items.count() / block_tokens), 1)
    block_id = F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks))
    texts = docs.select("doc_id", document_key().alias("key"), "text")
    doc_seeds = _with_seed_hashes(
        _explode_positions(texts, config), config, "tokens", f"at + {config.lead}"
    )

    def find_block_spans(block: int) -> DataFrame:
        item_seeds = _with_seed_hashes(
            items.where(block_id == block), config, "context", str(config.lead)
        )
        hits = doc_seeds.join(F.broadcast(item_seeds), "seed").select(
            "doc_id",
            "key",
            "item_id",
            "at",
            "length",
            _match_bitmasks(config).alias("agreement"),
        )
        return materialize(_merge_windows(_verify_hits(hits, config)))

    return _merge_windows(union_all(map(find_block_spans, range(num_blocks)))).select(
        "doc_id",
        "key",
        "item_id",
        F.col("start").alias("first_token"),
        (F.col("end") - F.col("start")).alias("n_tokens"),
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Return one row per input row: `doc_id`, a `contaminated` flag, the number of matched items
    (`n_items`), and the `longest_overlap` in tokens with its `item_id`. Ties go to the lowest id.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, config)
        .groupBy("key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max("n_tokens").alias("longest_overlap"),
            F.min(F.struct(-F.col("n_tokens"), "item_id"))["item_id"].alias("item_id"),
        )
    )
    return (
        docs.select("doc_id", document_key().alias("key"))
        .join(overlap_stats, "key", "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            F.zeroifnull("longest_overlap").alias("longest_overlap"),
            "item_id",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()
) -> DataFrame:
    """Drop rows that overlap a benchmark item, preserving all columns regardless of name."""
    key = unique_column_name(docs, "key")
    contaminated = (
        find_overlaps(docs, benchmark, config)
        .select(F.col("key").alias(key))
        .distinct()
    )
    return (
        docs.withColumn(key, document_key())
        .join(materialize(contaminated), key, "anti")
        .drop(key)
    )


def _explode_positions(texts: DataFrame, config: SeedConfig) -> DataFrame:
    """Explode texts into one row per position `at` where a mask fits, with their token hashes.

    `tokens` holds the `count` hashes, null-padded on both sides so every context is in bounds.
    """
    words = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(TOKEN_PATTERN), 0)
    padding = [
        F.array_repeat(F.lit(None).cast("long"), n)
        for n in (config.lead, config.window)
    ]
    tokens = F.concat(
        padding[0], F.transform(words, lambda word: F.xxhash64(word)), padding[1]
    )
    last_position = F.col("count") - (config.window - config.lead)
    positions = F.when(
        F.col("count") >= config.min_tokens, F.sequence(F.lit(0), last_position)
    )
    return (
        evaluate_once(texts, tokens=tokens)
        .drop("text")
        .withColumn("count", F.size("tokens") - config.lead - config.window)
        .withColumn("at", F.explode(positions))
    )


def _item_contexts(benchmark: DataFrame, config: SeedConfig) -> DataFrame:
    """Return the context tokens at each position of each item, with the item's window `length`."""
    context = F.slice("tokens", F.col("at") + 1, config.lead + config.window)
    length = F.least("count", F.lit(config.window))
    positions = _explode_positions(benchmark.select("item_id", "text"), config)
    return positions.select(
        "item_id", context.alias("context"), length.alias("length")
    ).distinct()


def _with_seed_hashes(
    df: DataFrame, config: SeedConfig, tokens_col: str, start: str
) -> DataFrame:
    """Explode into one row per mask, adding a `seed` hash of the tokens it selects from `start`."""
    hashes = [
        F.xxhash64(
            F.lit(n),
            *(F.expr(f"{tokens_col}[{start} + {i}]") for i in _hashed_offsets(mask)),
        )
        for n, mask in enumerate(config.masks)
    ]
    return df.withColumn("seed", F.explode(F.array(*hashes)))


def _match_bitmasks(config: SeedConfig) -> Column:
    """Build bitmasks over a hit's context marking where both tokens are present and where equal."""
    comparisons = [
        f"(tokens[at + {n}] = context[{n}])" for n in range(config.lead + config.window)
    ]

    def build_bitmask(predicate: str) -> Column:
        terms = (
            f"IF({expr} {predicate}, {1 << n}L, 0L)"
            for n, expr in enumerate(comparisons)
        )
        return F.expr(" | ".join(terms))

    return F.struct(
        build_bitmask("IS NOT NULL").alias("present"),
        build_bitmask("IS TRUE").alias("equal"),
    )


def _verify_hits(hits: DataFrame, config: SeedConfig) -> DataFrame:
    """Verify seed hits and return the distinct matching windows as `start`/`end` token offsets."""
    max_mismatches = F.when(
        F.col("length") == config.window, config.substitutions
    ).otherwise(0)

    def count_bits(field: str) -> Column:
        return F.expr(f"bit_count((agreement.{field} >> shift) & ((1L << length) - 1))")

    start = (F.col("at") - config.lead + F.col("shift")).cast("long")
    return (
        hits.withColumn("shift", F.explode(F.lit(list(range(config.lead + 1)))))
        .where(count_bits("present") == F.col("length"))
        .where(count_bits("equal") >= F.col("length") - max_mismatches)
        .withColumns({"start": start, "end": start + F.col("length")})
        .select("doc_id", "key", "item_id", "start", "end")
        .distinct()
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows for each document and item pair."""
    group_cols = ["doc_id", "key", "item_id"]
    window_spec = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("after_gap").over(window_spec))
        .groupBy(*group_cols, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )
