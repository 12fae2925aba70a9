"""Site template removal: strip subtrees that repeat across many pages of the same host.

The first pass hashes every subtree and counts the hashes per host. Only hashes are shuffled, and
counts are combined map-side, so heavy skew towards one host is tolerated. The second pass joins
each page to its host's template and removes the matching subtrees.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from salesmart.llm import ragged
from salesmart.llm.columns import sanitize_text
from salesmart.llm.extraction.markup import Block, Subtree, parse
from salesmart.operators.lookup import join_lookups
from salesmart.operators.scratch import Scratch, materialize

# Minimum fraction of non-template text the title's container must hold to count as the article.
_MIN_ARTICLE_FRACTION = 1 / 3


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree as part of its host's template.

    A subtree must appear on at least `min_pages` pages and a `share` fraction of the host's pages.
    Inside an element marked as the article, it must also meet `article_pages` and `article_share`,
    since articles on the same site can legitimately share a paragraph.
    """

    min_pages: int = 3
    share: float = 0.5
    article_pages: int = 5
    article_share: float = 0.9

    def __post_init__(self) -> None:
        if self.min_pages < 2 or self.share <= 0:
            raise ValueError("a template takes at least two pages and a positive share")


def learn_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return `host` and `template`, a map from each repeated subtree's hash to whether it is
    frequent enough to be removed inside articles too.

    Pages are deduplicated by content so that copies of an article are not mistaken for a template.
    A template has at most 1 / `share` times as many subtrees as the host's average page.
    """

    def hash_pages(htmls: pa.Array) -> list[pa.Array]:
        content_hashes, digests = [], []
        for blocks, subtrees in map(parse, htmls.to_pylist()):
            content_hashes.append(
                xxh3_64_intdigest(_extract_main_text(blocks, subtrees, {}).encode())
                >> 1
            )
            digests.append(list({subtree.digest for subtree in subtrees}))
        return [
            pa.array(content_hashes, pa.int64()),
            pa.array(digests, pa.list_(pa.int64())),
        ]

    def meets_threshold(min_pages: int, min_fraction: float) -> Column:
        return F.col("count") >= F.greatest(
            F.lit(min_pages), min_fraction * F.col("pages")
        )

    host_pages = pages.select(_host(), F.col("html").alias("text")).where("host != ''")
    hashed = ragged.measure_texts(
        host_pages, hash_pages, "content long, digests array<long>", ["host"]
    )
    with Scratch(pages.sparkSession) as scratch:
        distinct_pages = scratch.table(
            hashed.where(F.size("digests") > 0)
            .groupBy("host", "content")
            .agg(F.min(F.array_sort("digests")).alias("digests"))
        )
        page_counts = scratch.table(
            distinct_pages.groupBy("host").agg(F.count("*").alias("pages"))
        )
        subtrees = distinct_pages.select("host", F.explode("digests").alias("digest"))
        subtree_counts = subtrees.groupBy("host", "digest").count()
        repeated = scratch.table(
            subtree_counts.where(F.col("count") >= thresholds.min_pages)
        )
        entry = F.struct(
            "digest",
            meets_threshold(thresholds.article_pages, thresholds.article_share),
        )
        return materialize(
            join_lookups(repeated, {"host": page_counts}, "inner")
            .where(meets_threshold(thresholds.min_pages, thresholds.share))
            .groupBy("host")
            .agg(F.map_from_entries(F.collect_list(entry)).alias("template"))
        )


def extract_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for every input row, including duplicates.

    The text has one block per line in page order, with character references decoded and whitespace
    collapsed. The host's template and elements marked as boilerplate are removed. If the page marks
    an article or main area, only that is kept; a main area is narrowed to its articles if one
    contains the title. Otherwise, link-heavy blocks and text outside the title's container are also
    dropped. Null `html` produces an empty string, pages without a host have no template, other
    columns are ignored, and empty input returns no rows.
    """

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in ragged.split_batches(batches):
            rows = zip(chunk["html"].to_pylist(), chunk["template"].to_pylist())
            texts = [
                _extract_main_text(*parse(html), dict(template or ()))
                for html, template in rows
            ]
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    host_pages = pages.select("page_id", "url", _host(), "html")
    return (
        join_lookups(host_pages, {"host": templates})
        .select("page_id", "url", "template", sanitize_text("html").alias("html"))
        .mapInArrow(
            extract_partition,
            host_pages.select("page_id", "url").schema.add("text", "string"),
        )
    )


def _host() -> Column:
    """Extract the lowercase host from `url`, or an empty string if there is none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    return F.regexp_extract(F.lower(sanitize_text("url")), pattern, 1).alias("host")


def _extract_main_text(
    blocks: list[Block], subtrees: list[Subtree], template: dict[int, bool]
) -> str:
    stripped_blocks = list(
        zip(blocks, _strip_template_blocks(blocks, subtrees, template))
    )
    texts = [text if block.in_article else "" for block, text in stripped_blocks]
    if any(texts):
        texts = _filter_to_articles(blocks, subtrees, texts)
    else:
        texts = ["" if block.mostly_links else text for block, text in stripped_blocks]
        texts = texts[_find_title_container(blocks, subtrees, texts)]
    return "\n".join(filter(None, texts))


def _strip_template_blocks(
    blocks: list[Block], subtrees: list[Subtree], template: dict[int, bool]
) -> list[str]:
    """Return each block's text, or an empty string for blocks inside a template subtree."""
    matches = [subtree for subtree in subtrees if subtree.digest in template]
    article_matches = [subtree for subtree in matches if template[subtree.digest]]
    drop_flags = zip(
        _subtree_mask(blocks, matches), _subtree_mask(blocks, article_matches)
    )
    return [
        "" if drop[block.in_article] else block.text
        for block, drop in zip(blocks, drop_flags)
    ]


def _subtree_mask(blocks: list[Block], subtrees: list[Subtree]) -> list[bool]:
    """Flag the blocks inside any of `subtrees`, in linear time regardless of nesting depth."""
    depth_changes = [0] * (len(blocks) + 1)
    for subtree in subtrees:
        depth_changes[subtree.start] += 1
        depth_changes[subtree.stop] -= 1
    return [depth > 0 for depth in accumulate(depth_changes[:-1])]


def _filter_to_articles(
    blocks: list[Block], subtrees: list[Subtree], texts: list[str]
) -> list[str]:
    """Filter `texts` to article elements if those contain a title and body text, else keep all.

    A main area often contains reader comments next to the article, under arbitrary names.
    """
    mask = _subtree_mask(
        blocks, [subtree for subtree in subtrees if subtree.tag == "article"]
    )
    is_title = [
        block.is_title for block, text in compress(zip(blocks, texts), mask) if text
    ]
    return list(compress(texts, mask)) if any(is_title) and not all(is_title) else texts


def _find_title_container(
    blocks: list[Block], subtrees: list[Subtree], texts: list[str]
) -> slice:
    """Return the slice of the smallest container with the page's only title and enough body text.

    This excludes page-specific content that is not part of the article, such as comments. Falls
    back to the whole page if there is no such container.
    """
    title_indices = [i for i, block in enumerate(blocks) if block.is_title and texts[i]]
    if len(title_indices) == 1:
        (title_idx,) = title_indices
        offsets = [
            0,
            *accumulate(len(text) * (i != title_idx) for i, text in enumerate(texts)),
        ]
        for tag, _, start, stop in subtrees:
            has_enough_text = (
                offsets[stop] - offsets[start] >= _MIN_ARTICLE_FRACTION * offsets[-1]
            )
            if tag in ("div", "td") and start <= title_idx < stop and has_enough_text:
                return slice(start, stop)
    return slice(None)
