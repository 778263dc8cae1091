"""Extracts the main text of web pages by removing the template text that repeats across a host's pages.

The token streams of a host's pages are concatenated and indexed by one suffix array. Suffixes with a common prefix
are adjacent, which gives each passage's document frequency: the number of distinct pages that contain it. Blocks
covered by frequent passages are dropped and unique ones are kept. Frequency alone misses user comments and one-off
ads, fails on single-page hosts and would drop an article published twice, so markup heuristics are applied as well.

A host too large for one suffix array is partitioned into sections, and its frequent passages are found exactly in two
passes (Savasere, Omiecinski and Navathe, 1995): each section emits its locally frequent passages as candidates, then
all sections count the candidates.
"""

import math
from collections import Counter
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from forkprint.llm.frames import group_by_bucket, null_to_empty, stage
from forkprint.llm.html_blocks import ARTICLE, FURNITURE, UNMARKED, Block, parse_blocks
from forkprint.llm.html_passages import TokenStream
from forkprint.llm.url_filter import extract_host

SECTION_BYTES = 2 << 20

# Thresholds for classifying a block as template, as (minimum fraction of the host's pages, minimum page count):
_ROTATING_THRESHOLD = (0.02, 2)
_FIXED_THRESHOLD = (0.5, 2)
_IN_ARTICLE_THRESHOLD = (0.8, 5)
# Sections omit passages below this support, so a passage with twice this support still reaches it in the summed counts.
_MIN_CANDIDATE_SHARE = _ROTATING_THRESHOLD[0] / 2

_ROW_BYTES = 64
_COUNTS_SCHEMA = "host string, passage bigint, n_with bigint"
_TEXTS_SCHEMA = "page_id bigint, url string, text string, n_repeated_blocks int, n_marked_blocks int"


def extract_main_text(
    pages: DataFrame, section_bytes: int = SECTION_BYTES
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``: the retained blocks, joined by spaces.

    ``n_repeated_blocks`` counts the blocks dropped as the host's template, and ``n_marked_blocks`` those dropped on
    markup alone. Other columns are not preserved. Null or empty HTML yields empty text. Pages without a host are
    treated as one host. Every row counts as a page, including duplicates and rows with a null id.

    ``section_bytes`` is the target amount of HTML per suffix array. It does not affect the result.
    """
    html = null_to_empty("html").alias("html")
    host_pages = pages.select(
        col("page_id").cast("long"), "url", html, extract_host("url").alias("host")
    )
    n_sections = (F.sum(octet_length("html") + _ROW_BYTES) / section_bytes).alias(
        "n_sections"
    )
    host_stats = stage(
        host_pages.groupBy("host").agg(count("*").alias("n_pages"), n_sections)
    )
    n_buckets = math.ceil(host_stats.agg(F.sum("n_sections")).first()[0] or 1)
    large_hosts = stage(
        host_stats.filter("n_sections > 1").withColumn("n_sections", ceil("n_sections"))
    )
    section = assign_section(coalesce("n_sections", lit(1)))
    sections = host_pages.join(large_hosts, "host", "left").withColumn(
        "section", section
    )

    def group_sections(rows: DataFrame) -> GroupedData:
        bucket = (shiftright(F.hash("host"), 1) + col("section")).cast("int")
        return group_by_bucket(
            rows.withColumn("bucket", bucket), n_buckets, "bucket", "host", "section"
        )

    def apply_cogrouped(
        rows: DataFrame, passages: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        replicated = passages.withColumn(
            "section", explode(sequence(lit(0), col("n_sections") - 1))
        )
        return (
            group_sections(rows)
            .cogroup(group_sections(replicated))
            .applyInArrow(func, schema)
        )

    def find_frequent(counts: DataFrame, min_support: float) -> DataFrame:
        """Return the passages that meet ``min_support``: per host, at most its mean tokens per page / min_support."""
        totals = (
            counts.groupBy("host", "passage")
            .agg(F.sum("n_with").alias("n_with"))
            .join(large_hosts, "host")
        )
        return totals.filter(col("n_with") >= min_support * col("n_pages"))

    # All three passes use identical input, so Spark shuffles the pages once and reuses the exchange.
    candidates = find_frequent(
        group_sections(sections).applyInArrow(_find_candidate_passages, _COUNTS_SCHEMA),
        _MIN_CANDIDATE_SHARE,
    )
    template = find_frequent(
        apply_cogrouped(
            sections, candidates, _count_candidate_passages, _COUNTS_SCHEMA
        ),
        _ROTATING_THRESHOLD[0],
    )
    return apply_cogrouped(sections, template, _extract_section, _TEXTS_SCHEMA)


def assign_section(n_sections: Column) -> Column:
    """Assign a page to one of its host's sections by hash.

    Hashing the content spreads pages with null ids, and hashing the partition id spreads duplicate rows. Neither
    depends on row order, so the assignment is deterministic across task retries.
    """
    return pmod(xxhash64("page_id", "url", "html", spark_partition_id()), n_sections)


def _parse_section(section: pa.Table) -> list[list[Block]]:
    return [parse_blocks(html.as_py()) for html in section["html"]]


def _filter_large_host(section: pa.Table) -> pa.Table:
    """Return the section if its host has multiple sections, otherwise an empty table."""
    return section.filter(section["n_sections"].is_valid())


def _build_counts_table(
    section: pa.Table, hashes: np.ndarray, counts: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "host": section["host"].take(np.zeros(len(hashes), int)),
            "passage": hashes,
            "n_with": counts,
        }
    )


def _find_candidate_passages(section: pa.Table) -> pa.Table:
    stream = TokenStream(_parse_section(_filter_large_host(section)))
    counts = stream.pages_per_passage()
    is_frequent = counts >= _MIN_CANDIDATE_SHARE * section.num_rows
    hashes, first_indices = np.unique(stream.names()[is_frequent], return_index=True)
    return _build_counts_table(section, hashes, counts[is_frequent][first_indices])


def _count_candidate_passages(section: pa.Table, nominees: pa.Table) -> pa.Table:
    hashes = np.sort(nominees["passage"].to_numpy())
    counts = TokenStream(_parse_section(_filter_large_host(section))).pages_with(hashes)
    return _build_counts_table(section, hashes[counts > 0], counts[counts > 0])


def _extract_section(section: pa.Table, template: pa.Table) -> pa.Table:
    pages = _parse_section(section)
    stream = TokenStream(pages)
    n_host_pages = section["n_pages"][0].as_py() if pages else None
    if n_host_pages is None:
        counts = stream.pages_per_passage()
    else:
        template = template.sort_by("passage")
        is_match, match_indices = stream.locate(template["passage"].to_numpy())
        counts = np.zeros(len(is_match), np.int64)
        counts[is_match] = template["n_with"].to_numpy()[match_indices]
    doc_freqs = np.split(
        stream.per_block(counts), np.cumsum([len(page) for page in pages], dtype=int)
    )
    results = pa.array(
        map(partial(_extract_page_text, n_host_pages or len(pages)), pages, doc_freqs),
        pa.struct(
            {
                "text": pa.string(),
                "n_repeated_blocks": pa.int32(),
                "n_marked_blocks": pa.int32(),
            }
        ),
    )
    return pa.table(
        [section["page_id"], section["url"], *results.flatten()],
        ["page_id", "url", *results.type.names],
    )


def _extract_page_text(
    n_pages: int, page: list[Block], spreads: np.ndarray
) -> tuple[str, int, int]:
    """Return a page's main text and the numbers of blocks dropped for repetition and for markup.

    ``spreads`` holds the document frequency of each block.
    """
    has_content_zone = any(UNMARKED < block.zone < FURNITURE for block in page)
    marked = [
        block.zone == FURNITURE
        or (block.zone == UNMARKED and has_content_zone)
        or (block.zone != ARTICLE and block.is_links)
        for block in page
    ]
    rotating_cutoff, fixed_cutoff, article_cutoff = (
        max(math.ceil(support * n_pages), min_pages)
        for support, min_pages in (
            _ROTATING_THRESHOLD,
            _FIXED_THRESHOLD,
            _IN_ARTICLE_THRESHOLD,
        )
    )
    spreads = np.where(spreads >= rotating_cutoff, spreads, 1).tolist()
    content_freqs = [
        (freq, len(block.text))
        for block, freq, is_marked in zip(page, spreads, marked)
        if not is_marked
    ]
    # A republished article also appears on several pages. Only blocks more frequent than the article are template.
    n_copies = _weighted_lower_quartile(
        [entry for entry in content_freqs if entry[0] < fixed_cutoff] or content_freqs
    )
    repeated = [
        freq > n_copies
        and freq >= (article_cutoff if block.zone == ARTICLE else rotating_cutoff)
        for block, freq in zip(page, spreads)
    ]
    content_indices = [
        i for i, drop_flags in enumerate(zip(repeated, marked)) if not any(drop_flags)
    ]
    body_end = _find_body_end(page, content_indices, repeated)
    body_texts = [
        page[i].text for i in content_indices if i < body_end or page[i].zone == ARTICLE
    ]
    return (
        " ".join(body_texts),
        sum(repeated),
        len(page) - len(body_texts) - sum(repeated),
    )


def _find_body_end(
    page: list[Block], content_indices: list[int], repeated: list[bool]
) -> int:
    """Return the index of the first template block after the ancestor path with the most text, or ``len(page)``.

    Unique blocks beyond that point are assumed to be comments and teasers.
    """
    chars_by_path, last_index_by_path = Counter(), {}
    for i in content_indices:
        chars_by_path[page[i].place] += len(page[i].text)
        last_index_by_path[page[i].place] = i
    last_body_index = (
        last_index_by_path[max(chars_by_path, key=chars_by_path.get)]
        if chars_by_path
        else 0
    )
    return next(
        (i for i in range(last_body_index, len(page)) if repeated[i]), len(page)
    )


def _weighted_lower_quartile(weighted_values: list[tuple[int, int]]) -> int:
    remaining_weight = sum(weight for _, weight in weighted_values) / 4
    for value, weight in sorted(weighted_values):
        if (remaining_weight := remaining_weight - weight) <= 0:
            return value
    return 1
