"""Queries that run the corpus operators on a directory of tables. Large output values are reported as hashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from forkprint.llm import bpe, packing, quality
from forkprint.llm.chat import render_per_participant
from forkprint.llm.frames import split_words
from forkprint.llm.html_extract import extract_main_text
from forkprint.llm.nearest import find_nearest_neighbours
from forkprint.llm.simhash import find_near_duplicate_groups
from forkprint.llm.substring_dedup import remove_repeated_windows
from forkprint.llm.suffix_dedup import remove_repeated_bytes
from forkprint.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules
from forkprint.operators.small_results import literal_table
from forkprint.sources.tables import Sources

URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping the first occurrence, and return removal statistics per document."""
    deduplicated = remove_repeated_windows(
        Sources(spark, data_dir)["documents"].select("doc_id", "text")
    )
    kept_hash = sha2(concat_ws(" ", split_words("kept_text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", kept_hash.alias("kept_sha256")
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return each chunk's position."""
    chunks = packing.tokenize_and_split(
        Sources(spark, data_dir)["documents"], tokenizer_path
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and return removal statistics per document."""
    deduplicated = remove_repeated_bytes(
        Sources(spark, data_dir)["documents"].select("doc_id", "text")
    )
    n_spans = size("spans").cast("long")
    kept_hash = sha2("kept_bytes", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        kept_hash.alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(Sources(spark, data_dir)["documents"])
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    return evaluate_url_rules(
        Sources(spark, data_dir)["pages"].select("page_id", "url"), rules
    ).drop("url")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's boilerplate."""
    pages = extract_main_text(Sources(spark, data_dir)["pages"])
    n_chars = length("text").cast("long").alias("n_chars")
    return pages.select(
        "page_id", "url", "text", n_chars, "n_repeated_blocks", "n_marked_blocks"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures, whether it fails a base rule, and whether it passes all rules."""
    docs = Sources(spark, data_dir)["documents"].select("doc_id", "text")
    evaluated = quality.evaluate_quality(docs, measures=REPORTED_MEASURES)
    base_failed = greatest(*(rule(evaluated) for rule in quality.BASE_RULES.values()))
    return evaluated.select(
        "doc_id", *REPORTED_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation and its loss mask once per participant, with that participant as the assistant."""
    return render_per_participant(Sources(spark, data_dir)["conversations"])


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and hashes of the token ids and decoded text."""
    return bpe.round_trip(
        Sources(spark, data_dir)["documents"].select("doc_id", "text"), tokenizer_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_stride``."""
    vectors = Sources(spark, data_dir)["embeddings"]
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_stride == 0), k
    )
