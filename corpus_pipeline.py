"""Build training sequences from raw documents: quality filtering, near-duplicate and substring removal, packing."""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from forkprint.llm import packing, quality, simhash
from forkprint.llm.frames import materialize_and_clean_up
from forkprint.llm.substring_dedup import remove_repeated_windows
from forkprint.session import build_session
from forkprint.sources.tables import Sources


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts are dropped as too short."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash group, choosing the smallest id. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages from each document and update ``n_chars`` if present.

    Documents with all words removed are dropped. Those with none removed are unchanged, even with null or empty text.
    """
    cleaned = remove_repeated_windows(
        docs.select(struct("*").alias("doc"), "doc_id", "text")
    )
    is_unchanged = col("n_removed") == 0
    doc = col("doc").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    remaining = cleaned.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return remaining.select(
        when(is_unchanged, col("doc")).otherwise(doc).alias("doc")
    ).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token chunks with checksums, sequence ids and offsets, ready for ``packing.assemble_sequences``."""
    packed = packing.pack(packing.tokenize_and_split(docs))
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = Sources(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the assembled sequences as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("sources", help="the folder that holds documents.parquet")
    parser.add_argument("sequences", help="a new folder for the result")
    options = parser.parse_args()
    packing.assemble_sequences(run(build_session(), options.sources)).write.parquet(
        options.sequences
    )


if __name__ == "__main__":
    main()
