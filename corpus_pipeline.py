"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Every stage except the last filters documents and leaves their columns unchanged. Rows with a null
``doc_id`` are dropped, and rows sharing one are deduplicated by keeping the text that sorts last.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from airledger.llm import queries
from airledger.llm.corpus import exclude_documents
from airledger.llm.decontamination import find_contamination
from airledger.llm.near_copies import find_near_duplicates
from airledger.scratch import materialize
from airledger.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by language identification, including any without letters."""
    return exclude_documents(docs, queries.predict_languages(docs).filter("rejected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts differing only in whitespace, keeping the longest (the first on ties)."""
    return exclude_documents(
        docs, queries.group_exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return exclude_documents(docs, find_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return exclude_documents(
        docs, find_contamination(docs, benchmark_df).filter("contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token IDs."""
    return queries.with_checksums(queries.pack(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each result to shared storage."""
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, bulky=True)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
