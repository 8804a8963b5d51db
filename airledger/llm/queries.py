"""Queries that run each operator with production settings on the full tables of a corpus folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.llm.corpus import text_or_empty
from airledger.llm.decontamination import find_contamination
from airledger.llm.exact import ASCII_WHITESPACE, find_exact_duplicates
from airledger.llm.extraction import extract_main_text
from airledger.llm.identifiers import IDENTIFIER_KINDS
from airledger.llm.language import identify_languages, train_language_model
from airledger.llm.near_copies import find_near_duplicates
from airledger.llm.packing import pack_documents
from airledger.llm.passages import remove_repeated_passages
from airledger.llm.privacy import sanitise
from airledger.llm.quality import score_quality, train_quality_model
from airledger.llm.repeats import remove_repeated_substrings

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
GOOD_QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 25% holdout split of documents, whose labels are excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def predict_languages(docs: DataFrame) -> DataFrame:
    """Train on the ``lang`` labels of the training split and predict every document's language."""
    return identify_languages(docs, train_language_model(docs.filter(~is_held_out())))


def group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group texts that differ only in whitespace, keeping the longest as the best formatted."""
    return find_exact_duplicates(docs, ignored=ASCII_WHITESPACE, rank=-F.length("text"))


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the byte-level tokenizer in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return pack_documents(
        docs, os.path.join(folder, TOKENIZER_FILE), end_id=END_OF_DOCUMENT_ID
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed chunk's token ids for data loaders to verify."""
    layout_cols = ("doc_tokens", "sequence_id", "offset", "curve_key")
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, *layout_cols, "ids")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions as rejected."""
    predictions = predict_languages(read_table(spark, folder))
    return predictions.select("doc_id", is_held_out(), "lang_pred", "score", "rejected")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages that are near-duplicates of an earlier passage."""
    cleaned = remove_repeated_passages(read_table(spark, folder))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return cleaned.select("doc_id", "n_removed", n_spans, "spans", "source_ids", "text")


def sequence_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token sequences."""
    return with_checksums(pack(read_table(spark, folder), tokenizer_dir)).drop("ids")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all occurrences of repeated 400-byte substrings and report per-document statistics.

    ``spans`` are byte offsets, so a removal may split a character. The resulting invalid UTF-8
    becomes U+FFFD in ``text``, but the counts and digest use the raw bytes.
    """
    cleaned = remove_repeated_substrings(
        read_table(spark, folder), min_length=400, keep_first=False
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
        text_or_empty("kept").alias("text"),
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return group_exact_duplicates(read_table(spark, folder))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split's labels."""
    docs = read_table(spark, folder)
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    model = train_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (
        (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out(), "score", predicted
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate each document's PII identifiers and sensitive terms, and sanitise its text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return sanitise(read_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_term"),
        "text",
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    results = find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    coverage = F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage")
    return results.select("doc_id", "contaminated", coverage, "matches")


QUERIES = (
    html_extraction,
    language_id,
    quality_scores,
    personal_data,
    exact_dedup,
    near_dedup,
    suffix_array_dedup,
    substring_dedup,
    decontamination,
    sequence_packing,
)
