"""Helpers to select documents and join results to them, shuffling as little text as possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.skew import can_broadcast
from airledger.scratch import materialize

# Maximum number of 64-bit rows in the id bitmap filter, regardless of how many ids it represents.
_SCREEN_SLOTS = 2**20
MAX_LABELS = 1_000


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document, with its ``doc_id`` and non-null ``text``."""
    return deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), text_or_empty()))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts last."""
    docs = docs.filter(F.isnotnull("doc_id"))
    duplicate_ids = (
        docs.groupBy("doc_id")
        .agg(F.count("*").alias("n"))
        .filter("n > 1")
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    candidates, unmatched = _prefilter_by_id(
        docs, materialize(duplicate_ids, "repeated-ids")
    )
    max_row = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*")))).alias(
        "row"
    )
    return unmatched.union(candidates.groupBy("doc_id").agg(max_row).select("row.*"))


def join_on_doc_id(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``docs`` on ``doc_id`` to ``results``, which must have at most one row per document.

    Results usually cover a small fraction of a corpus. When they are too large to broadcast, only
    documents that pass a bitmap filter on the result ids are shuffled. The filter is skipped when
    results outnumber its bits, as it would pass most documents and not justify the second scan.
    """
    results = materialize(results, "findings")
    if can_broadcast(results) or results.count() > 64 * _SCREEN_SLOTS:
        return docs.join(results, "doc_id", how)
    candidates, unmatched = _prefilter_by_id(docs, results)
    joined = candidates.join(results.hint("merge"), "doc_id", how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving all columns."""
    remaining = join_on_doc_id(
        deduplicate_by_id(docs), excluded.select("doc_id"), "left_anti"
    )
    return remaining.select(*map(_quoted_column, docs.columns))


def balanced_sample(rows: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` labelled rows, balanced across labels.

    Quota left unused by rare labels is redistributed to the others.

    Raises:
        ValueError: if there are more than ``MAX_LABELS`` distinct labels.
    """
    rows = rows.filter(F.isnotnull(label))
    counts = rows.groupBy(label).count().orderBy("count", label).take(MAX_LABELS + 1)
    if len(counts) > MAX_LABELS:
        raise ValueError(f"{label} has more than {MAX_LABELS} different values")
    if not counts:
        return rows
    fractions, remaining_quota = [], max_rows
    for i, (value, count) in enumerate(counts):
        quota = min(count, remaining_quota / (len(counts) - i))
        fractions += [F.lit(value), F.lit(quota / count)]
        remaining_quota -= quota
    sample_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(2**53))
        / 2**53
        / F.create_map(*fractions)[F.col(label)]
    )
    return rows.filter(sample_key < 1).orderBy(sample_key).limit(max_rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _prefilter_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for ``ids`` and definite non-matches using a bitmap."""
    doc_id = F.col("doc_id").cast("long")
    slot = F.pmod(F.shiftright(doc_id, 6), F.lit(_SCREEN_SLOTS)).alias("slot")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )
    bitmap = ids.groupBy(slot).agg(F.bit_or(bit).alias("bits"))
    probed = docs.select(F.struct("*").alias("row"), slot, bit.alias("bit"))
    probed = probed.join(F.broadcast(bitmap), "slot", "left")
    is_candidate = F.coalesce(F.col("bits").bitwiseAND(F.col("bit")), F.lit(0)) != 0
    return probed.filter(is_candidate).select("row.*"), probed.filter(
        ~is_candidate
    ).select("row.*")


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
