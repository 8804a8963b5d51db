"""Fuzzy matching that finds the closest reference string within two edits without a cross join.

Both sides get signatures (blocking keys) such that strings within two edits always share one, so no
match is missed. The sides are joined on signature, and the Levenshtein distance is computed only
for the resulting candidate pairs.

* Two strings within two edits become equal after deleting at most two characters from each. These
  deletion variants are the signatures for strings of typical length.
* The number of variants grows quadratically with length, so a long reference string is split into
  three segments instead. Two edits leave one segment intact and shift it by at most two positions.
* A segment shared by many reference strings would make all of them candidates. It is removed from
  the strings on both sides, and signatures are generated for the remainders in the same way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.numbers import floor_div
from airledger.operators.frames import union_all
from airledger.operators.joins import shuffle_join, lookup_join
from airledger.scratch import materialize

MAX_EDITS = 2
_LONG_TEXT_LENGTH = 48
_NUM_SEGMENTS = MAX_EDITS + 1
# A segment in more reference strings than this is frequent. This value only affects performance.
_MAX_TEXTS_PER_SIGNATURE = 16


def find_closest_matches(queries: DataFrame, references: DataFrame) -> DataFrame:
    """Return the closest match's ``id`` and ``distance`` for each distinct ``text`` that has one.

    Args:
        queries: the strings to match, in a ``text`` column.
        references: the strings to match against, as ``text`` and ``id``. Ties go to the lowest id.
    """
    queries = queries.select("text").dropna().distinct()
    references = (
        references.dropna(subset=["text"]).groupBy("text").agg(F.min("id").alias("id"))
    )
    # Each string explodes to about 100 rows, which Spark's partition sizing does not account for.
    num_partitions = queries.sparkSession.sparkContext.defaultParallelism
    queries, references = (
        df.repartition(num_partitions, F.xxhash64("text"))
        for df in (queries, references)
    )
    distance = F.levenshtein("text", "listed_text", MAX_EDITS)
    return (
        shuffle_join(*build_signatures(queries, references), ["signature"])
        .select("text", F.struct(distance.alias("distance"), "id").alias("match"))
        .filter(F.col("match.distance") >= 0)
        .groupBy("text")
        .agg(F.min("match").alias("match"))
        .select("text", "match.id", "match.distance")
    )


def build_signatures(
    queries: DataFrame, references: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``signature`` rows for queries (``text``) and references (``id``, ``listed_text``).

    Each iteration derives signatures from the remaining text in ``rest``, chained to the signature
    of the segments removed so far.
    """
    initial_columns = {"rest": F.col("text"), "signature": F.lit(0).cast("long")}
    queries = queries.withColumns(initial_columns)
    references = references.withColumns(initial_columns)
    length, query_signatures, reference_signatures = F.length("rest"), [], []
    while True:
        candidates = _generate_candidate_segments(queries)
        segments = _extract_segments(
            references.filter(length > _LONG_TEXT_LENGTH), length, F.lit(0)
        )
        frequent = (
            segments.groupBy("signature")
            .count()
            .filter(F.col("count") > _MAX_TEXTS_PER_SIGNATURE)
        )
        query_signatures += [
            _generate_deletion_variants(
                queries.filter(length <= _LONG_TEXT_LENGTH + MAX_EDITS)
            ),
            candidates,
        ]
        reference_signatures.append(
            _keep_lowest_ids(
                _generate_deletion_variants(
                    references.filter(length <= _LONG_TEXT_LENGTH)
                )
            )
        )
        if frequent.isEmpty():
            reference_signatures.append(segments)
            break
        frequent = materialize(frequent.select("signature"), "crowded-parts")
        reference_signatures.append(
            lookup_join(segments, frequent, "signature", "left_anti")
        )
        queries, references = (
            materialize(
                lookup_join(df, frequent, "signature", "left_semi").distinct(), "rests"
            )
            for df in (candidates, segments)
        )
    return (
        union_all(df.select("signature", "text") for df in query_signatures),
        union_all(
            df.selectExpr("signature", "id", "text AS listed_text")
            for df in reference_signatures
        ),
    )


def _keep_lowest_ids(variants: DataFrame) -> DataFrame:
    # Strings with the same length, deletion variant and deletion positions are equidistant from any
    # query matched through that variant. Keeping only the lowest id preserves the best match and
    # bounds the join fan-out per signature.
    grouped = variants.groupBy("signature", "gaps", F.length("text"))
    return grouped.agg(F.min("id").alias("id"), F.min_by("text", "id").alias("text"))


def _generate_candidate_segments(queries: DataFrame) -> DataFrame:
    """Return the segments each query could share with a long reference string of similar length."""
    reference_length = F.length("rest") + F.col("growth")
    offsets = F.explode(F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS)))
    candidates = queries.withColumn("growth", offsets).filter(
        reference_length > _LONG_TEXT_LENGTH
    )
    segments = _extract_segments(
        candidates.withColumn("shift", offsets), reference_length, F.col("shift")
    )
    return segments.drop("growth", "shift")


def _generate_deletion_variants(texts: DataFrame) -> DataFrame:
    """Return one row per way of deleting up to ``MAX_EDITS`` characters.

    A deletion position (``gap``) past the end of the string is a no-op.
    """
    variants = texts.withColumns({"gap": F.lit(1), "gaps": F.lit(0)})
    for _ in range(MAX_EDITS):
        variants = variants.withColumn(
            "gap", F.explode(F.sequence("gap", F.length("rest") + 1))
        )
        variants = variants.withColumns(
            {
                "rest": F.overlay("rest", F.lit(""), "gap", 1),
                "gaps": F.shiftleft("gaps", 8) + F.col("gap"),
            }
        )
    return variants.withColumn("signature", F.xxhash64("signature", "rest"))


def _extract_segments(
    texts: DataFrame, reference_length: Column, shift: Column
) -> DataFrame:
    """Return one row per segment, with boundaries set by ``reference_length`` and ``shift``."""
    df = texts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SEGMENTS - 1)))
    )
    start, end = (
        floor_div(reference_length * (F.col("part") + step), _NUM_SEGMENTS)
        for step in (0, 1)
    )
    position = (start + shift + 1).cast("int")
    size = (end - start).cast("int")
    signature = F.xxhash64(
        "signature", reference_length, "part", F.col("rest").substr(position, size)
    )
    remainder = F.overlay("rest", F.lit(""), position, size)
    return (
        df.filter(position > 0)
        .withColumns({"signature": signature, "rest": remainder})
        .drop("part")
    )
