"""Remove near-duplicate passages using compact min-hash windows.

Tokens are word shingles. For each hash function, a text's Cartesian tree groups all its passages
into a few windows by min-hash. Where windows with earlier matches overlap for enough hash
functions, each passage is verified by exact Jaccard similarity against the earlier passage that has
the shared min-hash at the same offset.

A passage whose min-hashes all first occurred in dissimilar passages is also looked up by content
hash, so exact duplicates are never missed. Unresolved passages with enough votes are then checked
against all earlier occurrences of their min-hashes. A near duplicate is therefore missed only if it
shares too few min-hashes with its source.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    RollingHash,
    splitmix64,
    concat_ranges,
    find_true_runs,
    window_starts,
)
from airledger.llm.blocks import map_blocks, flatten_binary_column, iter_rows
from airledger.llm.compact_windows import sliding_jaccard
from airledger.llm.corpus import join_on_doc_id, select_texts
from airledger.llm.passage_search import (
    SHORT_TOKEN_DTYPE,
    PassageSettings,
    find_candidates,
    find_unresolved_ranges,
)
from airledger.llm.passage_variants import find_variant_repeats
from airledger.llm.spans import SPANS_TYPE, remove_spans
from airledger.llm.words import hash_shingles, split_words
from airledger.operators.joins import lookup_join
from airledger.scratch import materialize, materialize_step

DEFAULT_PASSAGE_SETTINGS = PassageSettings()

_SOURCE_BLOCK_SIZE = 256
_OWN_MARGIN, _SOURCE_MARGIN = 0, 1


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = DEFAULT_PASSAGE_SETTINGS
) -> DataFrame:
    """Remove near duplicates of earlier passages from each document's ``text``.

    Also returns the maximal removed ``spans`` (``start`` and ``end`` in code points), their total
    length ``n_removed``, and the ``source_ids`` of the documents with the earlier passages.

    Words are split on whitespace and compared in lower case. Earlier means a smaller ``doc_id``,
    or a preceding, non-overlapping position in the same text, so the first occurrence is kept.
    Nothing is removed from null, empty or short texts.
    Rows with a null id are dropped, and rows that share an id are deduplicated to the greatest
    text. Other columns are ignored, long texts are not truncated, and empty input returns no rows.
    """
    texts = select_texts(docs)
    spans = materialize_step(
        docs.sparkSession, partial(_find_repeated_spans, texts, settings), "marks"
    )
    schema = f"doc_id long, text string, n_removed long, spans {SPANS_TYPE}, source_ids array<long>"
    return map_blocks(join_on_doc_id(texts, spans), _remove_passage_spans, schema)


def _find_repeated_spans(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return the ``covered`` spans and ``source_ids`` of each document with repeated passages."""
    candidates = find_candidates(texts, settings)
    find_first_matches = partial(
        _match_first_occurrences, candidates.stretches, texts, settings
    )
    repeats = materialize_step(texts.sparkSession, find_first_matches, "repeats")
    unresolved = find_unresolved_ranges(candidates.elected, repeats, settings)
    variants = find_variant_repeats(texts, candidates, unresolved, settings)
    repeats = repeats.drop("first", "last").unionByName(variants)
    return repeats.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("covered"),
        F.sort_array(F.collect_set("source_id")).alias("source_ids"),
    )


def _match_first_occurrences(
    stretches: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    stretches = materialize(stretches, "passage-candidates")
    verify = partial(_verify_candidates, stretches, texts, settings)
    results = materialize_step(texts.sparkSession, verify, "passages")
    is_verified = F.isnotnull("source_id")
    repeats = results.filter(is_verified).drop("hash", "check")
    return repeats.unionByName(_find_exact_repeats(results.filter(~is_verified)))


def _pad_with_sentinels(
    tokens: np.ndarray, bounds: np.ndarray, sentinel: int
) -> tuple[np.ndarray, ...]:
    """Return each text's short tokens between two non-matching sentinels, and the new bounds."""
    edges = np.repeat(bounds, 2)[1:-1]
    padded = np.insert(tokens.astype(SHORT_TOKEN_DTYPE), edges, sentinel)
    return padded, bounds + 2 * np.arange(len(bounds))


def _expand_ranges(stretches: DataFrame, settings: PassageSettings) -> DataFrame:
    """Extend each range by one start position at both ends, indexed from the leading sentinel.

    An inserted or deleted word can shift an aligned passage one position past the boundary of its
    text. The passage just inside the boundary is at least as similar, and is the one removed.
    """
    is_near_source = F.col("source_id") == F.col("doc_id")
    is_near_source &= -F.col("shift") < settings.passage_words + 2
    padding = (~is_near_source).cast("int")
    first = F.col("first") + 1 - padding
    last = F.col("last") + 1 + padding
    return stretches.withColumns({"first": first, "last": last})


def _get_source_tokens(
    candidates: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return each document's ``comparison`` rows: first start, source id and source tokens.

    Ranges are split at fixed block boundaries in the source, so the data fetched from a source is
    bounded by its length regardless of how many documents copy it.
    """

    def extract_blocks(sources: pa.RecordBatch) -> list[tuple]:
        words = split_words(sources["text"])
        tokens, bounds = hash_shingles(
            words.hashes, words.bounds, settings.shingle_words
        )
        tokens, bounds = _pad_with_sentinels(tokens, bounds, _SOURCE_MARGIN)
        tokens_by_doc = np.split(tokens, bounds[1:-1])
        return [
            (doc_id, block, low, doc_tokens[low : high + settings.width].tobytes())
            for (doc_id, ranges), doc_tokens in zip(
                iter_rows(sources, "doc_id", "wanted"), tokens_by_doc
            )
            for block, low, high in ranges
        ]

    first = F.col("first") + F.col("shift")
    last = F.col("last") + F.col("shift")
    block_starts = F.sequence(
        first - first % _SOURCE_BLOCK_SIZE, last, F.lit(_SOURCE_BLOCK_SIZE)
    )
    pieces = (
        candidates.withColumn("block", F.explode(block_starts))
        .withColumn("low", F.greatest(first, "block"))
        .withColumn("high", F.least(last, F.col("block") + _SOURCE_BLOCK_SIZE - 1))
    )
    ranges = (
        pieces.groupBy("source_id", "block")
        .agg(F.array("block", F.min("low"), F.max("high")).alias("part"))
        .groupBy(F.col("source_id").alias("doc_id"))
        .agg(F.collect_list("part").alias("wanted"))
    )
    schema = "source_id long, block int, origin int, tokens binary"
    blocks = map_blocks(join_on_doc_id(texts, ranges, "inner"), extract_blocks, schema)
    blocks = materialize(blocks, "source-blocks", bulky=True)

    low = F.col("low")
    token_bytes = SHORT_TOKEN_DTYPE.itemsize
    offset = low - F.col("origin")
    length = F.col("high") - low + settings.width
    tokens = F.substring("tokens", offset * token_bytes + 1, length * token_bytes)
    comparison = F.struct((low - F.col("shift")).alias("first"), "source_id", tokens)
    joined = lookup_join(pieces, blocks, ["source_id", "block"], "inner")
    return joined.select("doc_id", comparison.alias("comparison"))


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return verified spans with their ``source_id``, and unverified passages with two hashes."""
    with_source = _expand_ranges(candidates.filter(F.isnotnull("source_id")), settings)
    comparisons = _get_source_tokens(with_source, texts, settings)
    exact_candidates = candidates.filter(F.isnull("source_id")).select(
        "doc_id", F.struct("first", "last").alias("stretch")
    )
    tasks = (
        comparisons.unionByName(exact_candidates, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.collect_list("comparison"), F.collect_list("stretch"))
        .toDF("doc_id", "sources", "doubts")
    )
    position_schema = "doc_id long, first int, last int, start long, end long"
    schema = f"{position_schema}, source_id long, hash long, check long"
    return map_blocks(
        join_on_doc_id(texts, tasks, "inner"), partial(_compare, settings), schema
    )


def _compare(settings: PassageSettings, block: pa.RecordBatch) -> dict:
    words = split_words(block["text"])
    tokens, bounds = hash_shingles(words.hashes, words.bounds, settings.shingle_words)

    firsts, source_ids, source_bytes = block["sources"].flatten().flatten()
    source_tokens, range_bounds = flatten_binary_column(source_bytes, SHORT_TOKEN_DTYPE)
    parent_idx = block["sources"].value_parent_indices().to_numpy()
    lengths = np.diff(range_bounds)
    padded, padded_bounds = _pad_with_sentinels(tokens, bounds, _OWN_MARGIN)
    candidate_tokens = padded[
        concat_ranges(padded_bounds[parent_idx] + firsts.to_numpy(), lengths)
    ]
    limits = np.repeat(
        [bounds[parent_idx], bounds[parent_idx + 1] - settings.width], lengths, axis=1
    )
    positions = concat_ranges(bounds[parent_idx] + firsts.to_numpy() - 1, lengths).clip(
        *limits
    )
    starts = window_starts(range_bounds, settings.width)[0]
    is_similar = np.zeros(len(source_tokens), bool)
    similarities = sliding_jaccard(
        splitmix64(candidate_tokens), splitmix64(source_tokens), settings.width
    )
    is_similar[starts] = similarities[starts] >= settings.similarity
    run_starts, run_ends = find_true_runs(is_similar)
    sources = source_ids.take(np.searchsorted(range_bounds, run_starts, "right") - 1)

    firsts, lasts = (field.to_numpy() for field in block["doubts"].flatten().flatten())
    range_starts = bounds[block["doubts"].value_parent_indices().to_numpy()] + firsts
    is_unverified = np.zeros(len(tokens), bool)
    is_unverified[concat_ranges(range_starts, lasts - firsts + 1)] = True
    is_unverified[positions[is_similar]] = False
    unverified = np.flatnonzero(is_unverified)

    def hash_passages(symbols: np.ndarray) -> np.ndarray:
        hashes = RollingHash(symbols).between(unverified, unverified + settings.width)
        return np.pad(hashes.view(np.int64), (len(sources), 0))

    first = np.append(positions[run_starts], unverified)
    last = np.append(positions[run_ends - 1], unverified)
    doc_idx = np.searchsorted(bounds, first, "right") - 1
    word_offset = (words.bounds - bounds)[doc_idx]
    return {
        "doc_id": block["doc_id"].take(doc_idx),
        "first": first - bounds[doc_idx],
        "last": last - bounds[doc_idx],
        "start": words.starts[first + word_offset],
        "end": words.ends[last + word_offset + settings.passage_words - 1],
        "source_id": pa.concat_arrays(
            [sources, pa.nulls(len(unverified), sources.type)]
        ),
        "hash": hash_passages(tokens),
        "check": hash_passages(splitmix64(tokens)),
    }


def _find_exact_repeats(unverified: DataFrame) -> DataFrame:
    duplicate_hashes = materialize(
        unverified.groupBy("hash").count().filter("count > 1"), "hashes"
    )
    candidates = materialize(
        lookup_join(unverified, duplicate_hashes, "hash", "left_semi"), "passages"
    )
    first_occurrences = candidates.groupBy("hash", "check").agg(
        F.min(F.struct("doc_id", "end")).alias("source")
    )
    is_later = (F.col("doc_id") > F.col("source.doc_id")) | (
        F.col("start") >= F.col("source.end")
    )
    return (
        lookup_join(
            candidates,
            materialize(first_occurrences, "first-passages"),
            ["hash", "check"],
            "inner",
        )
        .filter(is_later)
        .withColumn("source_id", F.col("source.doc_id"))
        .select("doc_id", "first", "last", "start", "end", "source_id")
    )


def _remove_passage_spans(block: pa.RecordBatch) -> dict:
    texts = block["text"].to_pylist()
    cleaned_texts, spans = zip(*remove_spans(texts, block["covered"]))
    return {
        "doc_id": block["doc_id"],
        "text": cleaned_texts,
        "n_removed": [
            len(text) - len(cleaned) for text, cleaned in zip(texts, cleaned_texts)
        ],
        "spans": spans,
        "source_ids": block["source_ids"].fill_null([]),
    }
