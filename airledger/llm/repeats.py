"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

A *window* is any ``min_length``-byte substring of a text, and its *anchor* is its minimizer: the
minimum hash of its n-grams. Equal windows have equal anchors, so the corpus suffixes can be
partitioned by anchor and each partition sorted independently without missing a match. Consecutive
windows usually share an anchor and are shuffled together as a *segment*.

1. Drop segments whose anchor occurs only once, before any text is shuffled.
2. Deduplicate identical segments to their first occurrence, which handles heavily copied text.
3. Build suffix arrays over the remaining segments and use the LPF to mark repeated windows.
4. Explode skewed anchors, which have too many distinct segments for one array, into single windows.
   These only need step 2. Segments are treated as identical if their 128-bit digests match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    run_start_mask,
    sliding_min,
    find_true_runs,
    window_starts,
)
from airledger.llm.blocks import (
    iter_blocks,
    map_blocks,
    map_partitions,
    flatten_binary_column,
    align_blocks_to_groups,
)
from airledger.llm.corpus import join_on_doc_id, select_texts
from airledger.llm.spans import SPANS_TYPE, remove_spans
from airledger.llm.suffix_array import SuffixArray
from airledger.operators.frames import union_all
from airledger.operators.joins import lookup_join
from airledger.scratch import materialize

_RUN_SCHEMA = "doc_id long, start int, windows int"
_ARRAY_BYTES = 64 * 1024


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    min_length: int = 400,
    keep_first: bool = True,
    max_segments: int = 1_000,
) -> DataFrame:
    """Remove every ``min_length``-byte substring that occurred earlier from each UTF-8 text.

    Returns each document's ``n_bytes``, its maximal removed ``spans`` (``start`` and ``end`` byte
    offsets) and the remaining bytes as ``kept``, which may hold a partial character next to a span.

    Earlier means a smaller ``doc_id`` or a smaller offset in the same text, including overlaps. Matches
    never cross documents and are found in the original input. Null, empty and short texts have nothing
    removed. Rows with a null id are dropped, duplicate ids keep their maximum text, other columns
    are ignored, long texts are not truncated, and empty input returns no rows.

    Args:
        keep_first: if false, the first occurrence of a repeated substring is removed as well.
        max_segments: maximum segments per anchor in a suffix array. Does not affect the result.
    """
    texts = select_texts(docs).withColumn("text", F.col("text").cast("binary"))
    schema = f"{_RUN_SCHEMA}, anchor long, recurs boolean, digest binary"
    segments = map_blocks(texts, partial(_split_into_segments, min_length), schema)
    with_repeated_anchor = materialize(
        _filter_repeated_anchors(materialize(segments, "segments")), "segments"
    )
    duplicate_runs, distinct = _deduplicate_segments(
        with_repeated_anchor.drop("segments"), keep_first
    )

    candidates = materialize(
        _filter_repeated_anchors(distinct).drop("digest"), "segments"
    )
    within_limit = F.col("segments") <= max_segments
    sorted_segments = (
        _with_content(candidates.filter(within_limit), texts, min_length)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
    )
    find_runs = partial(_find_repeated_runs, min_length, keep_first)
    runs = [duplicate_runs, map_partitions(sorted_segments, find_runs, _RUN_SCHEMA)]
    if not candidates.filter(~within_limit).isEmpty():
        skewed = _with_content(candidates.filter(~within_limit), texts, min_length)
        runs.append(
            _deduplicate_segments(_explode_windows(skewed, min_length), keep_first)[0]
        )

    span = F.struct(
        "start", (F.col("start") + F.col("windows") + min_length - 1).alias("end")
    )
    spans_by_doc = (
        union_all(runs).groupBy("doc_id").agg(F.collect_list(span).alias("covered"))
    )
    schema = f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    return map_blocks(
        join_on_doc_id(texts, spans_by_doc), _remove_repeated_spans, schema
    )


def _split_into_segments(min_length: int, block: pa.RecordBatch) -> dict:
    data, offsets = flatten_binary_column(block["text"], np.uint8)
    ngram_size = max(min_length // 3, 1)
    max_windows = min_length - ngram_size + 1
    ngram_hashes = RollingHash(data).windows(ngram_size).view(np.int64)
    anchors = sliding_min(ngram_hashes, max_windows)
    recurrences = np.flatnonzero(ngram_hashes[max_windows:] == anchors[:-1])
    last_starts = offsets[1:] - min_length

    run_starts = np.union1d(
        np.flatnonzero(run_start_mask(anchors)), offsets[offsets < len(anchors)]
    )
    doc_idx = np.searchsorted(offsets, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts[1:], len(anchors)), last_starts[doc_idx] + 1
    )
    # Only periodic text produces an anchor run longer than the maximum segment size.
    counts = np.maximum(-((run_starts - run_ends) // max_windows), 0)
    run_idx = sequence_indices(lengths_to_offsets(counts))
    starts = run_starts[run_idx] + max_windows * concat_ranges(
        np.zeros_like(counts), counts
    )
    n_windows = np.minimum(run_ends[run_idx] - starts, max_windows)
    view = memoryview(data)
    ends = starts + n_windows + min_length - 1
    return {
        "doc_id": block["doc_id"].take(doc_idx[run_idx]),
        "start": starts - offsets[doc_idx[run_idx]],
        "windows": n_windows,
        "anchor": anchors[starts],
        "recurs": recurrences.searchsorted(starts)
        < recurrences.searchsorted(starts + n_windows - 1),
        "digest": [
            xxhash.xxh3_128_digest(view[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
    }


def _filter_repeated_anchors(segments: DataFrame) -> DataFrame:
    """Keep segments whose anchor repeats, even within one segment, and add its segment count."""
    anchor_counts = segments.groupBy("anchor").agg(
        F.count("*").alias("segments"), F.bool_or("recurs").alias("recurs")
    )
    anchor_counts = anchor_counts.filter("segments > 1 OR recurs").drop("recurs")
    return lookup_join(
        segments, materialize(anchor_counts, "anchors"), "anchor", "inner"
    )


def _deduplicate_segments(
    segments: DataFrame, keep_first: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the window runs to remove as duplicate segments, and the first segment per digest."""
    position = F.struct("doc_id", "start")
    digest_stats = segments.groupBy("digest").agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    first_occurrences = materialize(
        digest_stats.filter("n > 1").drop("n"), "first-copies"
    )
    is_later = (position > F.col("first")).alias("is_later")
    flagged = lookup_join(segments, first_occurrences, "digest").select(
        *segments.columns, is_later
    )
    flagged = materialize(flagged.drop("digest"), "segments")
    duplicates = flagged.filter("is_later" if keep_first else F.isnotnull("is_later"))
    distinct = flagged.filter(~F.col("is_later").eqNullSafe(True)).drop("is_later")
    return duplicates.select("doc_id", "start", "windows"), distinct


def _with_content(segments: DataFrame, texts: DataFrame, min_length: int) -> DataFrame:
    def extract_content(block: pa.RecordBatch) -> dict:
        doc_idx = block["wanted"].value_parent_indices()
        flat_segments = block["wanted"].flatten()
        starts, n_windows, anchors = flat_segments.flatten()
        doc_texts = block["text"].to_pylist()
        locations = zip(doc_idx.to_pylist(), starts.to_pylist(), n_windows.to_pylist())
        return {
            "doc_id": block["doc_id"].take(doc_idx),
            "start": starts,
            "windows": n_windows,
            "anchor": anchors,
            "content": [
                doc_texts[row][start : start + count + min_length - 1]
                for row, start, count in locations
            ],
        }

    segment_list = F.collect_list(F.struct("start", "windows", "anchor")).alias(
        "wanted"
    )
    with_text = join_on_doc_id(
        texts, segments.groupBy("doc_id").agg(segment_list), "inner"
    )
    return map_blocks(
        with_text, extract_content, f"{_RUN_SCHEMA}, anchor long, content binary"
    )


def _explode_windows(segments: DataFrame, min_length: int) -> DataFrame:
    exploded = segments.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    window = F.substring("content", F.col("offset") + 1, min_length)
    windows = exploded.select(
        "doc_id",
        (F.col("start") + F.col("offset")).alias("start"),
        F.lit(1).alias("windows"),
        F.unhex(F.md5(window)).alias("digest"),
    )
    return materialize(windows, "windows")


def _find_repeated_runs(
    min_length: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield runs of repeated windows. Input segments must be sorted by anchor and position."""
    for segments in align_blocks_to_groups(
        iter_blocks(batches, "content", _ARRAY_BYTES), "anchor"
    ):
        data, offsets = flatten_binary_column(segments["content"], np.uint8)
        starts, window_offsets = window_starts(offsets, min_length)
        suffix_array = SuffixArray(data, starts, min_length)
        match_lengths = suffix_array.longest_previous_factors()
        if not keep_first:
            match_lengths = np.maximum(
                match_lengths, suffix_array.longest_next_factors()
            )
        # Insert a False sentinel after each segment so that runs cannot cross segment boundaries.
        run_starts, run_ends = find_true_runs(
            np.insert(match_lengths >= min_length, window_offsets[1:], False)
        )
        mask_offsets = window_offsets + np.arange(len(window_offsets))
        segment_idx = np.searchsorted(mask_offsets, run_starts, "right") - 1
        yield {
            "doc_id": segments["doc_id"].take(segment_idx),
            "start": segments["start"].to_numpy()[segment_idx]
            + run_starts
            - mask_offsets[segment_idx],
            "windows": run_ends - run_starts,
        }


def _remove_repeated_spans(block: pa.RecordBatch) -> dict:
    texts = block["text"].to_pylist()
    cleaned, spans = zip(*remove_spans(texts, block["covered"]))
    return {
        "doc_id": block["doc_id"],
        "n_bytes": map(len, texts),
        "spans": spans,
        "kept": cleaned,
    }
