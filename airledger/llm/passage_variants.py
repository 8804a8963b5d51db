"""Detect near-duplicate passages that occur in several variants.

The first occurrence of a min-hash may be dissimilar to a passage that a later occurrence matches.
Each unresolved passage with enough votes therefore becomes a *probe* and is checked against all
*sources*, the earlier windows that share one of its min-hashes. Sources are deduplicated and
partitioned into tiles of bounded size. Within a tile, a pair is pruned only if token counts prove
that it cannot reach the similarity threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    lengths_to_offsets,
    coverage_counts,
    merge_intervals,
    sequence_indices,
    concat_ranges,
    run_start_mask,
    window_starts,
)
from airledger.llm.blocks import (
    to_binary_array,
    iter_blocks,
    map_blocks,
    map_partitions,
    flatten_binary_column,
    align_blocks_to_groups,
)
from airledger.llm.corpus import join_on_doc_id
from airledger.llm.passage_search import SHORT_TOKEN_DTYPE, Candidates, PassageSettings
from airledger.llm.words import hash_shingles, split_words
from airledger.operators.frames import union_all
from airledger.operators.joins import lookup_join
from airledger.scratch import materialize, materialize_step

# Min-hashes that first occur this close together share a bucket, as their windows tend to overlap.
_BUCKET_WORDS = 1_024
_STARTS_PER_PIECE = 128
# Approximate number of pieces on each side (probe and source) of a tile.
_TILE_PIECES = 2_000
_REPLICAS_PER_PASS = 2
_STEP_BYTES = 2**20
_PASSAGES_PER_STEP = 500
_PAIRS_PER_STEP = 4_000


def find_variant_repeats(
    texts: DataFrame,
    candidates: Candidates,
    unresolved: DataFrame,
    settings: PassageSettings,
) -> DataFrame:
    """Return the span and earliest ``source_id`` of each ``unresolved`` passage with a match."""
    spark = texts.sparkSession

    def build_members() -> DataFrame:
        return _deduplicate_members(
            texts, _get_bucket_members(candidates, unresolved, settings), settings
        )

    members = materialize_step(spark, build_members, "variants", bulky=True)
    matches = [
        materialize_step(
            spark, partial(_find_matches, tiles, settings), "variant-matches"
        )
        for tiles in _split_tiles_into_passes(members)
    ]
    doc_matches = (
        union_all(matches)
        .groupBy("doc_id", "first")
        .agg(F.min("source_id").alias("source_id"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "source_id")).alias("found"))
    )
    schema = "doc_id long, start long, end long, source_id long"
    return map_blocks(
        join_on_doc_id(texts, doc_matches, "inner"),
        partial(_to_character_spans, settings),
        schema,
    )


def _find_matches(tiles: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return the start and earliest ``source_id`` of each passage with a match in ``tiles``."""
    # Sort each probe after exactly those sources that have a passage early enough to match it.
    sort_key = F.when(F.col("is_probe"), F.col("last"))
    sort_key = sort_key.otherwise(F.col("first") + settings.passage_words)
    tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", "doc_id", sort_key, "is_probe"
    )
    schema = "doc_id long, first int, source_id long"
    matches = map_partitions(tiles, partial(_search_tiles, settings), schema)
    return matches.groupBy("doc_id", "first").agg(F.min("source_id").alias("source_id"))


def _get_bucket_members(
    candidates: Candidates, unresolved: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the probes (unresolved parts of windows) and the earlier windows with their keys."""
    ranges_by_doc = unresolved.groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("stretches")
    )
    overlapping = F.filter(
        "stretches",
        lambda r: (r["first"] <= F.col("last")) & (r["last"] >= F.col("first")),
    )
    probes = (
        candidates.windows.join(materialize(ranges_by_doc, "unsettled"), "doc_id")
        .withColumn("stretch", F.explode(overlapping))
        .select(
            "key",
            "doc_id",
            F.greatest("first", "stretch.first").alias("first"),
            F.least("last", "stretch.last").alias("last"),
            F.lit(True).alias("is_probe"),
        )
    )
    probes = materialize(probes, "probes")

    def get_min_probe_position(window: Column) -> Column:
        start = window["first"] + settings.passage_words
        return F.struct(window["doc_id"].alias("doc_id"), start.alias("last"))

    source, latest = F.col("source"), F.col("latest")
    bucket = F.xxhash64(source["doc_id"], F.floor(source["centre"] / _BUCKET_WORDS))
    keys = (
        probes.groupBy("key")
        .agg(F.max(F.struct("doc_id", "last")).alias("latest"))
        .join(candidates.first_windows, "key")
        .filter(get_min_probe_position(source) <= latest)
        .select("key", "latest", bucket.alias("bucket"))
    )
    sources = candidates.windows.select("key", "doc_id", "first", "last", F.lit(False))
    return (
        lookup_join(
            probes.union(sources), materialize(keys, "probed-keys"), "key", "inner"
        )
        .filter(
            F.col("is_probe")
            | (get_min_probe_position(F.struct("doc_id", "first")) <= latest)
        )
        .select("bucket", "doc_id", "first", "last", "is_probe")
    )


def _deduplicate_members(
    texts: DataFrame, members: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Split members into pieces with their ``tokens``, keeping the first of identical sources."""
    doc_members = members.groupBy("doc_id").agg(
        F.collect_list(F.struct("bucket", "first", "last", "is_probe")).alias("members")
    )
    schema = (
        "bucket long, doc_id long, first int, last int, is_probe boolean, tokens binary"
    )
    position = F.struct("doc_id", "first", "last")
    return (
        map_blocks(
            join_on_doc_id(texts, doc_members, "inner"),
            partial(_split_into_pieces, settings),
            schema,
        )
        .groupBy(
            "bucket",
            "is_probe",
            "tokens",
            F.when(F.col("is_probe"), position).alias("probe"),
        )
        .agg(F.min(position).alias("place"))
        .select("bucket", "is_probe", "tokens", "place.*")
    )


def _split_into_pieces(settings: PassageSettings, block: pa.RecordBatch) -> dict:
    """Merge overlapping ranges per document, bucket and ``is_probe``, then split into pieces."""
    fields = [
        block["members"].value_parent_indices(),
        *block["members"].flatten().flatten(),
    ]
    doc_idx, buckets, firsts, lasts, is_probe = map(np.asarray, fields)
    order = np.lexsort([firsts, is_probe, buckets, doc_idx])
    # Offset each group past the previous one so that a single call can merge them all.
    is_group_start = np.any(
        [run_start_mask(values[order]) for values in (doc_idx, buckets, is_probe)],
        axis=0,
    )
    stride = int(lasts.max()) + 2
    offsets = (is_group_start.cumsum() - 1) * stride
    starts, ends = merge_intervals(offsets + firsts[order], offsets + lasts[order] + 1)
    counts = (ends - starts - 1) // _STARTS_PER_PIECE + 1
    starts = np.repeat(starts, counts) + _STARTS_PER_PIECE * concat_ranges(
        np.zeros_like(counts), counts
    )
    sizes = np.minimum(np.repeat(ends, counts) - starts, _STARTS_PER_PIECE)
    group_idx, firsts = divmod(starts, stride)
    member_idx = order[is_group_start][group_idx]
    lengths = sizes + settings.width - 1

    words = split_words(block["text"])
    tokens, bounds = hash_shingles(words.hashes, words.bounds, settings.shingle_words)
    piece_tokens = tokens[
        concat_ranges(bounds[doc_idx[member_idx]] + firsts, lengths)
    ].astype(SHORT_TOKEN_DTYPE)
    return {
        "bucket": buckets[member_idx],
        "doc_id": block["doc_id"].take(doc_idx[member_idx]),
        "first": firsts,
        "last": firsts + sizes - 1,
        "is_probe": is_probe[member_idx],
        "tokens": to_binary_array(piece_tokens, lengths_to_offsets(lengths)),
    }


def _split_tiles_into_passes(members: DataFrame) -> list[DataFrame]:
    """Split the tiles into passes that each hold at most about two copies of the members.

    A skewed bucket replicates each member into many tiles. Searching one pass at a time avoids
    having all the replicas on disk at once.
    """
    tiles = _assign_tiles(members)
    n_passes = tiles.count() // (_REPLICAS_PER_PASS * max(members.count(), 1)) + 1
    return [tiles.filter(F.pmod("tile", F.lit(n_passes)) == i) for i in range(n_passes)]


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each bucket's members to tiles so that every probe-source pair shares one tile."""

    def count_splits(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / _TILE_PIECES)

    is_probe = F.col("is_probe")
    grid_shapes = (
        members.groupBy("bucket")
        .agg(
            count_splits(is_probe).alias("rows"),
            count_splits(~is_probe).alias("columns"),
        )
        .filter(F.greatest("rows", "columns") > 1)
    )
    rows, columns = (F.greatest(name, F.lit(1)) for name in ("rows", "columns"))
    salt = F.pmod(
        F.xxhash64("doc_id", "first"), F.when(is_probe, rows).otherwise(columns)
    )
    other_salts = F.sequence(F.lit(0), F.when(is_probe, columns).otherwise(rows) - 1)
    cell = F.when(is_probe, F.array(salt, "other")).otherwise(F.array("other", salt))
    return (
        lookup_join(members, materialize(grid_shapes, "tiles"), "bucket")
        .withColumn("other", F.explode(other_salts))
        .withColumn("tile", F.xxhash64("bucket", cell))
        .select("tile", "doc_id", "first", "last", "is_probe", "tokens")
    )


def _search_tiles(
    settings: PassageSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for members in align_blocks_to_groups(
        iter_blocks(batches, "tokens", _STEP_BYTES), "tile"
    ):
        yield _TileSearch(members, settings).repeats()


class _TileSearch:
    """Similarity search over the concatenated tokens of complete tiles.

    A passage is identified by its start offset in the concatenated tokens.
    """

    def __init__(self, members: pa.RecordBatch, settings: PassageSettings):
        tokens, self.bounds = flatten_binary_column(
            members["tokens"], SHORT_TOKEN_DTYPE
        )
        positions = np.arange(len(tokens))
        self.settings, self.lengths = settings, np.diff(self.bounds)
        self.member = sequence_indices(self.bounds)
        self.doc_ids = members["doc_id"].to_numpy()
        self.is_probe = members["is_probe"].to_numpy(zero_copy_only=False)
        self.tile = run_start_mask(members["tile"].to_numpy()).cumsum()
        self.places = concat_ranges(members["first"].to_numpy(), self.lengths)

        token_keys = self.tile[self.member] << 32 | tokens
        order = np.argsort(token_keys, kind="stable")
        is_run_start = run_start_mask(token_keys[order])
        self.labels = np.empty_like(positions)
        prev_occurrence = np.empty_like(positions)
        self.labels[order] = is_run_start.cumsum()
        prev_occurrence[order] = np.where(is_run_start, -1, np.roll(order, 1))
        self.occurrences = np.append(
            self.labels[order] * len(positions) + order, np.iinfo(np.int64).max
        )
        # A token is a first occurrence in passages that start at most this far before it.
        self.reach = np.minimum(positions - prev_occurrence, settings.width) - 1
        self.sizes = coverage_counts(
            positions - self.reach, positions + 1, len(positions)
        )
        # Earliest matching source of each passage, initialised to the passage's own member.
        self.source = self.member.copy()

    def repeats(self) -> dict:
        starts, bounds = window_starts(self.bounds, self.settings.width)
        min_sizes = np.minimum.reduceat(self.sizes[starts], bounds[:-1])
        # Sources with fewer distinct tokens need less overlap. Search each size separately so
        # that they do not loosen the bound for the others.
        for size in np.unique(min_sizes[~self.is_probe]):
            self._search(np.flatnonzero(~self.is_probe & (min_sizes == size)), size)
        matched = np.flatnonzero(self.source < self.member)
        return {
            "doc_id": self.doc_ids[self.member[matched]],
            "first": self.places[matched],
            "source_id": self.doc_ids[self.source[matched]],
        }

    def _search(self, sources: np.ndarray, min_size: int) -> None:
        """Match probes against sources whose passages have ``min_size`` or more distinct tokens."""
        width = self.settings.width
        threshold = self.settings.similarity
        n_members = len(self.tile)
        source_pos = concat_ranges(self.bounds[sources], self.lengths[sources])
        index = np.sort(self.labels[source_pos] * n_members + self.member[source_pos])
        index = index[run_start_mask(index)]
        probes = np.flatnonzero(self.is_probe & np.isin(self.tile, self.tile[sources]))
        probe_pos, starts = self._spread(probes)
        lows = index.searchsorted(self.labels[probe_pos] * n_members)
        highs = index.searchsorted(
            self.labels[probe_pos] * n_members + self.member[probe_pos]
        )

        sizes = self.sizes[probe_pos]
        min_overlap = threshold * np.maximum(
            sizes, (sizes + min_size) / (1 + threshold)
        )
        min_overlap = np.ceil(min_overlap - 1e-9)
        starts = starts[
            (self._distinct(probe_pos, lows < highs) >= min_overlap)[starts]
        ]
        postings = index % n_members
        offsets = np.arange(width)
        for step in range(0, len(starts), _PASSAGES_PER_STEP):
            # Prefix filter: if a match may lack n of a passage's tokens, it must contain one of
            # the n + 1 rarest.
            batch_starts = starts[step : step + _PASSAGES_PER_STEP, None]
            token_idx = batch_starts + offsets
            is_first = self.reach[probe_pos[token_idx]] >= offsets
            by_rarity = batch_starts + np.where(
                is_first, highs[token_idx] - lows[token_idx], n_members
            ).argsort(axis=1)
            row, rank = np.nonzero(
                offsets <= sizes[batch_starts] - min_overlap[batch_starts]
            )
            rarest = by_rarity[row, rank]
            self._try_in_order(
                probe_pos[batch_starts[row, 0]], postings, lows[rarest], highs[rarest]
            )

    def _try_in_order(
        self,
        passages: np.ndarray,
        sources: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> None:
        """Scan each passage's ``sources[low:high]`` in order until one matches."""
        step = 1
        while True:
            active = np.flatnonzero(lows < highs)
            active = active[sources[lows[active]] < self.source[passages[active]]]
            if not len(active):
                return
            passages = passages[active]
            lows = lows[active]
            highs = highs[active]
            counts = np.minimum(highs - lows, step)
            self._compare(
                np.repeat(passages, counts), sources[concat_ranges(lows, counts)]
            )
            lows = lows + counts
            step = min(2 * step, _PAIRS_PER_STEP // len(active) + 1)

    def _compare(self, passages: np.ndarray, sources: np.ndarray) -> None:
        """Match each passage against all those of its paired source by exact Jaccard similarity."""
        passages, sources = divmod(
            np.unique(passages * len(self.tile) + sources), len(self.tile)
        )
        source_pos, starts = self._spread(sources)
        probe_pos = np.repeat(passages, self.lengths[sources])
        lookup_keys = self.labels[source_pos] * len(self.labels) + probe_pos
        next_occurrence = self.occurrences[self.occurrences.searchsorted(lookup_keys)]
        overlap = self._distinct(
            source_pos, next_occurrence < lookup_keys + self.settings.width
        )[starts]
        probe_pos = probe_pos[starts]
        source_pos = source_pos[starts]
        similarities = overlap / (
            self.sizes[probe_pos] + self.sizes[source_pos] - overlap
        )
        is_disjoint = (
            self.doc_ids[self.member[source_pos]]
            != self.doc_ids[self.member[probe_pos]]
        )
        is_disjoint |= (
            self.places[source_pos] + self.settings.passage_words
            <= self.places[probe_pos]
        )
        is_match = is_disjoint & (similarities >= self.settings.similarity)
        np.minimum.at(
            self.source, probe_pos[is_match], self.member[source_pos[is_match]]
        )

    def _spread(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the members' token positions and the indices of those that start a passage."""
        lengths = self.lengths[members]
        starts, _ = window_starts(lengths_to_offsets(lengths), self.settings.width)
        return concat_ranges(self.bounds[members], lengths), starts

    def _distinct(self, positions: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Count the distinct tokens selected by ``mask`` in the passage at each position."""
        selected = np.flatnonzero(mask)
        return coverage_counts(
            np.maximum(selected - self.reach[positions[selected]], 0),
            selected + 1,
            len(positions),
        )


def _to_character_spans(settings: PassageSettings, block: pa.RecordBatch) -> dict:
    words = split_words(block["text"])
    doc_idx = block["found"].value_parent_indices().to_numpy()
    firsts, source_ids = block["found"].flatten().flatten()
    first_words = words.bounds[doc_idx] + firsts.to_numpy()
    return {
        "doc_id": block["doc_id"].take(doc_idx),
        "start": words.starts[first_words],
        "end": words.ends[first_words + settings.passage_words - 1],
        "source_id": source_ids,
    }
