"""Candidate passages: those whose compact windows match earlier ones under enough hash functions.

Every window is joined to the first window of the corpus with the same min-hash, so a passage in a
million documents makes a million matches and not all pairs.

In a large corpus most single shingles first occur in some unrelated passage. So where two windows
overlap and their min-hashes first occurred apart, the overlap becomes a *joint window* under both,
and is joined to the first passage in which the two came together.

Those first partners settle most repeats. What they leave is listed by ``unsettled_stretches``.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    lengths_to_offsets,
    coverage_counts,
    splitmix64,
    sequence_indices,
    concat_ranges,
    run_start_mask,
    sliding_min,
    sort_hashes,
    find_true_runs,
)
from airledger.llm.blocks import (
    iter_blocks,
    to_list_array,
    map_partitions,
    align_blocks_to_groups,
)
from airledger.llm.compact_windows import passage_intervals
from airledger.llm.corpus import get_shuffle_partitions
from airledger.llm.words import hash_shingles, split_words
from airledger.operators.joins import salted_join
from airledger.operators.skew import hot_keys
from airledger.scratch import materialize

# Half a hash is enough to tell the few tokens of two passages apart.
SHORT_TOKEN_DTYPE = np.dtype(np.uint32)

# The passages of a window start from ``first`` to ``last``. ``key`` is their min-hash, made odd if
# it recurs within them and even if not.
_WINDOW_TYPES = {
    "key": "long",
    "doc_id": "long",
    "centre": "int",
    "first": "int",
    "last": "int",
}
_RANGE_TYPES = {
    "doc_id": "long",
    "first": "int",
    "last": "int",
    "source_id": "long",
    "shift": "int",
}
_START_TYPES = {"doc_id": "long", "first": "int", "last": "int"}
# The interval join gives stretches, which have no ``key``, joint windows, and ``elected`` starts.
_INTERVAL_TYPES = _RANGE_TYPES | _WINDOW_TYPES | {"elected": "boolean"}
_WINDOWS_PER_STEP = 500_000
_MATCHES_PER_STEP = 4_000


@dataclass(frozen=True)
class PassageSettings:
    """What counts as a repeated passage, and how hard it is looked for.

    Attributes:
        passage_words: the length compared. Longer repeats are found as overlapping passages.
        similarity: the least Jaccard similarity of two passages' shingles.
        min_votes: in how many of the ``hashes`` a passage must match to be compared. With the
            defaults over 99% of the pairs at the least similarity do.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 5
    min_votes: int = 2

    @property
    def width(self) -> int:
        """The shingles of one passage."""
        return self.passage_words - self.shingle_words + 1


class Candidates(NamedTuple):
    """Passages that may be repeats, as intervals of starts from ``first`` to ``last``.

    Attributes:
        stretches: the starts to compare with ``source_id`` at ``shift`` further on. Those without a
            source are in doubt: no hash function says where exactly their passages occurred first,
            because each min-hash occurred earlier or recurs within the passage.
        elected: all the starts with enough votes.
        windows: all the windows whose min-hash, ``key``, occurs more than once.
        first_windows: the first of those windows, ``source``, for each ``key``.
    """

    stretches: DataFrame
    elected: DataFrame
    windows: DataFrame
    first_windows: DataFrame


def find_candidates(texts: DataFrame, settings: PassageSettings) -> Candidates:
    windows = _find_repeated_windows(texts, settings)
    firsts = _get_first_windows(windows)
    matches = _match_first_windows(windows, firsts)
    intervals = _map_document_groups(
        matches, partial(_join_intervals, settings), _INTERVAL_TYPES
    )
    intervals = materialize(intervals, "intervals")
    stretches = intervals.filter(F.isnull("key") & F.isnull("elected")).select(
        *_RANGE_TYPES
    )
    joint = intervals.filter(F.isnotnull("key")).select(*_WINDOW_TYPES)
    joint = _match_first_windows(joint, _get_first_windows(joint))
    sourced = stretches.filter(F.isnotnull("source_id")).union(
        joint.select("doc_id", "first_shared", "last_shared", "source_id", "shift")
    )
    merged = _map_document_groups(
        sourced, partial(_merge_ranges, settings), _RANGE_TYPES
    )
    merged = merged.union(stretches.filter(F.isnull("source_id")))
    return Candidates(
        merged, intervals.filter("elected").select(*_START_TYPES), windows, firsts
    )


def find_unresolved_ranges(
    elected: DataFrame, repeats: DataFrame, settings: PassageSettings
) -> DataFrame:
    """The ``elected`` starts whose passages have a word that none of the ``repeats`` covers."""

    def subtract(stretches: pa.RecordBatch) -> Iterator[dict]:
        doc_ids, firsts, lasts, is_repeat = map(np.asarray, stretches.columns)
        heads = np.flatnonzero(run_start_mask(doc_ids))
        bounds = lengths_to_offsets(
            np.maximum.reduceat(lasts, heads) + settings.passage_words + 1
        )
        origins = np.repeat(bounds[:-1], np.diff(heads, append=len(doc_ids)))
        lows, highs = origins + firsts, origins + lasts
        cuts = coverage_counts(
            lows[is_repeat], highs[is_repeat] + settings.passage_words, bounds[-1]
        )
        is_cut = sliding_min(cuts > 0, settings.passage_words)
        is_elected = (
            coverage_counts(lows[~is_repeat], highs[~is_repeat] + 1, bounds[-1]) > 0
        )
        starts, ends = find_true_runs(is_elected[: len(is_cut)] & ~is_cut)
        doc = np.searchsorted(bounds, starts, "right") - 1
        left = {"first": starts - bounds[doc], "last": ends - 1 - bounds[doc]}
        yield {"doc_id": doc_ids[heads[doc]], **left}

    both = elected.withColumn("is_repeat", F.lit(False))
    both = both.union(repeats.select(*_START_TYPES, F.lit(True)))
    return _map_document_groups(both, subtract, _START_TYPES)


def _map_document_groups(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterator[dict]],
    types: dict[str, str],
) -> DataFrame:
    """Apply ``compute`` to batches that hold all the rows of some documents, in their order."""

    def sweep_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        steps = (
            batch.slice(start, _MATCHES_PER_STEP)
            for batch in batches
            for start in range(0, len(batch), _MATCHES_PER_STEP)
        )
        for of_documents in align_blocks_to_groups(steps, "doc_id"):
            for columns in compute(of_documents):
                yield dict.fromkeys(types, pa.nulls(len(columns["doc_id"]))) | columns

    by_document = rows.repartition("doc_id").sortWithinPartitions("doc_id")
    return map_partitions(by_document, sweep_documents, _to_ddl(types))


def _to_ddl(types: dict[str, str]) -> str:
    return ", ".join(map(" ".join, types.items()))


def _find_repeated_windows(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """The windows whose min-hash occurs more than once.

    Windows are too many and too small to shuffle as rows, so they travel in packets of columns.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    most_windows = text_bytes * settings.hashes / settings.width
    shards = max(
        8 * get_shuffle_partitions(texts), math.ceil(most_windows / _WINDOWS_PER_STEP)
    )
    packed = ", ".join(f"{name} array<{kind}>" for name, kind in _WINDOW_TYPES.items())
    # In a fixed order, a task that is run again sends the same packets as its lost attempt.
    in_order = texts.sortWithinPartitions("doc_id")
    packets = map_partitions(
        in_order,
        partial(_shard_windows, settings, shards),
        f"shard long, known int, {packed}",
    )
    repeated = packets.groupBy("shard").applyInArrow(
        _filter_repeated_windows, _to_ddl(_WINDOW_TYPES)
    )
    return materialize(repeated, "windows")


def _shard_windows(
    settings: PassageSettings, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    held, count = [], 0
    for block in iter_blocks(batches):
        for windows in _iter_windows(block, settings):
            held.append(windows)
            count += len(windows["key"])
        if count >= _WINDOWS_PER_STEP:
            yield _build_shard_packets(held, shards)
            held, count = [], 0
    if count:
        yield _build_shard_packets(held, shards)


def _iter_windows(block: pa.RecordBatch, settings: PassageSettings) -> Iterator[dict]:
    words = split_words(block["text"])
    tokens, bounds = hash_shingles(words.hashes, words.bounds, settings.shingle_words)
    for seed in range(settings.hashes):
        hashes = splitmix64(tokens, seed)
        text, centre, first, last, recurs = passage_intervals(
            hashes, bounds, settings.width
        )
        places = {"centre": centre, "first": first, "last": last}
        yield {
            "key": hashes[centre].view(np.int64) & ~1 | recurs,
            "doc_id": block["doc_id"].to_numpy()[text],
            **{
                name: (place - bounds[text]).astype(np.int32)
                for name, place in places.items()
            },
        }


def _build_shard_packets(held: list[dict], shards: int) -> dict:
    """One packet per shard, which starts with the windows ``known`` to repeat within this task.

    Only one window of each key goes to the key's shard. The others are spread by their place, so a
    passage that is everywhere overloads no shard.
    """
    columns = {
        name: np.concatenate([part[name] for part in held]) for name in _WINDOW_TYPES
    }
    _, by_key = sort_hashes(columns["key"].view(np.uint64))
    keys = columns["key"][by_key].view(np.uint64)
    is_head = run_start_mask(keys)
    is_alone = is_head & np.append(is_head[1:], True) & (keys & 1 == 0)
    places = (splitmix64(columns["doc_id"]) + columns["centre"].astype(np.uint64))[
        by_key
    ]
    shard = (splitmix64(np.where(is_head, keys, places)) % np.uint64(shards)).astype(
        np.int64
    )
    slots = (2 * shard + is_alone).astype(np.min_scalar_type(2 * shards))
    by_shard = np.argsort(slots, kind="stable")
    heads = np.flatnonzero(run_start_mask(shard[by_shard]))
    order = by_key[by_shard]
    bounds = np.append(heads, len(keys))
    return {
        "shard": shard[by_shard[heads]],
        "known": np.add.reduceat(~is_alone[by_shard], heads, dtype=np.int32),
        **{
            name: to_list_array(values[order], bounds)
            for name, values in columns.items()
        },
    }


def _filter_repeated_windows(packets: pa.Table) -> pa.Table:
    lists = {name: packets[name].combine_chunks() for name in _WINDOW_TYPES}
    windows = pa.table({name: values.flatten() for name, values in lists.items()})
    key = windows["key"].chunk(0).dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(key)[key] > 1
    packet_starts = lengths_to_offsets(lists["key"].value_lengths().to_numpy())[:-1]
    is_repeated[concat_ranges(packet_starts, packets["known"].to_numpy())] = True
    return windows.filter(is_repeated)


def _get_first_windows(windows: DataFrame) -> DataFrame:
    window = F.struct("doc_id", "centre", "first", "last")
    firsts = windows.groupBy("key").agg(
        F.min(window).alias("source"), F.count("*").alias("count")
    )
    recurs = F.col("key") % 2 != 0
    return materialize(firsts.filter((F.col("count") > 1) | recurs), "first-windows")


def _match_first_windows(windows: DataFrame, firsts: DataFrame) -> DataFrame:
    """Each window with the first one of its key, and the starts in which the two overlap."""
    window = F.struct("doc_id", "centre", "first", "last")
    recurs = F.col("key") % 2 != 0
    hot = hot_keys(firsts, ["key"], weight=F.col("count"))
    shift = F.col("source.centre") - F.col("centre")
    return (
        salted_join(windows, firsts, ["key"], "inner", hot)
        .filter((window != F.col("source")) | recurs)
        .select(
            "doc_id",
            "first",
            "last",
            F.col("source.doc_id").alias("source_id"),
            shift.alias("shift"),
            F.greatest("first", F.col("source.first") - shift).alias("first_shared"),
            F.least("last", F.col("source.last") - shift).alias("last_shared"),
            "centre",
        )
    )


def _join_intervals(
    settings: PassageSettings, matches: pa.RecordBatch
) -> Iterator[dict]:
    """The stretches in doubt, the elected starts, stretches that hold one, and joint windows."""
    doc_ids, firsts, lasts, _, _, lows, highs, _ = map(np.asarray, matches.columns)
    heads = np.flatnonzero(run_start_mask(doc_ids))
    bounds = lengths_to_offsets(np.maximum.reduceat(lasts, heads) + 2)
    origins = np.repeat(bounds[:-1], np.diff(heads, append=len(doc_ids)))
    votes = coverage_counts(origins + firsts, origins + lasts + 1, bounds[-1])

    def starts_with(least_votes: int) -> dict:
        starts, ends = find_true_runs(votes >= least_votes)
        doc = np.searchsorted(bounds, starts, "right") - 1
        places = {"first": starts - bounds[doc], "last": ends - 1 - bounds[doc]}
        return {"doc_id": doc_ids[heads[doc]], **places}

    yield starts_with(settings.hashes)
    enough = starts_with(settings.min_votes)
    yield enough | {"elected": np.ones(len(enough["doc_id"]), bool)}

    elected = lengths_to_offsets(votes >= settings.min_votes)
    wanted = np.flatnonzero(lows <= highs)
    wanted = wanted[
        elected[(origins + highs + 1)[wanted]] > elected[(origins + lows)[wanted]]
    ]
    overlaps = matches.select(
        ["doc_id", "first_shared", "last_shared", "source_id", "shift"]
    )
    yield from _merge_ranges(settings, overlaps.take(wanted))
    yield _find_window_overlaps(settings, matches, origins)


def _find_window_overlaps(
    settings: PassageSettings, matches: pa.RecordBatch, origins: np.ndarray
) -> dict:
    """The overlap of every two windows whose min-hashes did not first occur in one passage.

    A start lies in one window per hash function, so a window opens inside fewer others than that.
    """
    doc_ids, firsts, lasts, sources, shifts, _, _, centres = map(
        np.asarray, matches.columns
    )
    order = np.argsort(origins + firsts)
    following = np.arange(1, len(order) + 1)
    counts = (origins + firsts)[order].searchsorted(
        (origins + lasts)[order], "right"
    ) - following
    one = order[sequence_indices(lengths_to_offsets(counts))]
    other = order[concat_ranges(following, counts)]

    places = centres + shifts
    is_far = np.abs(places[one] - places[other]) >= settings.width
    is_joint = (is_far | (sources[one] != sources[other])) & (
        centres[one] != centres[other]
    )
    one, other = one[is_joint], other[is_joint]
    # The place where a min-hash first occurred identifies it as well as its key would.
    identities = splitmix64(splitmix64(sources) + places.astype(np.uint64))
    return {
        "key": (identities[one] + identities[other]).view(np.int64) & ~1,
        "doc_id": doc_ids[one],
        "centre": np.minimum(centres[one], centres[other]),
        "first": np.maximum(firsts[one], firsts[other]),
        "last": np.minimum(lasts[one], lasts[other]),
    }


def _merge_ranges(
    settings: PassageSettings, stretches: pa.RecordBatch
) -> Iterator[dict]:
    """The maximal stretches of each source and shift whose passages lie apart from the source."""
    doc_ids, lows, highs, sources, shifts = map(np.asarray, stretches.columns)
    is_apart = (sources != doc_ids) | (-shifts >= settings.passage_words)
    wanted = np.flatnonzero(is_apart & (lows <= highs))
    wanted = wanted[
        np.lexsort([values[wanted] for values in (lows, shifts, sources, doc_ids)])
    ]
    pairing = {
        "doc_id": doc_ids[wanted],
        "source_id": sources[wanted],
        "shift": shifts[wanted],
    }
    # Each pairing is moved beyond the one before, so that one running maximum serves them all.
    lanes = np.any(
        [run_start_mask(values) for values in pairing.values()], axis=0
    ).cumsum()
    lanes *= highs.max(initial=0) + 2
    reach = np.maximum.accumulate(lanes + highs[wanted])
    opens = np.flatnonzero(lanes + lows[wanted] > np.append(0, reach + 1)[:-1])
    merged = {
        "first": lows[wanted][opens],
        "last": np.maximum.reduceat(highs[wanted], opens),
    }
    yield {name: values[opens] for name, values in pairing.items()} | merged
