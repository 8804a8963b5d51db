"""Detect benchmark contamination in training documents, including reordered passages.

A *seed* is an n-gram of ``min_match`` words. Documents and benchmark items are joined on their
seeds, and pairs with enough overlap are verified with greedy string tiling. An item's *coverage* is
the fraction of its words covered by tiles.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.arrays import sequence_indices
from airledger.llm.blocks import to_binary_array, to_list_array, map_blocks, iter_rows
from airledger.llm.corpus import join_on_doc_id, text_or_empty, select_texts
from airledger.llm.tiling import greedy_string_tiling
from airledger.llm.words import is_alphanumeric, hash_shingles, split_words
from airledger.operators.joins import lookup_join
from airledger.scratch import materialize

# Maximum number of 64-bit slots in the seed Bloom filter, regardless of benchmark size.
_MAX_FILTER_SLOTS = 2**22
_FILTER_SHIFTS = (32, 40, 48)
# Seeds found in more items than this are common phrases, dropped as join keys where possible.
_COMMON_PHRASE_ITEM_THRESHOLD = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Flag each document as ``contaminated`` if it matches a benchmark item (``item_id``, ``text``).

    Also returns the ``matches`` that reach ``min_coverage``, sorted by descending coverage and then
    ``item_id``. Each has its ``coverage`` and the document ``spans`` of its tiles, in code points.

    Words are lowercased alphanumeric runs. Items with a null id or fewer than ``min_match`` words
    never match, nor do null or empty documents. Items are deduplicated; different texts with the
    same id are checked separately.
    Documents with a null id are dropped, and duplicate ids keep the maximum text. Extra columns are
    ignored, long texts are not truncated, and empty input returns no rows.
    """
    texts = select_texts(docs)
    items = (
        benchmark.select(F.col("item_id").cast("long"), text_or_empty())
        .dropna()
        .distinct()
    )
    items = items.withColumn("item", F.xxhash64("item_id", "text"))
    schema = "item long, item_id long, words binary, seeds array<long>"
    items = materialize(
        map_blocks(items, partial(_index_items, min_match), schema), "items"
    )
    item_seeds = materialize(_build_item_seeds(items, min_match, min_coverage), "seeds")

    doc_seeds = materialize(
        _build_document_seeds(texts, item_seeds, min_match), "seed-hits"
    )
    pairs = (
        lookup_join(doc_seeds, item_seeds, "seed", "inner")
        .groupBy("doc_id", "item", "needed")
        .agg(F.sum("uses").alias("shared"))
        .filter("shared >= needed")
        .select("doc_id", "item")
    )
    candidates = (
        lookup_join(materialize(pairs, "pairs"), items.drop("seeds"), "item", "inner")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "words")).alias("items"))
    )
    schema = (
        "doc_id long, contaminated boolean, matches array<struct<item_id: long, coverage: double, "
        "spans: array<struct<start: long, end: long>>>>"
    )
    return map_blocks(
        join_on_doc_id(texts, candidates),
        partial(_match_by_tiling, min_match, min_coverage),
        schema,
    )


def _index_items(min_match: int, block: pa.RecordBatch) -> dict:
    words = split_words(block["text"], is_alphanumeric)
    seeds, bounds = hash_shingles(words.hashes, words.bounds, min_match)
    return {
        "item": block["item"],
        "item_id": block["item_id"],
        "words": to_binary_array(words.hashes, words.bounds),
        "seeds": to_list_array(seeds.view(np.int64), bounds),
    }


def _build_item_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each item's join seeds, their counts (``uses``) and the total ``needed`` to match.

    Tiles covering n words contain at least n / ``min_match`` seeds. An item's most common seeds can
    therefore be pruned without losing matches, as long as their total count is below that bound.
    """
    min_seeds = F.ceil(F.length("words") / 8 * min_coverage / min_match - 1e-9).alias(
        "least"
    )
    item_seeds = items.select("item", min_seeds, F.explode("seeds").alias("seed"))
    item_seeds = materialize(
        item_seeds.groupBy(item_seeds.columns).agg(F.count("*").alias("uses")), "seeds"
    )
    common_seeds = item_seeds.groupBy("seed").agg(F.count("*").alias("items"))
    common_seeds = materialize(
        common_seeds.filter(F.col("items") > _COMMON_PHRASE_ITEM_THRESHOLD),
        "stock-phrases",
    )

    item_window = Window.partitionBy("item")
    running_total = F.sum("uses").over(
        item_window.orderBy(F.desc_nulls_last("items"), "seed")
    )
    is_prunable = F.isnotnull("items") & (running_total < F.col("least"))
    pruned_count = F.when(is_prunable, F.col("uses")).otherwise(0)
    flagged_seeds = lookup_join(item_seeds, common_seeds, "seed").withColumn(
        "spare", pruned_count
    )
    required_count = (F.col("least") - F.sum("spare").over(item_window)).alias("needed")
    return (
        flagged_seeds.select("seed", "item", "uses", "spare", required_count)
        .filter("spare = 0")
        .drop("spare")
    )


def _build_document_seeds(
    texts: DataFrame, item_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Return each document's distinct seeds that pass a blocked Bloom filter of the item seeds."""
    num_slots = min(1 << (16 * item_seeds.count()).bit_length(), _MAX_FILTER_SLOTS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    slot_masks = item_seeds.groupBy(F.col("seed").bitwiseAND(num_slots - 1)).agg(
        F.bit_or(F.expr(mask_sql))
    )
    slot_indices, masks = (column.to_numpy() for column in slot_masks.toArrow().columns)
    bloom = np.zeros(num_slots, np.int64)
    bloom[slot_indices] = masks
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom)

    def probe_seeds(block: pa.RecordBatch) -> dict:
        words = split_words(block["text"], is_alphanumeric)
        hashes, bounds = hash_shingles(words.hashes, words.bounds, min_match)
        seeds = hashes.view(np.int64)
        doc_indices = sequence_indices(bounds)
        for shift in _FILTER_SHIFTS:
            is_hit = (
                bloom_broadcast.value.take(seeds & (num_slots - 1))
                >> (seeds >> shift & 63)
                & 1
                == 1
            )
            seeds = seeds[is_hit]
            doc_indices = doc_indices[is_hit]
        doc_indices, seeds = np.unique(np.stack([doc_indices, seeds]), axis=1)
        return {"doc_id": block["doc_id"].take(doc_indices), "seed": seeds}

    return map_blocks(texts, probe_seeds, "doc_id long, seed long")


def _match_by_tiling(
    min_match: int, min_coverage: float, block: pa.RecordBatch
) -> dict:
    candidates = block.filter(block["items"].is_valid())
    all_words = split_words(candidates["text"], is_alphanumeric)
    matches_by_doc = {}
    for index, (doc_id, items) in enumerate(iter_rows(candidates, "doc_id", "items")):
        words, matches = all_words.of_text(index), []
        for item in items:
            pattern = np.frombuffer(item["words"], np.uint64)
            tiles = greedy_string_tiling(pattern, words.hashes, min_match)
            coverage = sum(tile.length for tile in tiles) / len(pattern)
            if coverage >= min_coverage:
                spans = [
                    (words.starts[start], words.ends[start + length - 1])
                    for _, start, length in tiles
                ]
                matches.append((item["item_id"], coverage, sorted(spans)))
        matches_by_doc[doc_id] = sorted(matches, key=lambda match: (-match[1], match))
    matches = [matches_by_doc.get(doc_id, []) for doc_id in block["doc_id"].to_pylist()]
    return {
        "doc_id": block["doc_id"],
        "contaminated": list(map(bool, matches)),
        "matches": matches,
    }
