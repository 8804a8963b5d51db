"""Near-duplicate documents by Order MinHash and banded alignment.

Documents with an equal sketch form a bucket. Classes are joined only by pairs that align well, and
every such pair that shares a bucket ends up in one class, but those pairs are never listed:

1. Documents with the same words are combined into one.
2. Every member of a bucket is aligned with the bucket's most central member. That settles the
   buckets whose other members end up in one class, however many they are.
3. In the other buckets, a document stays in question only if enough of its shingles occur outside
   its class. That clears documents which merely share boilerplate.
4. What is left is compared class against class, in tiles of a bounded size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.arrays import lengths_to_offsets, sequence_indices, concat_ranges
from airledger.llm.blocks import (
    to_binary_array,
    to_list_array,
    map_blocks,
    flatten_binary_column,
)
from airledger.llm.corpus import join_on_doc_id, select_texts
from airledger.llm.order_minhash import (
    NearDuplicateSettings,
    are_near_duplicates,
    label_occurrences,
    sketch_keys,
)
from airledger.llm.words import hash_shingles, split_words
from airledger.operators.graph import connected_components
from airledger.operators.joins import (
    lookup_join,
    materialize_for_size_stats,
    salted_join,
)
from airledger.operators.skew import can_broadcast, hot_keys
from airledger.scratch import materialize

DEFAULT_NEAR_DUPLICATE_SETTINGS = NearDuplicateSettings()

# One side of a tile has about this many shingles, with short documents counted as longer ones.
_TILE_SHINGLES = 400_000
_MIN_DOCUMENT_SHINGLES = 2_000


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_NEAR_DUPLICATE_SETTINGS
) -> DataFrame:
    """Each document's ``class_id``, the smallest ``doc_id`` of its class, and if it is ``kept``.

    Words are split at white space and compared in lower case. Texts too short for a sketch only
    match texts with the same words, so null, empty and blank texts form one class.
    Rows without an id are left out, rows that share one count once with their greatest text, other
    columns are ignored, long texts are read whole, and an empty table gives no rows.
    """
    texts = select_texts(docs)
    schema = "doc_id long, digest binary, size int, buckets array<long>"
    sketches = materialize(
        map_blocks(texts, partial(_compute_sketches, settings), schema), "sketches"
    )
    copies = materialize(_find_exact_duplicates(sketches), "copies")
    members = materialize(
        _get_bucket_members(sketches.join(copies, "doc_id", "left_anti")), "buckets"
    )

    wanted = join_on_doc_id(texts, members.select("doc_id").distinct(), "left_semi")
    words = map_blocks(wanted, _encode_words, "doc_id long, words binary")
    words = materialize(words, "words", bulky=True)
    classes = _find_connected_components(
        _find_edges_to_centres(members, words, settings)
    )
    further_links = _find_edges_between_classes(members, classes, words, settings)
    if further_links is not None:
        merged = _find_connected_components(further_links)
        classes = materialize(
            _remap_class_ids(classes, merged).unionByName(merged), "classes"
        )

    everyone = sketches.select("doc_id").join(
        _remap_class_ids(copies, classes).unionByName(classes), "doc_id", "left"
    )
    class_id = F.coalesce("class_id", "doc_id")
    return everyone.select(
        "doc_id", class_id.alias("class_id"), F.isnull("class_id").alias("kept")
    )


def _encode_words(block: pa.RecordBatch) -> dict:
    words = split_words(block["text"])
    codes = to_binary_array(words.hashes.astype(np.uint32), words.bounds)
    return {"doc_id": block["doc_id"], "words": codes}


def _build_shingles(
    words: pa.Array, settings: NearDuplicateSettings
) -> tuple[np.ndarray, np.ndarray]:
    return hash_shingles(
        *flatten_binary_column(words, np.uint32), settings.shingle_words
    )


def _compute_sketches(settings: NearDuplicateSettings, block: pa.RecordBatch) -> dict:
    words = split_words(block["text"])
    kmers, bounds = hash_shingles(words.hashes, words.bounds, settings.shingle_words)
    sizes = np.diff(bounds)
    is_sketched = sizes >= settings.sketch_size
    sketched = kmers[np.repeat(is_sketched, sizes)]
    keys = sketch_keys(sketched, lengths_to_offsets(sizes[is_sketched]), settings)
    return {
        "doc_id": block["doc_id"],
        "digest": list(
            map(xxhash.xxh3_128_digest, np.split(words.hashes, words.bounds[1:-1]))
        ),
        "size": sizes,
        "buckets": to_list_array(
            keys.ravel(), lengths_to_offsets(is_sketched * settings.sketches)
        ),
    }


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """The documents with the same words as an earlier one, which is their ``class_id``."""
    first = F.min("doc_id").alias("class_id")
    groups = sketches.groupBy("digest").agg(first, F.count("*").alias("n"))
    firsts = materialize(groups.filter("n > 1").drop("n"), "first-copies")
    matched = lookup_join(
        sketches.select("doc_id", "digest"), firsts, "digest", "inner"
    )
    return matched.filter("doc_id > class_id").drop("digest")


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """The members of the buckets that have several, each with its bucket's ``centre``.

    The centre is the member that meets most documents in all its buckets. Among variants of one
    text that is the least altered, to which most of the others are similar.
    """
    entries = sketches.select("doc_id", "size", F.explode("buckets").alias("bucket"))
    entries = materialize(entries, "buckets")
    counts = (
        entries.groupBy("bucket")
        .agg((F.count("*") - 1).alias("others"))
        .filter("others > 0")
    )
    shared = lookup_join(
        entries, materialize(counts, "bucket-sizes"), "bucket", "inner"
    )
    meetings = F.sum("others").over(Window.partitionBy("doc_id"))
    shared = materialize(
        shared.withColumn("meetings", meetings).drop("others"), "buckets"
    )
    most_central = F.min(F.struct(-F.col("meetings"), "doc_id", "size")).alias("centre")
    centres = materialize(shared.groupBy("bucket").agg(most_central), "centres")
    return lookup_join(shared, centres, "bucket", "inner").selectExpr(
        "bucket",
        "doc_id",
        "size",
        "centre.doc_id AS centre",
        "centre.size AS centre_size",
    )


def _find_edges_to_centres(
    members: DataFrame, words: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    def align(block: pa.RecordBatch) -> dict:
        sides = (
            _build_shingles(block[name], settings) for name in ("words", "centre_words")
        )
        own, central = (np.split(kmers, bounds[1:-1]) for kmers, bounds in sides)
        linked = block.filter(
            [are_near_duplicates(*pair, settings) for pair in zip(own, central)]
        )
        return {"src": linked["doc_id"], "dst": linked["centre"]}

    length_ratio = F.least("size", "centre_size") / F.greatest("size", "centre_size")
    pairs = members.filter("doc_id != centre").filter(
        length_ratio >= settings.similarity - 1e-9
    )
    pairs = materialize(pairs.select("doc_id", "centre").distinct(), "pairs")
    with_centre = lookup_join(
        pairs, words.toDF("centre", "centre_words"), "centre", "inner"
    )
    return map_blocks(
        with_centre.join(words, "doc_id"), align, "src long, dst long", "words"
    )


def _find_connected_components(links: DataFrame) -> DataFrame:
    """The ``class_id`` of each linked document but the first of its class."""
    return connected_components(links).toDF("doc_id", "class_id")


def _remap_class_ids(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``rows`` with each ``class_id`` replaced by the class that it has joined, if any."""
    matched = lookup_join(rows, classes.toDF("class_id", "joined"), "class_id")
    return matched.select("doc_id", F.coalesce("joined", "class_id").alias("class_id"))


def _find_edges_between_classes(
    members: DataFrame,
    classes: DataFrame,
    words: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame | None:
    """The links that the centres did not find; None if there can be none."""
    others = members.filter("doc_id != centre").join(classes, "doc_id", "left")
    unsettled = _filter_multi_class_buckets(
        others.withColumn("class_id", F.coalesce("class_id", "doc_id"))
    )
    if unsettled.isEmpty():
        return None
    in_question = words.join(
        unsettled.select("doc_id", "class_id").distinct(), "doc_id"
    )
    in_question = _filter_by_shingle_overlap(in_question, settings)
    unsettled = _filter_multi_class_buckets(
        unsettled.join(in_question, "doc_id", "left_semi")
    )
    if unsettled.isEmpty():
        return None

    def link_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, settings)

    # The buckets of one centre mostly have the same members, who then travel once for them all.
    pooled = unsettled.selectExpr(
        "centre AS bucket", "doc_id", "size", "class_id"
    ).distinct()
    tiles = (
        _assign_tiles(pooled).join(words, "doc_id").groupBy("bucket", "row", "column")
    )
    return tiles.applyInArrow(link_tile, "src long, dst long")


def _filter_multi_class_buckets(members: DataFrame) -> DataFrame:
    members = materialize(members, "buckets")
    is_mixed = (F.min("class_id") < F.max("class_id")).alias("is_mixed")
    mixed = members.groupBy("bucket").agg(is_mixed).filter("is_mixed").select("bucket")
    kept = lookup_join(
        members, materialize(mixed, "mixed-buckets"), "bucket", "left_semi"
    )
    return materialize(kept, "buckets")


def _filter_by_shingle_overlap(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """The ids of the documents that share enough shingles with other classes to join one."""

    def list_shingles(block: pa.RecordBatch) -> dict:
        kmers, bounds = _build_shingles(block["words"], settings)
        labels = to_list_array(label_occurrences(kmers, bounds).view(np.int64), bounds)
        return {
            "doc_id": block["doc_id"],
            "class_id": block["class_id"],
            "shingles": labels,
        }

    schema = "doc_id long, class_id long, shingles array<long>"
    listed = materialize(
        map_blocks(docs, list_shingles, schema, "words"), "shingles", bulky=True
    )
    sized = listed.withColumn("size", F.size("shingles"))
    uses = sized.select(
        "doc_id", "class_id", "size", F.explode("shingles").alias("shingle")
    )
    is_shared = (F.min("class_id") < F.max("class_id")).alias("is_shared")
    repeated = (
        uses.groupBy("shingle").agg(is_shared, F.count("*").alias("n")).filter("n > 1")
    )
    repeated = materialize(repeated, "shingles")
    shared = materialize_for_size_stats(repeated.filter("is_shared").select("shingle"))
    hot = (
        None
        if can_broadcast(shared)
        else hot_keys(repeated, ["shingle"], weight=F.col("n"))
    )
    shared_uses = salted_join(uses, shared, ["shingle"], "left_semi", hot)
    counts = shared_uses.groupBy("doc_id", "size").count()
    is_enough = F.col("count") >= F.col("size") * settings.similarity - 1e-9
    return counts.filter(is_enough).select("doc_id")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Deal each bucket into tiles, where all its members meet those outside its largest class."""
    weight = F.greatest("size", F.lit(_MIN_DOCUMENT_SHINGLES)) / _TILE_SHINGLES
    shapes = (
        members.groupBy("bucket", "class_id")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max_by("class_id", F.struct("weight", "class_id")).alias("largest"),
            F.ceil(F.sum("weight") - F.max("weight")).alias("rows"),
            F.ceil(F.sum("weight")).alias("columns"),
        )
    )
    shaped = lookup_join(members, materialize(shapes, "tiles"), "bucket", "inner")

    def deal(side: DataFrame, is_probe: bool, own: str, other: str) -> DataFrame:
        return side.select(
            "bucket",
            "doc_id",
            "class_id",
            F.lit(is_probe).alias("is_probe"),
            F.pmod(F.xxhash64("doc_id"), F.col(f"{own}s")).alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other),
        )

    probes = deal(shaped.filter("class_id != largest"), True, "row", "column")
    return probes.unionByName(deal(shaped, False, "column", "row"))


def _find_tile_edges(tile: pa.Table, settings: NearDuplicateSettings) -> pa.Table:
    """One link for each two classes that a probe joins. Only overlapping documents are aligned."""
    kmers, bounds = _build_shingles(tile["words"].combine_chunks(), settings)
    labels = label_occurrences(kmers, bounds)
    doc_of = sequence_indices(bounds)
    sizes = np.diff(bounds)
    is_probe = tile["is_probe"].to_numpy()
    classes = tile["class_id"].to_numpy().copy()
    indexed = np.flatnonzero(~is_probe[doc_of])
    indexed = indexed[np.argsort(labels[indexed])]
    index = labels[indexed]
    holders = doc_of[indexed]
    texts = np.split(kmers, bounds[1:-1])

    links = {"src": [], "dst": []}
    for probe in np.flatnonzero(is_probe):
        own = labels[bounds[probe] : bounds[probe + 1]]
        starts = np.searchsorted(index, own)
        ends = np.searchsorted(index, own, "right")
        overlaps = np.bincount(
            holders[concat_ranges(starts, ends - starts)], minlength=len(sizes)
        )
        needed = settings.similarity * np.maximum(sizes, sizes[probe]) - 1e-9
        for other in np.flatnonzero((overlaps >= needed) & (classes != classes[probe])):
            src = int(classes[probe])
            dst = int(classes[other])
            if src != dst and are_near_duplicates(texts[probe], texts[other], settings):
                links["src"].append(src)
                links["dst"].append(dst)
                classes[classes == src] = dst
    return pa.table({name: pa.array(ids, pa.int64()) for name, ids in links.items()})
