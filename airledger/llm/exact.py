"""Exact deduplication using Patricia tries, partitioned by length and content hash.

Hashes are used only for partitioning. Texts are compared byte for byte.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.blocks import iter_blocks, map_partitions, iter_rows
from airledger.llm.corpus import get_shuffle_partitions, select_texts
from airledger.llm.patricia import DocumentRef, PatriciaTrie, Terminal
from airledger.operators.frames import union_all
from airledger.scratch import materialize

ASCII_WHITESPACE = b" \t\n\x0b\x0c\r"

# A row is unresolved if it has content, and resolved if it has a digest. A row with neither is a
# map-side duplicate that inherits the result of the document in its owner column.
_STATE_SCHEMA = "doc_id long, rank long, copies long, content binary, owner long, text_sha256 string"
_COMBINER_MAX_BYTES = 8 * 2**20
_TEXTS_PER_BATCH = 256


def find_exact_duplicates(
    docs: DataFrame,
    *,
    ignored: bytes = b"",
    rank: Column | None = None,
    trie_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Return each document's ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Duplicates are first combined map-side, so even a text that makes up a third of the corpus is
    shuffled once per task. A trie that exceeds ``trie_bytes`` spills subtrees to shared scratch
    storage, to be resolved in later passes. Null and empty texts form one group.
    Documents with a null id are dropped, and duplicate ids keep the maximum text. Extra columns are
    ignored, long texts are not truncated, and empty input returns no rows.

    Args:
        ignored: ASCII characters to remove before comparing and hashing.
        rank: an integer expression over ``doc_id`` and ``text``. The duplicate with the lowest rank
            is kept, treating null as 0 and breaking ties by smallest ``doc_id``.
    """
    rank = F.coalesce(F.lit(rank).cast("long"), F.lit(0))
    ranked = select_texts(docs).select(
        "doc_id", rank.alias("rank"), F.col("text").cast("binary")
    )
    # Sort so that a retried task produces the same output as the lost attempt.
    ranked = ranked.sortWithinPartitions("doc_id")
    pending = map_partitions(
        ranked, partial(_combine_partition, ignored), _STATE_SCHEMA
    )

    is_unresolved = F.isnotnull("content")
    partition_key = F.when(is_unresolved, F.xxhash64("content")).otherwise(
        F.col("doc_id")
    )
    pass_results = []
    num_partitions = get_shuffle_partitions(docs)
    while num_partitions:
        partitioned = pending.repartition(
            num_partitions, F.length("content"), partition_key
        )
        state = materialize(
            map_partitions(
                partitioned, partial(_resolve_partition, trie_bytes), _STATE_SCHEMA
            ),
            "owners",
        )
        pass_results.append(state.filter(~is_unresolved))
        pending = state.filter(is_unresolved)
        spilled_bytes = pending.agg(F.sum(F.length("content") + 512)).first()[0] or 0
        num_partitions = math.ceil(2 * spilled_bytes / trie_bytes)

    rows = union_all(pass_results)
    resolved = rows.filter(F.isnotnull("text_sha256")).selectExpr(
        "doc_id", "owner AS keep_id", "copies AS group_size", "text_sha256"
    )
    # Each owner's duplicates come from a single task, so this join has no hot keys.
    duplicates = rows.filter(F.isnull("text_sha256")).select("doc_id", "owner")
    duplicates = duplicates.join(
        resolved.withColumnRenamed("doc_id", "owner"), "owner"
    ).drop("owner")
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    all_docs = resolved.unionByName(duplicates)
    return all_docs.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def _to_unresolved_row(content: bytes, ref: DocumentRef) -> tuple:
    return ref.doc_id, ref.rank, ref.copies, content, None, None


def _combine_partition(
    ignored: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Combine duplicates map-side, emitting each unresolved row followed by its duplicates.

    When the trie is full, all but its most frequent texts are flushed.
    """
    trie = PatriciaTrie()
    for block in iter_blocks(batches):
        for doc_id, rank, text in iter_rows(block, "doc_id", "rank", "text"):
            trie.insert(text.translate(None, ignored), DocumentRef(rank, doc_id, 1))
        if trie.size > _COMBINER_MAX_BYTES:
            terminals = sorted(
                trie.terminals(), key=lambda terminal: len(terminal.claims)
            )
            trie = PatriciaTrie()
            while (
                terminals
                and len(terminals[-1].claims) > 1
                and 2 * trie.size < _COMBINER_MAX_BYTES
            ):
                content, _, refs = terminals.pop()
                for ref in refs:
                    trie.insert(content, ref)
            yield from batched(_iter_combined_rows(terminals), _TEXTS_PER_BATCH)
    yield from batched(_iter_combined_rows(trie.terminals()), _TEXTS_PER_BATCH)


def _iter_combined_rows(terminals: Iterable[Terminal]) -> Iterator[tuple]:
    for content, owner, refs in terminals:
        yield _to_unresolved_row(content, owner._replace(copies=len(refs)))
        duplicate_ids = (ref.doc_id for ref in refs if ref != owner)
        yield from (
            (doc_id, None, None, None, owner.doc_id, None) for doc_id in duplicate_ids
        )


def _resolve_partition(
    trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    """Resolve a partition's duplicate groups. Rows in spilled subtrees are emitted unresolved."""
    trie = PatriciaTrie()
    for block in iter_blocks(batches, "content"):
        passthrough_rows = []
        for row in iter_rows(block, *block.schema.names):
            doc_id, rank, copies, content, _, _ = row
            if content is None or not trie.insert(
                content, DocumentRef(rank, doc_id, copies)
            ):
                passthrough_rows.append(row)
        yield passthrough_rows
        while trie.size > trie_bytes and (subtree := trie.spill()):
            spilled = (
                _to_unresolved_row(terminal.content, ref)
                for terminal in subtree
                for ref in terminal.claims
            )
            yield from batched(spilled, _TEXTS_PER_BATCH)
    yield from batched(_iter_resolved_rows(trie), 10_000)


def _iter_resolved_rows(trie: PatriciaTrie) -> Iterator[tuple]:
    for content, owner, refs in trie.terminals():
        group_size = sum(ref.copies for ref in refs)
        digest = hashlib.sha256(content).hexdigest()
        for ref in refs:
            yield ref.doc_id, None, group_size, None, owner.doc_id, digest
