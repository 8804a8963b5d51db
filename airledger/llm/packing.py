"""Pack documents into training sequences along a space-filling curve.

Each document's bag of tokens is projected to a few dimensions by hashing. Documents are range-sorted
by that point's Hilbert key, concatenated and split into sequences, so that related documents share
a context window and only the final sequence needs padding.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    sequence_indices,
    concat_ranges,
    normalize_rows,
)
from airledger.llm.blocks import (
    to_binary_array,
    iter_blocks,
    map_blocks,
    map_partitions,
    flatten_binary_column,
)
from airledger.llm.corpus import select_texts
from airledger.llm.hilbert import hilbert_keys
from airledger.llm.token_ids import TokenEncoder
from airledger.operators.ordered import add_global_aggregates, sum_before
from airledger.scratch import materialize

_TOKENIZED_BYTES = 5 * 2**20
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, curve_key long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
) -> DataFrame:
    """Return one row per document piece, with token ``ids`` encoded as little-endian uint32.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and is
    placed at ``offset`` in sequence ``sequence_id``. Every document ends with ``end_id``, which is
    the only token for a null or empty text. Long documents span as many sequences as needed. Ties
    on ``curve_key`` are broken by ``doc_id``.
    Rows with a null id are dropped, duplicate ids keep their maximum text, and other columns are
    ignored. Long texts are not truncated, and empty input returns no rows.

    Only keys and lengths are sorted. Token ids are shuffled once, by document.

    Args:
        tokenizer_path: path on the driver to a JSON file for the ``tokenizers`` library.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    driver_encoder = TokenEncoder(tokenizer_json)
    if not 0 <= end_id < driver_encoder.vocabulary_size:
        raise ValueError(f"The tokenizer has no id {end_id}")
    dtype = driver_encoder.dtype
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast({"json": tokenizer_json})

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = TokenEncoder(tokenizer_bc.value["json"])
        encoder = tokenizer_bc.value["encoder"]
        projections = build_token_projections(encoder.vocabulary_size, dimensions)
        for block in iter_blocks(batches, block_bytes=_TOKENIZED_BYTES):
            ids, offsets = encoder.encode(block["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield {
                "doc_id": block["doc_id"],
                "curve_key": compute_hilbert_keys(ids, offsets, projections),
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }

    def split_block(block: pa.RecordBatch) -> dict:
        return _split_into_pieces(block, dtype, sequence_length)

    schema = "doc_id long, curve_key long, doc_tokens long, ids binary"
    tokens = materialize(
        map_partitions(select_texts(docs), tokenize, schema), "tokens", bulky=True
    )
    global_offsets = add_global_aggregates(
        tokens.drop("ids"), ["curve_key", "doc_id"], {"place": sum_before("doc_tokens")}
    )
    with_offsets = tokens.select("doc_id", "ids").join(
        global_offsets.drop("doc_tokens"), "doc_id"
    )
    return map_blocks(with_offsets, split_block, _PIECE_SCHEMA, sized_by="ids")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def build_token_projections(vocabulary_size: int, dimensions: int) -> np.ndarray:
    """Build a hash-based random projection matrix for tokens. Integers keep the sums exact."""
    hashes = [
        splitmix64(np.arange(vocabulary_size), seed) for seed in range(dimensions)
    ]
    return (np.array(hashes) % 255).astype(np.int64) - 127


def compute_hilbert_keys(
    ids: np.ndarray, offsets: np.ndarray, projections: np.ndarray
) -> np.ndarray:
    """Return the Hilbert key of each non-empty document's normalized sum of token vectors."""
    sums = np.stack(
        [np.add.reduceat(axis.take(ids), offsets[:-1]) for axis in projections], axis=1
    )
    bits = min(63 // len(projections), 31)
    cells = np.minimum((normalize_rows(sums) + 1) * 2 ** (bits - 1), 2**bits - 1)
    return hilbert_keys(cells, bits)


def _split_into_pieces(
    block: pa.RecordBatch, dtype: np.dtype, sequence_length: int
) -> dict:
    ids, offsets = flatten_binary_column(block["ids"], dtype)
    global_offsets = block["place"].to_numpy()
    sizes = np.diff(offsets)
    first_sequence_ids = global_offsets // sequence_length
    counts = (global_offsets + sizes - 1) // sequence_length - first_sequence_ids + 1
    doc_idx = sequence_indices(lengths_to_offsets(counts))
    sequence_ids = concat_ranges(first_sequence_ids, counts)
    starts = np.maximum(sequence_ids * sequence_length, global_offsets[doc_idx])
    ends = np.minimum(
        (sequence_ids + 1) * sequence_length, (global_offsets + sizes)[doc_idx]
    )
    return {
        "doc_id": block["doc_id"].take(doc_idx),
        "start": starts - global_offsets[doc_idx],
        "length": ends - starts,
        "ids": to_binary_array(ids.astype("<u4"), lengths_to_offsets(ends - starts)),
        "doc_tokens": sizes[doc_idx],
        "sequence_id": sequence_ids,
        "offset": starts - sequence_ids * sequence_length,
        "curve_key": block["curve_key"].take(doc_idx),
    }
