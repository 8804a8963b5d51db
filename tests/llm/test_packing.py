"""Tests for Hilbert curve keys, token encoding and the sequence packing round trip."""

import random
from itertools import groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airledger.llm import token_ids
from airledger.llm.hilbert import hilbert_keys
from airledger.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    collect_by_id,
    create_documents,
    random_words,
    with_edge_case_texts,
)
from tests.support import collect_records

# Fragments whose boundaries exercise edge cases in a tokenizer's splitting rules.
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x85",
    "\x1f",
    "\x00",
    "e\u0301",
]
FRAGMENTS += [
    ".",
    ",",
    "...",
    "'s",
    "'",
    "word",
    "é",
    "×",
    "日本",
    "😀",
    "12",
    "<|endoftext|>",
    "@",
]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(tokenizer_path, monkeypatch, name):
    monkeypatch.setattr(token_ids, "_REMEMBERED_BYTES", 20_000)
    tokenizer_json = Path(tokenizer_path).with_name(name).read_text(encoding="utf-8")
    encoder = token_ids.TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    for fragment_limit in (1, 30, 30, 30):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))
            for _ in range(400)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_packing_fills_sequences_groups_topics_and_round_trips_documents(
    spark, as_if_large, tokenizer_path
):
    rng = random.Random(2)
    topics = [random_words(rng, 4) for _ in range(4)]
    articles = [" ".join(rng.choices(topics[i % 4], k=300)) for i in range(80)]
    texts = with_edge_case_texts([*articles, *["same"] * 40])
    packed = pack_documents(
        create_documents(spark, texts), tokenizer_path, end_id=1, sequence_length=512
    )
    chunks = sorted(
        collect_records(packed),
        key=lambda chunk: (chunk["sequence_id"], chunk["offset"]),
    )
    sequences = collect_by_id(assemble_sequences(packed), "sequence_id")

    assert list(sequences) == list(range(len(sequences)))
    assert {len(row["ids"]) for row in list(sequences.values())[:-1]} == {4 * 512}
    restored = {doc_id: [] for doc_id in texts}
    for chunk in chunks:
        sequence = sequences[chunk["sequence_id"]]
        doc_tokens = restored[chunk["doc_id"]]
        assert (chunk["doc_id"], chunk["offset"]) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )
        assert chunk["start"] == len(doc_tokens)
        doc_tokens.extend(
            np.frombuffer(sequence["ids"], "<u4", chunk["length"], 4 * chunk["offset"])
        )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert restored == {
        doc_id: [*tokenizer.encode(text or "").ids, 1] for doc_id, text in texts.items()
    }
    assert all(
        chunk["doc_tokens"] == len(restored[chunk["doc_id"]]) for chunk in chunks
    )

    sort_keys = [(chunk["curve_key"], chunk["doc_id"]) for chunk in chunks]
    assert sort_keys == sorted(sort_keys)
    # In a random order the topic would change about 60 times.
    assert (
        len(list(groupby(doc_id % 4 for _, doc_id in sort_keys if 0 <= doc_id < 80)))
        <= 15
    )


def test_end_id_must_be_in_the_vocabulary(spark, tokenizer_path):
    with pytest.raises(ValueError, match="no id 70000"):
        pack_documents(create_documents(spark, {}), tokenizer_path, end_id=70_000)
