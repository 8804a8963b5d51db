"""Tests for suffix arrays and byte-level substring deduplication against brute-force window counts."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from airledger.llm.repeats import remove_repeated_substrings
from airledger.llm.suffix_array import SuffixArray
from tests.llm.corpora import (
    collect_by_id,
    create_documents,
    random_text,
    with_edge_case_texts,
)


def expected_rows(texts, length: int, keep_first: bool) -> dict[int, dict]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows = {
        doc_id: [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        for doc_id, data in encoded.items()
    }
    counts = Counter(w for doc_windows in windows.values() for w in doc_windows)
    seen = set()
    rows = {}
    for doc_id, data in encoded.items():
        removed = set()
        for start, window in enumerate(windows[doc_id]):
            if window in seen if keep_first else counts[window] > 1:
                removed.update(range(start, start + length))
            seen.add(window)
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        rows[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": [{"start": start, "end": end} for start, end in zip(starts, ends)],
            "kept": bytes(byte for pos, byte in enumerate(data) if pos not in removed),
        }
    return rows


@pytest.mark.parametrize("depth", [1, 2, 7, 16, 21])
@pytest.mark.parametrize("alphabet", [b"a", b"\x00\xff", b"abcd"])
def test_suffix_order_and_longest_factors_match_brute_force(alphabet, depth):
    rng = random.Random(depth)
    data = bytes(rng.choices(alphabet, k=150))
    starts = sorted(rng.sample(range(len(data) - depth + 1), 100))
    prefixes = [data[start : start + depth] for start in starts]
    suffix_array = SuffixArray(np.frombuffer(data, np.uint8), np.array(starts), depth)

    def max_lcp_length(index: int, others: list[bytes]) -> int:
        common_prefixes = (
            os.path.commonprefix([prefixes[index], other]) for other in others
        )
        return max(map(len, common_prefixes), default=0)

    assert suffix_array.suffixes.tolist() == [
        start for _, start in sorted(zip(prefixes, starts))
    ]
    previous_factors = suffix_array.longest_previous_factors()
    next_factors = suffix_array.longest_next_factors()
    assert previous_factors.tolist() == [
        max_lcp_length(n, prefixes[:n]) for n in range(100)
    ]
    assert next_factors.tolist() == [
        max_lcp_length(n, prefixes[n + 1 :]) for n in range(100)
    ]


@pytest.mark.parametrize(
    ("length", "keep_first", "max_segments"),
    [(400, False, 1_000), (30, True, 4), (30, False, 4)],
)
def test_substring_removal_matches_brute_force(
    spark, as_if_large, length, keep_first, max_segments
):
    rng = random.Random(length)
    shared = random_text(rng, length, "abc")[:length]
    article = random_text(rng, length)
    texts = with_edge_case_texts(
        [
            *(f"<{shared}>", f"[{shared}]", f"({shared[1:]})", shared[: length // 2]),
            shared[length // 2 :],
            *[article] * 9,
            *(
                f"{n}{article[n * 7 : n * 9 + 2 * length]}{random_text(rng, 5)}"
                for n in range(20)
            ),
            *(
                "x" * length,
                "y" * (length + 1),
                "é日" * length,
                random_text(rng, length // 3) * 2,
            ),
            *(
                "".join(rng.choices("01", weights=(9, 1), k=4 * length))
                for _ in range(5)
            ),
        ]
    )
    actual = remove_repeated_substrings(
        create_documents(spark, texts),
        min_length=length,
        keep_first=keep_first,
        max_segments=max_segments,
    )
    assert collect_by_id(actual) == expected_rows(texts, length, keep_first)
