"""Span removal for strings and byte strings."""

from collections.abc import Iterator

import pyarrow as pa

from airledger.llm.arrays import merge_intervals

SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_spans[Text: (str, bytes)](
    texts: list[Text], span_lists: pa.ListArray
) -> Iterator[tuple[Text, list[tuple[int, int]]]]:
    """Yield each text with its spans removed, along with the merged spans."""
    for text, spans in zip(texts, span_lists):
        if not spans.is_valid:
            yield text, []
            continue
        merged = merge_intervals(
            *(field.to_numpy() for field in spans.values.flatten())
        )
        starts, ends = (endpoints.tolist() for endpoints in merged)
        remaining = (
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        yield text[:0].join(remaining), list(zip(starts, ends))
