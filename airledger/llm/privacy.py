"""Redact personal data (PII) and the terms from which it could be inferred.

Based on Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization".
The protected entities are the direct identifiers and any words specified by the caller. A term's
*disclosure* of an entity is their pointwise mutual information divided by the entity's information
content, both computed from corpus-wide document frequencies. It is 0 for a term that is independent
of the entity, and 1 for a term that never occurs without it.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    coverage_counts,
    splitmix64,
    sequence_indices,
    run_start_mask,
)
from airledger.llm.blocks import iter_blocks, map_blocks, map_partitions, iter_rows
from airledger.llm.corpus import join_on_doc_id, select_texts
from airledger.llm.identifiers import Identifier, find_identifiers
from airledger.llm.words import Words, is_alphanumeric, split_words
from airledger.operators.joins import lookup_join
from airledger.scratch import materialize

_MAX_BUFFERED_TERMS = 2_000_000


@dataclass(frozen=True)
class PrivacySettings:
    """Protected words and disclosure thresholds for redaction.

    Attributes:
        protected_words: single words, such as surnames, to protect like identifiers.
        min_documents: minimum number of documents containing both a term and an entity. A single
            co-occurrence is not enough, as every rare word would then disclose all the entities in
            its document.
        generalise_from: minimum disclosure at which a term is replaced by a broader one.
        remove_from: minimum disclosure at which a term is removed instead.
        broader_terms: replacements keyed by lower-cased term. Other terms are replaced by a
            placeholder for their word class.
    """

    protected_words: tuple[str, ...] = ()
    min_documents: int = 2
    generalise_from: float = 0.9
    remove_from: float = 0.99
    broader_terms: Mapping[str, str] = field(default_factory=dict)


DEFAULT_PRIVACY_SETTINGS = PrivacySettings()


class _Mentions(NamedTuple):
    """The entities and words in one ``row`` of a block, with a mask of the non-entity words."""

    row: int
    entities: list[Identifier]
    words: Words
    is_term: np.ndarray


def sanitise(
    docs: DataFrame, settings: PrivacySettings = DEFAULT_PRIVACY_SETTINGS
) -> DataFrame:
    """Return each document's sanitised ``text`` and the ``spans`` replaced in the original.

    A span has a ``kind``, and a ``start`` and ``end`` in code points. Spans are sorted by kind in
    the order email, ip, card, phone, name (a protected word) and term, and then by start. A term
    that discloses an entity is replaced throughout every document containing both. Documents
    without an entity, including null and empty ones, have no spans and keep their text.
    Rows with a null id are dropped, and rows that share an id are deduplicated to the greatest
    text. Other columns are ignored, long texts are not truncated, and empty input returns no rows.
    """
    texts = select_texts(docs)
    cooccurrences = materialize(_find_cooccurrences(texts, settings), "meetings")
    scores = _compute_disclosure_scores(cooccurrences, settings.min_documents)
    scores = scores.filter(F.col("disclosure") >= settings.generalise_from)
    risks = (
        lookup_join(
            cooccurrences,
            materialize(scores, "disclosures"),
            ["entity", "term"],
            "inner",
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("disclosure", "term")).alias("risks"))
    )
    schema = "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>"
    return map_blocks(
        join_on_doc_id(texts, risks), partial(_redact_block, settings), schema
    )


def _find_frequent_entities(texts: DataFrame, settings: PrivacySettings) -> DataFrame:
    """Return each document's ``entities`` that occur in at least ``min_documents`` documents.

    Entities that occur in exactly the same documents are disclosed by the same terms, so only one
    representative is kept.
    """
    mentions = map_blocks(
        texts, partial(_extract_entity_keys, settings), "doc_id long, entity long"
    )
    mentions = materialize(mentions, "mentions")
    counts = (
        mentions.groupBy("entity")
        .agg(
            F.count("*").alias("of_entity"),
            F.bit_xor(F.xxhash64("doc_id")).alias("holders"),
        )
        .filter(F.col("of_entity") >= settings.min_documents)
        .groupBy("of_entity", "holders")
        .agg(F.min("entity").alias("entity"))
    )
    information = F.log(texts.count() / F.col("of_entity")).alias("information")
    # A more frequent term cannot reach the threshold, even if it is in all the entity's documents.
    max_doc_freq = (
        F.col("of_entity") * F.exp((1 - settings.generalise_from) * information) + 0.5
    )
    entity = F.struct("entity", information, max_doc_freq.alias("limit"))
    return (
        lookup_join(mentions, materialize(counts, "document-counts"), "entity", "inner")
        .groupBy("doc_id")
        .agg(F.collect_list(entity).alias("entities"))
    )


def _find_cooccurrences(texts: DataFrame, settings: PrivacySettings) -> DataFrame:
    """Pair each ``entity`` with each ``term`` in the same document rare enough to disclose it."""
    entities = materialize(_find_frequent_entities(texts, settings), "entities")
    entity_docs = join_on_doc_id(texts, entities.select("doc_id"), "inner")
    terms = map_blocks(entity_docs, _extract_terms, "doc_id long, terms array<long>")
    terms = materialize(
        terms.select("doc_id", F.explode("terms").alias("term")), "terms"
    )
    counts = (
        map_partitions(texts.select("text"), _count_terms, "term long, documents long")
        .groupBy("term")
        .agg(F.sum("documents").alias("of_term"))
        .filter(F.col("of_term") >= settings.min_documents)
    )
    rare_terms = F.filter("terms", lambda term: term["of_term"] <= F.col("held.limit"))
    return (
        lookup_join(terms, materialize(counts, "document-counts"), "term", "inner")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("term", "of_term")).alias("terms"))
        .join(entities, "doc_id")
        .select("doc_id", "terms", F.explode("entities").alias("held"))
        .select("doc_id", "held.entity", "held.information", F.inline(rare_terms))
    )


def _compute_disclosure_scores(
    cooccurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Compute ``disclosure`` for each entity-term pair in at least ``min_documents`` documents."""
    pairs = cooccurrences.groupBy("entity", "term", "information", "of_term").count()
    mutual_information = F.col("information") + F.log(F.col("count") / F.col("of_term"))
    disclosure = F.try_divide(mutual_information, "information").alias("disclosure")
    return pairs.filter(F.col("count") >= min_documents).select(
        "entity", "term", disclosure
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Pre-aggregate document frequencies so that a task emits a frequent term only a few times."""

    def aggregate_counts(buffer: list[np.ndarray]) -> dict:
        terms, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return {"term": terms.view(np.int64), "documents": counts}

    buffer = []
    for block in iter_blocks(batches):
        words = split_words(block["text"], is_alphanumeric)
        doc_term_keys = words.hashes + splitmix64(sequence_indices(words.bounds))
        order = np.argsort(doc_term_keys)
        buffer.append(words.hashes[order[run_start_mask(doc_term_keys[order])]])
        if sum(map(len, buffer)) >= _MAX_BUFFERED_TERMS:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _iter_mentions(texts: pa.Array, settings: PrivacySettings) -> Iterator[_Mentions]:
    protected_hashes = split_words(
        pa.array(settings.protected_words, pa.string()), is_alphanumeric
    ).hashes
    is_candidate = pc.match_substring_regex(
        texts, "." if len(protected_hashes) else "[0-9@]"
    )
    rows = pc.indices_nonzero(is_candidate)
    candidates = texts.take(rows)
    all_words = split_words(candidates, is_alphanumeric)
    is_protected = np.split(
        np.isin(all_words.hashes, protected_hashes), all_words.bounds[1:-1]
    )
    for i, (row, text) in enumerate(zip(rows.to_pylist(), candidates.to_pylist())):
        words, is_name = all_words.of_text(i), is_protected[i]
        entities = find_identifiers(text) + [
            Identifier("name", start, end, text[start:end].lower())
            for start, end in zip(
                words.starts[is_name].tolist(), words.ends[is_name].tolist()
            )
        ]
        if entities:
            is_term = (
                coverage_counts(*_get_word_ranges(entities, words), len(words.hashes))
                == 0
            )
            yield _Mentions(row, entities, words, is_term)


def _get_word_ranges(
    entities: list[Identifier], words: Words
) -> tuple[np.ndarray, np.ndarray]:
    _, starts, ends, _ = zip(*entities)
    return np.searchsorted(words.ends, starts, "right"), np.searchsorted(
        words.starts, ends
    )


def _extract_entity_keys(
    settings: PrivacySettings, block: pa.RecordBatch
) -> list[tuple]:
    """Return one (doc_id, entity hash) row per distinct entity in each document."""
    doc_ids = block["doc_id"].to_pylist()
    return [
        (doc_ids[row], xxhash.xxh3_64_intdigest(key.encode()) >> 1)
        for row, entities, _, _ in _iter_mentions(block["text"], settings)
        for key in sorted({f"{entity.kind}:{entity.value}" for entity in entities})
    ]


def _extract_terms(block: pa.RecordBatch) -> list[tuple]:
    """Return the distinct word hashes of each document.

    Words within entities are included, as they are in the document frequencies.
    """
    doc_ids = block["doc_id"].to_pylist()
    words = split_words(block["text"], is_alphanumeric)
    terms_by_doc = np.split(words.hashes.view(np.int64), words.bounds[1:-1])
    return list(zip(doc_ids, map(np.unique, terms_by_doc)))


def _redact_block(settings: PrivacySettings, block: pa.RecordBatch) -> list[tuple]:
    rows = [(doc_id, text, []) for doc_id, text in iter_rows(block, "doc_id", "text")]
    risks_by_row = block["risks"].to_pylist()
    for row, entities, words, is_term in _iter_mentions(block["text"], settings):
        doc_id, text, _ = rows[row]
        spans = [entity[:3] for entity in entities]
        edits = [(start, end, f"[{kind.upper()}]") for kind, start, end in spans]
        if risks_by_row[row]:
            max_scores = dict(
                sorted((risk["term"], risk["disclosure"]) for risk in risks_by_row[row])
            )
            terms = words.hashes.view(np.int64)
            for i in np.flatnonzero(is_term & np.isin(terms, list(max_scores))):
                start, end = int(words.starts[i]), int(words.ends[i])
                spans.append(("term", start, end))
                edits.append(
                    (
                        start,
                        end,
                        _get_replacement(
                            text[start:end], max_scores[terms[i]], settings
                        ),
                    )
                )
        rows[row] = doc_id, _apply_edits(edits, text), spans
    return rows


def _get_replacement(term: str, disclosure: float, settings: PrivacySettings) -> str:
    if disclosure >= settings.remove_from:
        return ""
    word_class = (
        "[NUMBER]" if term.isdigit() else "[NAME]" if term.istitle() else "[WORD]"
    )
    return settings.broader_terms.get(term.lower(), word_class)


def _apply_edits(edits: list[tuple[int, int, str]], text: str) -> str:
    """Apply the edits to ``text``. Overlapping edits are merged and use the first replacement."""
    pieces, cursor = [], 0
    for start, end, replacement in sorted(edits):
        if start >= cursor:
            pieces += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*pieces, text[cursor:]])
