"""Tests for the queries and pipeline on the sample corpus, synthetic cases and empty tables."""

import hashlib
import html
import random
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airledger.llm import queries
from airledger.llm.__main__ import main
from airledger.llm.duckdb_sql import EXACT_COPY_GROUPS
from airledger.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from airledger.llm.queries import read_table
from airledger.scratch import materialize
from tests.llm.corpora import (
    collect_by_id,
    create_documents,
    random_text,
    values,
    with_edge_case_texts,
)
from tests.llm.test_repeats import expected_rows
from tests.support import assert_matches_sql, collect_column, collect_records


@pytest.fixture(scope="module")
def texts(spark, sample):
    return values(read_table(spark, sample), "text")


def held_out_accuracy(rows: dict, labels: dict, prediction_col: str) -> float:
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows.items()
    )
    correct = [
        rows[doc_id][prediction_col] == label
        for doc_id, label in labels.items()
        if rows[doc_id]["held_out"]
    ]
    return sum(correct) / len(correct)


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    labels = values(read_table(spark, sample), "lang")
    assert (
        held_out_accuracy(
            collect_by_id(queries.language_id(spark, sample)), labels, "lang_pred"
        )
        > 0.99
    )


def test_quality_accuracy_on_held_out_documents(spark, sample):
    labels = values(read_table(spark, sample, "labels"), "quality")
    rows = collect_by_id(queries.quality_scores(spark, sample))
    assert held_out_accuracy(rows, labels, "predicted") > 0.97


def test_held_out_labels_do_not_leak_into_predictions(spark, sample, tmp_path):
    docs = read_table(spark, sample).filter("doc_id < 120")
    labels = read_table(spark, sample, "labels")
    results = []
    for lang, quality in (("en", 1), ("xx", 0)):
        source_dir = str(tmp_path / lang)
        for table, df, label_col, value in (
            ("documents", docs, "lang", lang),
            ("labels", labels, "quality", quality),
        ):
            new_label = F.when(queries.is_held_out(), value).otherwise(F.col(label_col))
            df.withColumn(label_col, new_label).write.parquet(
                f"{source_dir}/{table}.parquet"
            )
        jobs = (queries.language_id, queries.quality_scores)
        results.append([collect_by_id(job(spark, source_dir)) for job in jobs])
    assert results[0] == results[1]


def test_exact_dedup_matches_reference_sql(spark, sample):
    assert_matches_sql(queries.exact_dedup(spark, sample), sample, EXACT_COPY_GROUPS)


def test_suffix_array_dedup_matches_brute_force(spark, sample, texts):
    actual = collect_by_id(queries.suffix_array_dedup(spark, sample))
    for doc_id, row in expected_rows(texts, 400, keep_first=False).items():
        size = row["n_bytes"]
        remaining_bytes = row["kept"]
        summary = (
            size,
            size - len(remaining_bytes),
            len(row["spans"]),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        text = remaining_bytes.decode(errors="replace")
        assert tuple(actual[doc_id].values())[1:] == (*summary, row["spans"], text)


def test_suffix_array_dedup_removes_repeated_substrings(spark, tmp_path):
    rng = random.Random(1)
    passage, too_short, prefix = (
        random_text(rng, 200, "abcdef")[:size] for size in (400, 399, 399)
    )
    # Synthetic case: "é" and "è" share their first byte, so the removed span ends mid-character.
    texts = [f"<{passage}>", f"日{passage}本", f"({too_short})", f"[{too_short}]", None]
    texts += [f"{prefix}é!", f"{prefix}è?"]
    create_documents(spark, dict(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_by_id(queries.suffix_array_dedup(spark, str(tmp_path)))
    assert [
        (row["n_removed"], row["spans"], row["text"]) for row in actual.values()
    ] == [
        (400, [{"start": 1, "end": 401}], "<>"),
        (400, [{"start": 3, "end": 403}], "日本"),
        (0, [], texts[2]),
        (0, [], texts[3]),
        (0, [], ""),
        (400, [{"start": 0, "end": 400}], "\ufffd!"),
        (400, [{"start": 0, "end": 400}], "\ufffd?"),
    ]


def test_personal_data_summary_matches_detected_identifiers(spark, sample, texts):
    actual = collect_by_id(queries.personal_data(spark, sample))
    for doc_id, text in texts.items():
        row, identifiers = actual[doc_id], find_identifiers(text)
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in identifiers)
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            spans.count(kind) for kind in IDENTIFIER_KINDS
        ]
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert row["spans"].partition(",term:")[0] == spans
        assert (row["text"] == text) == (not identifiers)


def test_cli_extracts_articles_from_sample_pages(spark, sample, tmp_path):
    main(["html_extraction", "--source", sample, "--output", f"{tmp_path}/articles"])
    actual = collect_by_id(spark.read.parquet(f"{tmp_path}/articles"), "page_id")
    for page_id, page in collect_by_id(
        read_table(spark, sample, "pages"), "page_id"
    ).items():
        blocks = re.split(
            "<[^>]*>", re.search("<article>.*</article>", page["html"], re.DOTALL)[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert tuple(actual[page_id].values()) == (
            page_id,
            page["url"],
            text,
            len(text),
        )


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path, tokenizer_path):
    rng = random.Random(1)
    clean = [random_text(rng, 200) for _ in range(10)]
    benchmark_text = random_text(rng, 30)
    dirty = [
        "123 !",
        clean[0].replace(" ", "", 3),
        f"new {clean[1]}",
        f"{random_text(rng, 9)} {benchmark_text}",
    ]
    texts = with_edge_case_texts(clean + dirty)
    benchmark = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = create_documents(spark, texts).withColumn(
        "lang", F.when(F.col("doc_id") != 3, "aa")
    )
    remaining_ids, expected_dtypes = set(texts), docs.dtypes

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [{-(2**62), -2, -1, 10}, {11}, {12}, {13}]
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, str(tmp_path)), name),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == expected_dtypes
        assert values(docs, "text") == {
            doc_id: texts[doc_id] for doc_id in remaining_ids
        }
    chunks = collect_records(pack(spark, docs, str(tmp_path)))
    assert {chunk["doc_id"] for chunk in chunks} == remaining_ids
    assert all(chunk["ids_crc32"] == zlib.crc32(chunk["ids"]) for chunk in chunks)


def test_empty_tables_give_empty_results(spark, sample, tmp_path):
    for table in ("documents", "labels", "pages", "benchmark"):
        read_table(spark, sample, table).filter("false").write.parquet(
            f"{tmp_path}/{table}.parquet"
        )

    def collect_first_column(query) -> list:
        result = query(spark, str(tmp_path))
        return collect_column(result, result.columns[0])

    with ThreadPoolExecutor(4) as pool:
        assert (
            list(
                pool.map(collect_first_column, [corpus_pipeline.run, *queries.QUERIES])
            )
            == [[]] * 11
        )
