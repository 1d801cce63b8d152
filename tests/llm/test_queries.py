"""Integration tests for the built-in jobs and the pipeline on the sample tables."""

import re
import zlib

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col

import corpus_pipeline
from entrymill.llm import key_filter, queries, staging
from entrymill.session import overridden
from tests.expectations import assert_matches_sql, make_table_loader
from tests.llm import test_sanitize, test_secret_ledger
from tests.llm.corpora import sha256


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"] for row in make_table_loader(sample_dir)("documents")
    }


@pytest.fixture(scope="module")
def leaked(sample_dir, texts):
    items = [row["text"] for row in make_table_loader(sample_dir)("benchmark")]
    return {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


@pytest.fixture(scope="module")
def pipeline_rows(spark, sample_dir):
    return sorted(corpus_pipeline.run(spark, str(sample_dir)).collect())


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(queries.exact_copies, queries.EXACT_COPIES_SQL, id="exact"),
        pytest.param(queries.near_copies, queries.NEAR_COPIES_SQL, id="near"),
    ],
)
def test_dedup_jobs_match_reference_sql(spark, sample_dir, job, sql):
    assert_matches_sql(job(spark, str(sample_dir)), sql, sample_dir)


@pytest.mark.parametrize(
    ("job", "plain_spans"),
    [
        (queries.personal_data, test_sanitize.plain_spans),
        (queries.secrets, test_secret_ledger.plain_spans),
    ],
)
def test_span_reports_match_reference_regexes(
    spark, sample_dir, texts, job, plain_spans
):
    result_df = job(spark, str(sample_dir))
    for row in result_df.collect():
        spans = plain_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
        for name in result_df.columns[1:-2]:
            assert row[name] == sum(name == f"n_{kind}" for kind, _, _ in spans)


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = queries.language_scores(spark, str(sample_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.2


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_dir):
    data_dir = str(sample_dir.parent / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scores_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    true_positives = F.sum(col("toxic") * col("predicted"))
    precision, recall = labeled_df.agg(
        true_positives / F.sum("predicted"), true_positives / F.sum("toxic")
    ).first()
    assert precision > 0.9
    assert recall > 0.85


def test_detects_license_notices_and_benchmark_leaks(spark, sample_dir, texts, leaked):
    expected_licensed_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(ed under|All rights reserved)", text)
    }
    licensed_df = queries.licenses(spark, str(sample_dir)).filter("n_licenses > 0")
    assert {row.doc_id for row in licensed_df.collect()} == expected_licensed_ids
    contaminated_df = queries.benchmark_leaks(spark, str(sample_dir)).filter(
        "contaminated"
    )
    assert leaked <= {row.doc_id for row in contaminated_df.collect()}
    assert contaminated_df.count() < 2 * len(leaked)


def test_pipeline_outputs_clean_documents_exactly_once_despite_task_failures(
    spark, sample_dir, texts, leaked, pipeline_rows, monkeypatch
):
    def fail_first_attempt_mid_batch(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch[len(batch) // 2 :]

    def inject_task_failures(stage):
        return lambda spark, docs_df, data_dir: stage(
            spark,
            docs_df.mapInArrow(fail_first_attempt_mid_batch, docs_df.schema),
            data_dir,
        )

    rows = pipeline_rows
    retained_ids = {row.doc_id for row in rows}
    assert all(row.decoded_sha256 == sha256(texts[row.doc_id]) for row in rows)
    assert (
        len(rows)
        == len({"".join(texts[doc_id].split()) for doc_id in retained_ids})
        > 0.75 * len(texts)
    )
    assert not retained_ids & leaked
    assert not [
        doc_id
        for doc_id in retained_ids
        if len(re.findall(r"\b(idiot|moron|loser)\b", texts[doc_id])) > 2
    ]

    failing_stages = [
        (name, inject_task_failures(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert sorted(corpus_pipeline.run(spark, str(sample_dir)).collect()) == rows


def test_pipeline_output_is_unchanged_when_only_bloom_filters_fit_broadcast_limit(
    spark, sample_dir, pipeline_rows, monkeypatch
):
    filter_sizes = []

    def sift_spy(df, table, on, n_words):
        filter_sizes.append(n_words)
        return key_filter.sift(df, table, on, n_words)

    monkeypatch.setattr(staging, "sift", sift_spy)
    with overridden(spark, {staging.BROADCAST_SETTING: "640"}):
        assert (
            sorted(corpus_pipeline.run(spark, str(sample_dir)).collect())
            == pipeline_rows
        )
    assert len(filter_sizes) >= len(corpus_pipeline.STAGES)
    assert 16 * max(filter_sizes) <= 640
