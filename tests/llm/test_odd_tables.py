"""Edge-case tests for every job and pipeline stage.

Covers nulls, duplicates, very long texts, column name conflicts and empty tables.
All insults, addresses and credentials are synthetic test data.
"""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from entrymill.llm import queries
from tests.helpers import make_arrow_table
from tests.llm.corpora import generate_text, sha256

BENCHMARK_ITEM = generate_text("item", 25)
TEXT_SUFFIX = f"{BENCHMARK_ITEM} All rights reserved. Mail kim@example.org, token=abcdefg. I will kill you."
ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, generate_text("repeated", 400)),
    (4, generate_text("repeated", 400)),
    (5, generate_text("first of one id")),
    (5, f"You idiot. {BENCHMARK_ITEM}"),
    (None, generate_text("without id")),
    (-(2**63), f"{generate_text('very long', 120_000)} {TEXT_SUFFIX}"),
]
LONG_DOC_ID = ROWS[-1][0]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row_key score kept toxic count node root spans ids blob term item seed lines host site
    prefix matches chunk print known `a.b`""".split()


def write_tables(data_dir, rows):
    extra_schema = "".join(f", {name} string" for name in CONFLICTING_COLUMN_NAMES)
    extra_values = [None, "x"] * len(CONFLICTING_COLUMN_NAMES)
    tables = {
        "documents": (
            f"doc_id bigint, text string{extra_schema}",
            [(*row, *extra_values) for row in rows],
        ),
        "pages": (
            f"page_id bigint, html string, url string{extra_schema}",
            [(*row, row[0] and "//a.example", *extra_values) for row in rows],
        ),
        "labels": (
            "doc_id bigint, toxic int, text int",
            [(doc_id, doc_id and doc_id % 2, 1) for doc_id, _ in rows],
        ),
        "benchmark": (
            "item_id bigint, text string, doc_id int",
            [(9, BENCHMARK_ITEM, 1)] * len(rows),
        ),
    }
    for name, (schema, table_rows) in tables.items():
        pq.write_table(
            make_arrow_table(schema, table_rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), ROWS)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), [])


# Expected column values per job for the null text, the very long text and the duplicated row.
EXPECTED = {
    queries.language_scores: (
        {"n_tokens": 1},
        {"n_tokens": 120_036},
        {"n_tokens": 401},
    ),
    queries.licenses: (
        {"licenses": ""},
        {"licenses": "All-Rights-Reserved"},
        {"category": None},
    ),
    queries.personal_data: ({"base_sha256": sha256("")}, {"n_email": 1}, {"spans": ""}),
    queries.benchmark_leaks: ({"contaminated": False}, {"n_items": 1}, {"score": 0.0}),
    queries.toxicity_scores: ({"score": 0.0}, {"predicted": 1}, {"predicted": 0}),
    queries.token_round_trip: (
        {"n_tokens": 0, "ids_sha256": sha256(""), "decoded_sha256": sha256("")},
        {"decoded_sha256": sha256(ROWS[-1][1])},
        {"decoded_sha256": sha256(ROWS[3][1])},
    ),
    queries.pages_without_boilerplate: (
        {"text": ""},
        {"text": ROWS[-1][1]},
        {"n_dropped": 0},
    ),
    queries.secrets: ({"base_sha256": sha256("")}, {"n_assign": 1}, {"spans": ""}),
    queries.exact_copies: (
        {"keep_id": 3, "group_size": 3},
        {"kept": True},
        {"group_size": 2},
    ),
    queries.near_copies: (
        {"n_shingles": 0, "kept": True},
        {"kept": True},
        {"component_size": 2},
    ),
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_one_expected_row_per_edge_case_row(
    spark, shared_dir, odd_dir, empty_dir, job
):
    result_df = job(spark, odd_dir)
    empty_df = job(spark, empty_dir)
    assert not list(shared_dir.glob("scratch-*"))
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])
    rows = result_df.collect()
    assert Counter(row[0] for row in rows) == Counter(doc_id for doc_id, _ in ROWS)
    for doc_id, expected in zip((1, LONG_DOC_ID, 4), EXPECTED[job]):
        for row in rows:
            assert (
                row[0] != doc_id or {name: row[name] for name in expected} == expected
            )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.remove_toxic, [6, 8]),
        (corpus_pipeline.remove_exact_copies, [0, 1, 4]),
        (corpus_pipeline.remove_near_copies, [4]),
        (corpus_pipeline.remove_benchmark_leaks, [6, 8]),
    ],
)
def test_filter_stage_returns_remaining_rows_unchanged(
    spark, odd_dir, empty_dir, stage, dropped
):
    docs_df = queries.read_table(spark, odd_dir)
    expected = [
        row for index, row in enumerate(docs_df.collect()) if index not in dropped
    ]
    result_df = stage(spark, docs_df, odd_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert Counter(result_df.collect()) == Counter(expected)


def test_pipeline_handles_edge_case_rows_and_empty_input(spark, odd_dir, empty_dir):
    result_df = corpus_pipeline.run(spark, odd_dir)
    empty_df = corpus_pipeline.run(spark, empty_dir)
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])
    retained_docs = Counter(
        (row.doc_id, row.decoded_sha256) for row in result_df.collect()
    )
    assert retained_docs == Counter(
        (ROWS[index][0], sha256(ROWS[index][1])) for index in (2, 3, 5, 7)
    )
