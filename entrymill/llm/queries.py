"""Predefined corpus jobs, each taking a Spark session and a directory of tables.

Each job runs one operator with its production settings on a full table and returns one row per
document or page. Long outputs are reported as digests, which makes runs easy to compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    lit,
    sha2,
    size,
    transform,
)

from entrymill.llm.boilerplate import drop_site_boilerplate, extract_text
from entrymill.llm.bpe import BpeTokenizer
from entrymill.llm.corpus import ROW_KEY, in_fold
from entrymill.llm.decontamination import find_leaks
from entrymill.llm.exact_dedup import find_exact_duplicates
from entrymill.llm.language_model import score_language, train_language_model
from entrymill.llm.licenses import scan_licenses
from entrymill.llm.near_dedup import find_near_duplicates
from entrymill.llm.sanitize import PII_RULES, sanitize
from entrymill.llm.secret_ledger import GENERIC_RULES, SecretLedger
from entrymill.llm.spans import SpanRule, format_spans, filter_spans_by_kind
from entrymill.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from entrymill.storage import scratch_folder

# The fold (one fifth of the documents) held out from each model's training data for evaluation.
LANGUAGE_TEST_FOLD = 1
TOXICITY_TEST_FOLD = 0


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on four of the five folds."""
    docs = read_table(spark, sf_dir)
    held_out = in_fold(LANGUAGE_TEST_FOLD)
    model = train_language_model(docs.filter(~held_out))
    return score_language(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's detected licenses, best match coverage and most restrictive category."""
    license_names = array_sort(array_distinct("matches.license"))
    spans = transform(
        "matches", lambda match: match.withField("kind", match["license"])
    )
    return scan_licenses(read_table(spark, sf_dir)).select(
        "doc_id",
        size(license_names).cast("bigint").alias("n_licenses"),
        array_join(license_names, ",").alias("licenses"),
        "category",
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        format_spans(spans).alias("spans"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII in each document and the terms that could disclose it."""
    return sanitize(read_table(spark, sf_dir)).select(
        "doc_id", *_span_report_columns(PII_RULES)
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's benchmark contamination flag, top score and `item:start:end` spans."""
    leaks = find_leaks(
        read_table(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    spans = transform(
        "matches", lambda match: match.withField("kind", match["item_id"])
    )
    return leaks.select(
        "doc_id",
        "contaminated",
        size("matches").cast("bigint").alias("n_items"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
        format_spans(spans).alias("spans"),
    )


def learn_insult_lexicon(spark: SparkSession, docs: DataFrame, sf_dir: str) -> Lexicon:
    """Learn an insult lexicon from `docs` and the labels in `sf_dir`, excluding the test fold."""
    labels = read_table(spark, sf_dir, "labels")
    return learn_lexicon(docs, labels.filter(~in_fold(TOXICITY_TEST_FOLD)))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    docs = read_table(spark, sf_dir)
    return score_toxicity(docs, learn_insult_lexicon(spark, docs, sf_dir)).select(
        "doc_id",
        in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "abusive_clauses",
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    encoded = BpeTokenizer(spark).encode(read_table(spark, sf_dir), round_trip=True)
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove boilerplate lines repeated across its site."""
    return drop_site_boilerplate(extract_text(read_table(spark, sf_dir, "pages")))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets, starting from an empty ledger."""
    with scratch_folder(spark) as ledger_dir:
        findings = SecretLedger(spark, ledger_dir).scan(read_table(spark, sf_dir))
    return findings.select("doc_id", *_span_report_columns(GENERIC_RULES))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, sf_dir)).drop(ROW_KEY)


EXACT_COPIES_SQL = r"""
SELECT doc_id, first(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER copies = 1 AS kept, sha256(squeezed) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
WINDOW copies AS (
    PARTITION BY squeezed ORDER BY n DESC, doc_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
"""


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near duplicates, linking documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = read_table(spark, sf_dir)
    return find_near_duplicates(docs, shingle_words=4, threshold=0.85).drop(ROW_KEY)


NEAR_COPIES_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        concat_ws(' ', w[i + 1], w[i + 2], w[i + 3], w[i + 4])
        FOR i IN range(greatest(len(w) - 3, least(len(w), 1)))
    ]) AS shingles
    FROM words
),
postings AS MATERIALIZED (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id,
       count(*) AS component_size, min(other) = doc_id AS kept
FROM reached JOIN sets USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def _span_report_columns(base_rules: Sequence[SpanRule]) -> list[Column]:
    """Build columns for each base rule's span count, a digest of those spans, and all spans as text."""
    spans = col("spans")
    kinds = [rule.kind for rule in base_rules]
    return [
        *(
            size(filter_spans_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_spans_by_kind(spans, *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    ]
