"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate, tokenize.

Each stage takes the session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. The four filter stages preserve all input columns,
regardless of their names or values. Null text is treated as an empty string, text is never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from entrymill.llm.bpe import BpeTokenizer
from entrymill.llm.decontamination import drop_contaminated
from entrymill.llm.exact_dedup import drop_exact_duplicates
from entrymill.llm.near_dedup import drop_near_duplicates
from entrymill.llm.queries import learn_insult_lexicon, read_table
from entrymill.llm.toxicity import drop_toxic
from entrymill.storage import discarded_on_error, scratch_folder, get_shared_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher.

    Empty documents are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, learn_insult_lexicon(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    All empty texts collapse to a single row, as does each set of duplicate rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Documents are linked at 80% similarity of their 5-word shingles. Empty texts never match and
    are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Empty documents are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and the SHA-256 of the decoded text for each row.

    Empty text produces no tokens.
    """
    encoded_df = BpeTokenizer(spark).encode(docs, round_trip=True)
    return encoded_df.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        col("ids").alias("token_ids"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Only the final table is retained, in a new directory under `spark.checkpoint.dir`.
    """
    *filter_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with scratch_folder(spark) as scratch:
        for name, stage in filter_stages:
            docs = scratch.stage(stage(spark, docs, sf_dir), name)
        with discarded_on_error(
            get_shared_folder(spark).new_folder("corpus")
        ) as output:
            return output.stage(last_stage(spark, docs, sf_dir), last_name)
