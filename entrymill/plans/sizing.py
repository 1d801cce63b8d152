"""Estimating the size of an export before writing it."""

from __future__ import annotations

from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrymill.operators.estimates import sample_entries
from entrymill.request import FILE_TYPES, OutputSettings
from entrymill.schemas import KEY
from entrymill.session import cached, run_concurrently
from entrymill.sinks.datasets import write_dataset
from entrymill.storage import scratch_folder


def estimate_export_bytes(
    matches: DataFrame, sample_fraction: float = 0.1
) -> DataFrame:
    """Estimate the size of the matches' data files in each format, with and without compression.

    A sample is written with the real writers, keeping the scan's partitioning, once in full and
    once as two halves. The size difference is the fixed per-file overhead, such as headers and
    dictionaries; only the remainder is extrapolated to all matches.
    """
    spark = matches.sparkSession
    total = matches.count()
    with cached(sample_entries(matches, sample_fraction)) as sample:
        n_sampled = sample.count()
        is_odd = F.hash(KEY) % 2 != 0
        trial_dfs = sample, sample.filter(is_odd), sample.filter(~is_odd)

        def estimate_bytes(output: OutputSettings) -> int:
            sample_bytes, *half_sizes = (
                _measure_output_bytes(df, output) for df in trial_dfs
            )
            variable_bytes = sample_bytes - min(
                max(0, sum(half_sizes) - sample_bytes), sample_bytes
            )
            return sample_bytes + variable_bytes * (total - n_sampled) // max(
                n_sampled, 1
            )

        settings_by_format = {
            fmt: _get_trial_settings(*fmt) for fmt in product(FILE_TYPES, (False, True))
        }
        distinct_settings = list(dict.fromkeys(settings_by_format.values()))
        sizes = dict(
            zip(
                distinct_settings,
                run_concurrently(spark, estimate_bytes, distinct_settings),
            )
        )

    rows = [
        {
            "output_file_type": file_type,
            "zip_output": zip_output,
            "num_entries": total,
            "sampled_entries": n_sampled,
            "estimated_bytes": sizes[settings],
        }
        for (file_type, zip_output), settings in settings_by_format.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _get_trial_settings(file_type: str, zip_output: bool) -> OutputSettings:
    """Return the trial settings. Parquet compression ignores `zip_output`, so one trial covers both."""
    return OutputSettings(file_type, zip_output or file_type == "parquet")


def _measure_output_bytes(df: DataFrame, output: OutputSettings) -> int:
    with scratch_folder(df.sparkSession) as scratch:
        write_dataset(df, scratch / "data", output)
        return (scratch / "data").total_size()
