"""Write valid rows and quarantine invalid ones in a single pass over the input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from entrymill.storage import Location, PathLike

OUTCOME_COLUMN = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def with_outcome(df: DataFrame, is_accepted: Column) -> DataFrame:
    """Add the `outcome` partition column, which labels each row as accepted or quarantined."""
    return df.withColumn(
        OUTCOME_COLUMN, when(is_accepted, ACCEPTED).otherwise(QUARANTINED)
    )


def write_with_quarantine(
    df: DataFrame, is_accepted: Column, path: PathLike
) -> DataFrame:
    """Write the Parquet partitions `outcome=accepted` and `outcome=quarantined`; read both back."""
    folder = Location(df.sparkSession, path)
    labelled_df = with_outcome(df, is_accepted)
    labelled_df.write.partitionBy(OUTCOME_COLUMN).parquet(folder.uri)
    return df.sparkSession.read.schema(labelled_df.schema).parquet(folder.pattern)
