"""Tables written once and read again, in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from almanac.sources.workspace import new_folder


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written to a new shared folder and read back: its lineage ends there, and executors may be lost."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)
