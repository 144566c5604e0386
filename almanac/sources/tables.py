"""Declared schemas of the store tables and readers for table folders.

Schemas are declared, never inferred: the three store tables keep the
columns and types the store path writes, and the raw inputs keep theirs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SERIES_METADATA_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("seasonal_adjustment", T.StringType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("last_checked", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("data_source", T.StringType()),
    T.StructField("notes", T.StringType()),
])

SERIES_VALUES_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", T.DoubleType()),
])

UPDATE_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
])

STORE_SCHEMAS = {
    "series_metadata": SERIES_METADATA_SCHEMA,
    "series_values": SERIES_VALUES_SCHEMA,
    "update_log": UPDATE_LOG_SCHEMA,
}

LANDED_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetch_error", T.StringType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("source_category", T.StringType()),
])

FETCH_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])

TABLE_SCHEMAS = {
    **STORE_SCHEMAS,
    "landed_pages": LANDED_PAGES_SCHEMA,
    "catalog_snapshot": CATALOG_SCHEMA,
    "fetch_runs": FETCH_RUNS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema.

    The declared schema is passed to the reader, so nothing is inferred and
    the scan reads only the columns a plan asks for.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


STREAM_BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, path: str, schema: T.StructType, file_glob: str = "*",
                files_per_batch: int | None = 1) -> DataFrame:
    """The Parquet files at ``path``, one file or a folder of files, as a stream.

    A micro-batch takes ``files_per_batch`` files, or with None files of about a
    gigabyte, so that a table of many small files needs few batches.
    """
    size = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", STREAM_BATCH_BYTES)
    path = path.rstrip("/")
    # A stream's plain path must be a folder; a pattern that only this path fits may also name a file.
    return (spark.readStream.schema(schema).option(*size).option("pathGlobFilter", file_glob)
            .option("basePath", path.rsplit("/", 1)[0]).parquet(f"{path[:-1]}[{path[-1]}]"))


def stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """One table with the columns it really has, or None when it is absent, on any storage Spark reads."""
    try:
        return spark.read.parquet(table_path(folder, name))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def store_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame | None]:
    """The store tables of a folder as they are, for audits."""
    return {name: stored_table(spark, folder, name) for name in STORE_SCHEMAS}


def table_or_none(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """One table with its declared schema, or None when it is absent."""
    return None if stored_table(spark, folder, name) is None else read_table(spark, folder, name)
