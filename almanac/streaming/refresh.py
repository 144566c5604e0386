"""The daily refresh applied to landed pages as they arrive.

State lives in the store's own files.  When the stream starts, every series the
run considers gets a provisional outcome, as if none of its pages had landed.
Each micro-batch then:

1. lands its rows in a staging table (its own partition, replaced on a replay),
   kept by hash bucket of the series;
2. takes the series its rows mention and decides them again, from their page and
   CSV among everything staged so far (so a page and a CSV landing in different
   batches are decided together, and a later attempt replaces an earlier one
   exactly as the batch scan chooses);
3. writes the run's outcomes, observations and metadata rows of the touched
   buckets anew, and its log rows, and commits them in place of the run's
   earlier commit.

A batch reads neither the stored observations nor any untouched bucket: readers
merge the run's changes with what was stored before.  Replays and restarts are
idempotent, and after the last batch the tables equal those of the batch refresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions.timeutil import TimeLike, ts_lit
from almanac.operators import ingest as I
from almanac.operators import refresh as R
from almanac.operators.observations import series_id_of_csv
from almanac.operators.pages import last_segment
from almanac.plans import refresh_jobs as RJ
from almanac.plans.settings import STORE_CLOCK
from almanac.sources.landed import landed_page_scan
from almanac.sources.store import DEFAULT_BUCKETS, SCHEMAS, Store, bucket_of
from almanac.sources.tables import LANDED_PAGES_SCHEMA, file_stream, read_table

STAGED_SCHEMA = T.StructType(LANDED_PAGES_SCHEMA.fields + [T.StructField("epoch", T.IntegerType()),
                                                           T.StructField("bucket", T.IntegerType())])
RUN_TABLES = ("outcomes", "series_values", "series_metadata")


def landed_stream(spark: SparkSession, folder: str, file_glob: str = "*",
                  files_per_batch: int | None = 1) -> DataFrame:
    """Landed pages as a stream of the Parquet files in ``folder`` matching ``file_glob``."""
    return file_stream(spark, folder, LANDED_PAGES_SCHEMA, file_glob, files_per_batch)


def _series_of_page() -> Column:
    return (F.when(F.col("kind") == "csv", series_id_of_csv(F.col("url")))
            .when(F.col("kind") == "series", last_segment(F.col("url"))))


class StreamedRun:
    """One refresh run whose pages arrive in micro-batches; its changes are one commit of ``store``."""

    def __init__(self, spark: SparkSession, tables_dir: str, store: Store, work_dir: str, run_id: int,
                 as_of: TimeLike = STORE_CLOCK, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.tables_dir, self.store = spark, tables_dir, store
        self.run_id, self.as_of, self.buckets = int(run_id), as_of, buckets
        self.staging = f"{work_dir}/staged_pages"
        self.batch = f"refresh-{run_id}"
        self.site = RJ.SETTINGS.site

    def _bucket(self, series_id: Column) -> Column:
        return bucket_of(series_id, self.buckets)

    def _decided(self, pages: DataFrame, ids: DataFrame | None = None) -> dict[str, DataFrame]:
        """The run's changes for ``ids`` (default: all it considers), given their landed pages."""
        meta = self.store.before(self.batch).metadata()
        considered = R.considered_ids(meta, read_table(self.spark, self.tables_dir, "catalog_snapshot"))
        if ids is not None:
            considered = considered.join(ids, "series_id", "left_semi")
        run = I.RunPages.parse(landed_page_scan(pages, self.run_id))
        res = I.refresh_run(R.due_check(considered, meta, self.as_of), meta, run, self.as_of,
                            self.site.series_page_fmt, self.site.series_csv_fmt, RJ.SETTINGS.publisher)
        touched = meta.join(res.touched, "series_id", "left_semi").withColumn("last_checked", ts_lit(self.as_of))
        return {"outcomes": res.outcomes, "series_values": res.values,
                "series_metadata": res.metadata.unionByName(touched)}

    def _commit(self, changed: dict[str, DataFrame], buckets: set[int]) -> None:
        """Replace the run's files of ``buckets`` and its log rows, keeping its other files."""
        earlier = self.store.committed(self.batch)
        folder = self.store.changes_folder(self.batch)
        files = {}
        for name, rows in changed.items():
            path, columns = f"{folder}/{name}", [f.name for f in SCHEMAS[name].fields]
            # Rebalancing lets a large bucket be written by several tasks.
            (rows.select(*columns, self._bucket(F.col("series_id")).alias("bucket")).hint("rebalance", "bucket")
             .write.partitionBy("bucket").parquet(path))
            schema = T.StructType(SCHEMAS[name].fields + [T.StructField("bucket", T.IntegerType())])
            # Bucket numbers are bounded by the bucket count.
            filled = self.spark.read.schema(schema).parquet(path).select("bucket").distinct().collect()
            kept = [] if earlier is None else [f for f in earlier.files.get(name, [])
                                               if int(f.rsplit("=", 1)[1]) not in buckets]
            files[name] = kept + [f"{path}/bucket={r['bucket']}" for r in filled]
        if files["outcomes"]:
            outcomes = self.store.read("outcomes", files["outcomes"])
        else:
            outcomes = self.spark.createDataFrame([], SCHEMAS["outcomes"])
        log = self.store.with_log_ids(RJ.refresh_log_rows(outcomes, self.as_of), self.batch, RJ.LOG_ORDER)
        self.store.write("update_log", log, f"{folder}/update_log")
        self.store.commit(self.batch, files | {"update_log": [f"{folder}/update_log"]})

    def start(self) -> None:
        """Give every considered series its outcome with no pages landed, once."""
        if self.store.committed(self.batch) is None:
            no_pages = self.spark.createDataFrame([], LANDED_PAGES_SCHEMA)
            self._commit(self._decided(no_pages), set(range(self.buckets)))

    def apply(self, batch: DataFrame, epoch: int) -> None:
        """Stage one micro-batch and decide the series it mentions again."""
        rows = batch.filter(F.col("run_id") == self.run_id)
        (rows.withColumn("epoch", F.lit(int(epoch))).withColumn("bucket", self._bucket(_series_of_page()))
         .hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch", "bucket").parquet(self.staging))
        staged = self.spark.read.schema(STAGED_SCHEMA).parquet(self.staging)
        ids = (staged.filter(F.col("epoch") == int(epoch)).select(_series_of_page().alias("series_id"), "bucket")
               .filter(F.col("series_id").isNotNull()).distinct().checkpoint(eager=True))
        buckets = {r["bucket"] for r in ids.select("bucket").distinct().collect()}
        if not buckets:
            return
        pages = (staged.filter(F.col("bucket").isin(*buckets)).withColumn("series_id", _series_of_page())
                 .join(ids, ["series_id", "bucket"], "left_semi").select(*LANDED_PAGES_SCHEMA.names))
        changed = self._decided(pages, ids.select("series_id"))
        earlier = self.store.committed(self.batch).files
        for name in RUN_TABLES:
            kept = [f for f in earlier[name] if int(f.rsplit("=", 1)[1]) in buckets]
            if kept:
                changed[name] = changed[name].unionByName(
                    self.store.read(name, kept).join(ids.select("series_id"), "series_id", "left_anti"))
        self._commit(changed, buckets)


def run_stream_refresh(spark: SparkSession, tables_dir: str, landed_folder: str, work_dir: str,
                       run_id: int, file_glob: str = "*",
                       files_per_batch: int | None = 1) -> tuple[DataFrame, Store]:
    """Run the refresh over the landed-pages stream until it is drained.

    Returns the outcome rows and the store the stream wrote.  Running it
    again on the same ``work_dir`` resumes from the checkpoint.
    """
    store = RJ.open_store(spark, tables_dir, f"{work_dir}/store")
    run = StreamedRun(spark, tables_dir, store, work_dir, run_id)
    run.start()
    query = (landed_stream(spark, landed_folder, file_glob, files_per_batch)
             .writeStream.foreachBatch(run.apply)
             .option("checkpointLocation", f"{work_dir}/_checkpoints/refresh")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.outcomes(run.batch).drop("reason"), store


def stream_refresh(spark: SparkSession, tables_dir: str, landed_folder: str, work_dir: str,
                   run_id: int, file_glob: str = "*", files_per_batch: int | None = 1) -> DataFrame:
    """Run the refresh over the landed-pages stream until it is drained; return outcomes."""
    outcomes, _ = run_stream_refresh(spark, tables_dir, landed_folder, work_dir, run_id, file_glob,
                                     files_per_batch)
    return outcomes
