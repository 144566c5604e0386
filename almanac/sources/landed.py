"""The landed-pages table: every fetch attempt as the outside fetcher stored it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANDED_COLUMNS = ["url", "kind", "fetch_id", "fetched_at", "body", "fetch_error"]


def landed_page_scan(pages: DataFrame, run_id: int | None = None, each_run: bool = False) -> DataFrame:
    """One body per URL of a run: its latest successful attempt, else its latest failure.

    With ``each_run``, every run is scanned by itself and the rows carry run_id.

    Only the run's own attempts count, so a success in an earlier run never
    masks a failure in this one.  Ties on ``fetched_at`` go to the larger
    ``fetch_id``.  The choice is one grouped ``max_by``: partial aggregation
    keeps a single candidate per URL per task, so a URL fetched thousands
    of times is reduced map-side before the shuffle.
    """
    rows = pages if run_id is None else pages.filter(F.col("run_id") == int(run_id))
    order = F.struct(F.col("fetch_error").isNull().alias("ok"), F.col("fetched_at"),
                     F.col("fetch_id"))
    chosen = F.max_by(F.struct(*[F.col(c) for c in LANDED_COLUMNS if c != "url"]), order)
    keys = ["run_id", "url"] if each_run else ["url"]
    return (rows.groupBy(*keys)
            .agg(chosen.alias("c"), F.count(F.lit(1)).cast("bigint").alias("attempts"))
            .select(*keys, "c.kind", "c.fetch_id", "c.fetched_at", "c.body", "c.fetch_error",
                    "attempts"))
