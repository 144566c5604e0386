"""Run settings shared by the jobs: clock, runs, site and publisher.

A job never reads the wall clock: ``as_of`` is the store's clock and is
passed in.  Fetch runs are looked up in ``fetch_runs`` (one small row per
run) unless given: by default a refresh uses the latest refresh run, a
retry the latest retry run and the crawl the latest crawl run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from almanac.sources.tables import read_table

# Clock of the store the bundled jobs report on: the end of its last day.
STORE_CLOCK = "2025-01-01 00:00:00"

# The site the pages were fetched from and the publisher name stored with
# every metadata row.
SITE_BASE = "https://stats.example"
PUBLISHER = "Open Statistics Portal"


@dataclass(frozen=True)
class Site:
    """URL shapes of the published site."""

    base: str = SITE_BASE

    @property
    def root(self) -> str:
        return f"{self.base}/categories"

    def series_page(self, series_id: str) -> str:
        return f"{self.base}/series/{series_id}"

    def series_csv(self, series_id: str) -> str:
        return f"{self.base}/graph/series.csv?id={series_id}"

    @property
    def series_page_fmt(self) -> str:
        return f"{self.base}/series/%s"

    @property
    def series_csv_fmt(self) -> str:
        return f"{self.base}/graph/series.csv?id=%s"


@dataclass(frozen=True)
class RunSettings:
    as_of: str = STORE_CLOCK
    publisher: str = PUBLISHER
    site: Site = field(default_factory=Site)


def latest_run(spark: SparkSession, tables_dir: str, kind: str) -> int:
    """run_id of the latest fetch run of a kind (``crawl``, ``refresh`` or ``retry``)."""
    row = (read_table(spark, tables_dir, "fetch_runs").filter(F.col("kind") == kind)
           .agg(F.max_by("run_id", "started_at").alias("run_id")).first())
    if row is None or row["run_id"] is None:
        raise ValueError(f"no fetch run of kind {kind!r}")
    return int(row["run_id"])


def runs_of_kind(spark: SparkSession, tables_dir: str, kind: str) -> list[int]:
    """All run_ids of a kind, oldest first (one row per run, so a short list)."""
    rows = (read_table(spark, tables_dir, "fetch_runs").filter(F.col("kind") == kind)
            .orderBy("started_at").select("run_id").collect())
    return [int(r["run_id"]) for r in rows]
