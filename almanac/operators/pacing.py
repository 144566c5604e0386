"""How fetches fare at each request rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.pages import is_blocked


def fetch_pacing(pages: DataFrame) -> DataFrame:
    """Fetches by kind and pace, with how many failed, were blocked or loaded.

    A fetch's pace is the number of fetches of its run in the 60 seconds up to
    it, itself and those of the same moment included.  Every moment is put into
    the two overlapping stretches of two minutes that hold it and takes its pace
    from the one in which it lies in the second minute.  So a task sorts two
    minutes of a run, never a whole run.
    """
    failed = F.col("fetch_error").isNotNull() | F.col("body").isNull()
    blocked = ~failed & is_blocked(F.col("body"))
    moments = (pages.groupBy("run_id", "fetched_at", "kind")
               .agg(F.count("*").alias("fetches"), F.count_if(failed).alias("failed"), F.count_if(blocked).alias("blocked")))
    stretches = moments.withColumn("stretch", F.window("fetched_at", "2 minutes", "1 minute"))
    pace = F.expr("sum(fetches) OVER (PARTITION BY run_id, stretch ORDER BY fetched_at "
                  "RANGE BETWEEN INTERVAL '59.999999' SECOND PRECEDING AND CURRENT ROW)")
    own = F.expr("fetched_at >= stretch.start + INTERVAL '1' MINUTE")
    return (stretches.withColumn("pace", pace).where(own).groupBy("kind", "pace")
            .agg(*[F.sum(c).alias(c) for c in ("fetches", "failed", "blocked")])
            .withColumn("loaded", F.col("fetches") - F.col("failed") - F.col("blocked")))
