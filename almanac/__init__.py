"""almanac: Spark jobs that keep a store of published economic time series.

The library starts from pages that an outside fetcher has already landed
(category pages, series pages and CSV downloads) and from the stored
tables.  It crawls the category graph into a series catalog, extracts
metadata and observations, upserts them into Parquet tables, decides which
series are due or changed, and turns the audit log into error rates, retry
lists, daily reports and alerts.

Every operator is a function from DataFrames to a DataFrame, so jobs
compose with ``DataFrame.transform`` and Catalyst sees the whole plan.
"""

__version__ = "0.1.0"
