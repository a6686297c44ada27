"""tickvault: a Spark-native, append-only, versioned market-data warehouse.

Provider feeds (datatable pages, daily-series responses, exchange kline frames)
are normalised into one time-series model, loaded append-only with change
detection, tombstones and lineage, and served through current-value, history
and catalog reads. Yearly price summaries and per-series ridge price models are
computed for all assets at once.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, joins and aggregations, so Catalyst plans the work and it
scales with the cluster.
"""

__version__ = "0.1.0"
