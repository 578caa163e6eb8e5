"""velolake: Spark jobs that turn zipped CSV feeds into clean, typed lake tables.

Two feeds are covered: monthly bike-share trip archives whose CSV headers drift over the
years, and weekly GTFS transit snapshots. The package unpacks archives on executors,
binds drifting headers to one schema by alias, quarantines malformed and unparseable
records, publishes partitioned Parquet and catalog tables, and runs the analyses a data
team builds on top of the resulting trip and stop tables.
"""

__all__ = ["session"]
