"""CSV members as tables: headers, records, malformed records, delimiters, inferred types.

The executor helpers in :mod:`velolake.sources.zipcsv` cut members into records and
fields; every question asked of those records is a DataFrame plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.functions.text import normalize_name
from velolake.sources import zipcsv
from velolake.sources.zipcsv import MemberRule
from velolake.sources.archives import (
    FEED_NAME,
    GTFS_MEMBERS,
    HEADER_DDL,
    RECORD_DDL,
    TRIP_ARCHIVE_NAME,
    file_name,
    spread,
)

TRIP_RULE = MemberRule()
GTFS_RULE = MemberRule(GTFS_MEMBERS)


def member_headers(archives: DataFrame, rule: MemberRule) -> DataFrame:
    """Header of every picked member; inflates only the first record of each."""
    return spread(archives.select("path", "content")).mapInArrow(zipcsv.read_headers(rule), HEADER_DDL)


def member_records(archives: DataFrame, rule: MemberRule) -> DataFrame:
    """Every record after the header of every picked member, malformed ones flagged."""
    return spread(archives.select("path", "content")).mapInArrow(zipcsv.read_records(rule), RECORD_DDL)


def trip_archives_named(archives: DataFrame) -> DataFrame:
    """Rows of pattern-named trip archives, content included."""
    return archives.where(file_name(F.col("path")).rlike(TRIP_ARCHIVE_NAME))


def gtfs_feeds_named(feeds: DataFrame) -> DataFrame:
    """Rows of feeds named ``transit_gtfs_YYYY-MM-DD.zip``, content included."""
    return feeds.where(file_name(F.col("path")).rlike(FEED_NAME))


def landed_headers(trip_archives: DataFrame, gtfs_feeds: DataFrame) -> DataFrame:
    """Headers of the trip data members and of the stops and routes members of feeds."""
    return member_headers(trip_archives_named(trip_archives), TRIP_RULE).unionByName(
        member_headers(gtfs_feeds, GTFS_RULE)
    )


def landed_records(trip_archives: DataFrame, gtfs_feeds: DataFrame) -> DataFrame:
    """Records of the trip data members and of the stops and routes members of feeds."""
    return member_records(trip_archives_named(trip_archives), TRIP_RULE).unionByName(
        member_records(gtfs_feeds, GTFS_RULE)
    )


def csv_skip_malformed(records: DataFrame) -> DataFrame:
    """The malformed records: wrong field count, unbalanced quotes or invalid UTF-8."""
    return records.where("malformed").select(
        "path", "member", "record_no", F.col("n_fields").alias("fields"), "expected", "record"
    )


def header_layouts(headers: DataFrame) -> DataFrame:
    """One row per header field: position (1-based), raw name and normalised name."""
    return headers.select("path", "member", F.posexplode("header").alias("pos0", "raw_name")).select(
        "path",
        "member",
        (F.col("pos0") + 1).cast("int").alias("position"),
        "raw_name",
        normalize_name(F.col("raw_name")).alias("normalized"),
    )


def normalize_columns(headers: DataFrame) -> DataFrame:
    """Every distinct raw header name with its normalised column name."""
    raw = headers.select(F.explode("header").alias("raw_name")).distinct()
    return raw.select("raw_name", normalize_name(F.col("raw_name")).alias("normalized"))


def csv_detect_delimiter(headers: DataFrame) -> DataFrame:
    """Each member's delimiter, detected from its header line."""
    return headers.select("path", "member", "delimiter")


# Shapes for type inference. Integers and decimals reject leading zeros so that
# identifier-like text such as `040777` stays text.
BIGINT_SHAPE = r"^-?(0|[1-9][0-9]*)\z"
DOUBLE_SHAPE = r"^[+-]?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"


def csv_infer_types(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Per member column: the first of bigint, double, timestamp_ntz every value fits.

    Values come from well-formed records, empty fields ignored; a column without values
    is string. The per-column checks are algebraic, so each task pre-aggregates its
    share of a large member before the shuffle.
    """
    values = (
        records.where(~F.col("malformed"))
        .select("path", "member", F.posexplode("fields").alias("pos0", "v"))
        .where(F.col("v") != "")
    )
    v = F.col("v")
    fits = values.groupBy("path", "member", "pos0").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(v.rlike(BIGINT_SHAPE) & v.try_cast("bigint").isNotNull()).alias("is_bigint"),
        F.bool_and(v.rlike(DOUBLE_SHAPE) & v.try_cast("double").isNotNull()).alias("is_double"),
        F.bool_and(v.rlike(TIMESTAMP_SHAPE) & v.try_cast("timestamp_ntz").isNotNull()).alias("is_ts"),
    )
    columns = headers.select("path", "member", F.posexplode("header").alias("pos0", "raw_name"))
    joined = columns.join(fits, ["path", "member", "pos0"], "left")
    inferred = (
        F.when(F.col("n").isNull(), "string")
        .when(F.col("is_bigint"), "bigint")
        .when(F.col("is_double"), "double")
        .when(F.col("is_ts"), "timestamp_ntz")
        .otherwise("string")
    )
    return joined.select(
        "path",
        "member",
        (F.col("pos0") + 1).cast("int").alias("position"),
        normalize_name(F.col("raw_name")).alias("column_name"),
        inferred.alias("inferred_type"),
    )
