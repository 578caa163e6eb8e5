"""Landing-folder operators: archive names, per-month archive choice, ZIP member lists.

The landing table has one row per file (``path``, ``modificationTime``, ``length``,
``content``), the shape of Spark's ``binaryFile`` source. Everything that only needs
names is computed from a projection without ``content``, so the scan skips the bytes.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.functions.months import months_column
from velolake.sources import zipcsv

log = logging.getLogger(__name__)

# Monthly trip archive names: the preferred name, then the older fallback name.
TRIP_ARCHIVE_NAME = r"^(\d{6})-(bluebikes|hubway)-tripdata\.zip\z"
PREFERRED_KIND = "bluebikes"
FALLBACK_KIND = "hubway"
# Weekly transit feed names carry the snapshot day.
FEED_NAME = r"^transit_gtfs_(\d{4}-\d{2}-\d{2})\.zip\z"
# Members a transit load reads, by lower-cased stored path.
GTFS_MEMBERS = ("stops.txt", "routes.txt")

MEMBER_DDL = "path string, member string, entry_no int, uncompressed_bytes bigint"
HEADER_DDL = ("path string, member string, uncompressed_bytes bigint, wanted string, header_line string, "
              "delimiter string, header array<string>")
RECORD_DDL = (
    "path string, member string, wanted string, record_no bigint, fields array<string>, "
    "n_fields int, expected int, malformed boolean, record string"
)


def landing_folder(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """The files below a folder as a landing table; with ``names``, only files so called.

    Names compare exactly, and files count whatever their modification time. Bytes are read only
    where ``content`` is used, and a file may hold at most 2 GB.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if names is not None:
        files = files.option("pathGlobFilter", "{" + ",".join(names) + "}")
    return files.load(folder)


def archive_file_names(months: list[str]) -> list[str]:
    """The names under which the archives of ``months`` may land."""
    return [f"{month}-{kind}-tripdata.zip" for month in months for kind in (PREFERRED_KIND, FALLBACK_KIND)]


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def folder_with_slash(path: Column) -> Column:
    """Path up to and including its last ``/``."""
    return F.regexp_extract(path, r"^(.*/)", 1)


def folder_of(path: Column) -> Column:
    """Path up to, not including, its last ``/``."""
    return F.regexp_extract(path, r"^(.*)/", 1)


def trip_archive_names(archives: DataFrame) -> DataFrame:
    """Pattern-named trip archives with ``folder``, ``yyyymm`` and ``kind``; others dropped."""
    name = file_name(F.col("path"))
    return (
        archives.select("path", "modificationTime")
        .where(name.rlike(TRIP_ARCHIVE_NAME))
        .select(
            "path",
            "modificationTime",
            folder_with_slash(F.col("path")).alias("folder"),
            F.regexp_extract(name, TRIP_ARCHIVE_NAME, 1).alias("yyyymm"),
            F.regexp_extract(name, TRIP_ARCHIVE_NAME, 2).alias("kind"),
        )
    )


def archive_resolve(archives: DataFrame) -> DataFrame:
    """One row per (folder, month): the preferred archive if present, else the fallback."""
    named = trip_archive_names(archives)
    preferred = F.max(F.when(F.col("kind") == PREFERRED_KIND, F.col("path")))
    fallback = F.max(F.when(F.col("kind") == FALLBACK_KIND, F.col("path")))
    return named.groupBy("folder", "yyyymm").agg(
        F.coalesce(preferred, fallback).alias("chosen_path"),
        preferred.isNull().alias("fallback_used"),
        F.count(F.lit(1)).alias("candidates"),
    )


def system_folders(archives: DataFrame, with_slash: bool) -> DataFrame:
    """Distinct folders of the landed files, with or without the trailing ``/``."""
    path = F.col("path")
    folder = folder_with_slash(path) if with_slash else folder_of(path)
    return archives.select(folder.alias("folder")).distinct()


def missing_months(archives: DataFrame, months: list[str], resolved: DataFrame | None = None) -> DataFrame:
    """(folder, planned month) pairs that have no archive under either name.

    ``resolved`` may pass an already computed :func:`archive_resolve` of ``archives``.
    """
    folders = system_folders(archives, with_slash=False)
    resolved = archive_resolve(archives) if resolved is None else resolved
    found = resolved.select(F.regexp_replace("folder", "/$", "").alias("folder"), "yyyymm")
    wanted = folders.select("folder", F.explode(months_column(months)).alias("yyyymm"))
    return wanted.join(found, ["folder", "yyyymm"], "left_anti")


def chosen_archives(archives: DataFrame, months: list[str]) -> DataFrame:
    """The archive chosen for each folder and planned month: ``path, yyyymm, folder``."""
    return (
        archive_resolve(archives)
        .where(F.col("yyyymm").isin(*months))
        .select(F.col("chosen_path").alias("path"), "yyyymm", "folder")
    )


def raise_on_missing(missing: DataFrame) -> None:
    """Fail before any write, naming the planned months some folder has no archive for."""
    by_month = missing.groupBy("yyyymm").agg(F.count(F.lit(1)).alias("folders"), F.min("folder").alias("first"))
    months = by_month.orderBy("yyyymm").collect()  # one row per planned month
    if months:
        raise FileNotFoundError("no trip archive for planned month(s) " + ", ".join(
            f"{m.yyyymm} (in {m.folders} folder(s), such as {m.first})" for m in months))


def spread(archives: DataFrame) -> DataFrame:
    """Spread archives over tasks before inflating them.

    One archive never splits, so parallelism comes from many archives, while a scan may hand
    them all to one task (a table file with a single row group). Dealing them out by path moves
    compressed bytes, the cheapest form of the data.
    """
    spark = archives.sparkSession
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return archives.repartition(tasks, "path")


def list_members(archives: DataFrame) -> DataFrame:
    """Every non-directory entry of every archive: ``path, member, entry_no, uncompressed_bytes``."""
    return spread(archives.select("path", "content")).mapInArrow(zipcsv.list_members, MEMBER_DDL)


def zip_members_by_suffix(archives: DataFrame) -> DataFrame:
    """Members of pattern-named trip archives, marking the CSV data members."""
    named = archives.where(file_name(F.col("path")).rlike(TRIP_ARCHIVE_NAME))
    members = list_members(named)
    base = file_name(F.col("member"))
    selected = F.lower(F.col("member")).endswith(".csv") & ~base.startswith("._")
    return members.select("path", "member", "uncompressed_bytes", selected.alias("selected"))


def intact_archives(archives: DataFrame) -> DataFrame:
    """Paths of the archives that hold CSV data members, all of which can be read to the end."""
    return spread(archives.select("path", "content")).mapInArrow(zipcsv.intact, "path string")


def archives_without_data(members: DataFrame, archives: DataFrame) -> DataFrame:
    """Pattern-named archives that hold no selected CSV member (an error for loads)."""
    names = trip_archive_names(archives).select("path")
    with_data = members.where("selected").select("path")
    return names.join(with_data, "path", "left_anti")


def raise_on_empty_archives(empty: DataFrame) -> None:
    """Fail before writing, naming archives that hold no CSV data member."""
    paths = [r["path"] for r in empty.select("path").orderBy("path").toLocalIterator()]
    if paths:
        raise ValueError("archive(s) without a CSV member: " + ", ".join(paths))


def feed_names(feeds: DataFrame) -> DataFrame:
    """Transit feeds named ``transit_gtfs_YYYY-MM-DD.zip`` with their snapshot date."""
    name = file_name(F.col("path"))
    return feeds.select("path", "modificationTime").where(name.rlike(FEED_NAME)).select(
        "path",
        "modificationTime",
        folder_of(F.col("path")).alias("agency"),
        F.to_date(F.regexp_extract(name, FEED_NAME, 1)).alias("gtfs_snapshot_date"),
    )


def zip_members_by_name(feeds: DataFrame, wanted: tuple[str, ...] = GTFS_MEMBERS) -> DataFrame:
    """For each feed and wanted name: the member whose lower-cased stored path equals it.

    Of several matches the one stored last wins; a member inside a folder never matches.
    """
    members = list_members(feeds)
    last = (
        members.withColumn("wanted", F.lower("member"))
        .where(F.col("wanted").isin(*wanted))
        .groupBy("path", "wanted")
        .agg(F.max_by("member", "entry_no").alias("member"))
    )
    grid = feeds.select("path", F.explode(F.array(*[F.lit(w) for w in wanted])).alias("wanted"))
    out = grid.join(last, ["path", "wanted"], "left").select(
        "path", "wanted", "member", F.col("member").isNotNull().alias("found")
    )
    return out


def warn_absent_members(found: DataFrame) -> list[tuple[str, str]]:
    """Log a warning per feed lacking a wanted member; returns the (path, name) pairs."""
    rows = found.where(~F.col("found")).select("path", "wanted").orderBy("path", "wanted").toLocalIterator()
    absent = []
    for r in rows:
        log.warning("feed %s has no %s; that table is skipped for it", r["path"], r["wanted"])
        absent.append((r["path"], r["wanted"]))
    return absent
