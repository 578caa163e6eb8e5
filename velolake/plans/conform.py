"""Conform CSV records of any header layout to a fixed, typed schema.

Headers are bound once per member, never per row: for each target column the first
alias present in the member's normalised header gives a 1-based field position. Records
then pick their fields by position, so the plan has the same size whatever the number
of layouts or files, and no per-layout branches are needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.functions.parse import empty_to_null, is_bad, parse_as
from velolake.functions.text import normalize_name
from velolake.plans.specs import END_TIME_FLOOR, ROUTES, STOPS, TRIPS, FeedSpec
from velolake.session import small_lookup
from velolake.sources.archives import FEED_NAME, TRIP_ARCHIVE_NAME, file_name, folder_of


def normalized_header(header: Column) -> Column:
    """The header's names, each normalised."""
    return F.transform(header, normalize_name)


def alias_position(norm: Column, aliases: tuple[str, ...]) -> Column:
    """1-based position of the first alias present (alias order decides), else NULL.

    ``array_position`` returns the leftmost occurrence, so a duplicated name binds to
    its first column.
    """
    found = [F.nullif(F.array_position(norm, a), F.lit(0)) for a in aliases]
    return F.coalesce(*found).cast("int") if len(found) > 1 else found[0].cast("int")


def alias_name(norm: Column, aliases: tuple[str, ...]) -> Column:
    """The first alias present in a normalised header, in alias order, else NULL."""
    expr = F.lit(None).cast("string")
    for a in reversed(aliases):
        expr = F.when(F.array_contains(norm, a), F.lit(a)).otherwise(expr)
    return expr


def bind_headers(headers: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per member: ``pos_<target>`` columns giving the field that feeds each target."""
    norm = normalized_header(F.col("header"))
    cols = [alias_position(norm, t.aliases).alias(f"pos_{t.name}") for t in spec.targets]
    return headers.select("path", "member", "wanted", "uncompressed_bytes", *cols)


def unbound_required(bound: DataFrame, spec: FeedSpec) -> DataFrame:
    """Members missing a required column (every target of a strict spec)."""
    missing = reduce(lambda a, b: a | b, [F.col(f"pos_{t}").isNull() for t in spec.names])
    return bound.where(missing).select("path", "member")


def raise_on_unbound(bound: DataFrame, spec: FeedSpec) -> None:
    """Fail, naming the members, when a strict spec's column is missing."""
    if not spec.all_required:
        return
    rows = list(unbound_required(bound, spec).orderBy("path", "member").toLocalIterator())
    if rows:
        raise ValueError(
            f"{spec.name}: required column missing in "
            + ", ".join(f"{r['path']}!{r['member']}" for r in rows)
        )


def resolve_aliases(headers: DataFrame, spec: FeedSpec = TRIPS) -> DataFrame:
    """For each distinct layout (normalised names joined by ``,``): the source of each target."""
    norm = normalized_header(F.col("header"))
    layouts = headers.select(norm.alias("norm")).distinct()
    entries = F.array(
        *[
            F.struct(
                F.lit(t.name).alias("target"),
                alias_name(F.col("norm"), t.aliases).alias("source_name"),
                alias_position(F.col("norm"), t.aliases).alias("source_position"),
            )
            for t in spec.targets
        ]
    )
    return layouts.select(F.array_join("norm", ",").alias("layout"), F.explode(entries).alias("e")).select(
        "layout", "e.target", "e.source_name", "e.source_position"
    )


def typed_records(records: DataFrame, bound: DataFrame, spec: FeedSpec, lineage: list[Column],
                  keep_malformed: bool = False, time_formats: Sequence[str] = ()) -> DataFrame:
    """Records with raw text and typed value of every target.

    Columns: path, member, record_no, malformed, ``<lineage>``, ``raw_<t>`` and ``<t>``
    per target. Malformed records are dropped unless ``keep_malformed`` (their fields are
    NULL). ``bound`` is the per-member binding table, one row per member, prepared by the
    caller (materialised once and broadcast when its row count is proven small). ``time_formats``
    are read beside ISO times.
    """
    cols = ["path", "member", "record_no", "malformed", "fields"]
    good = records.select(*cols) if keep_malformed else records.where(~F.col("malformed")).select(*cols)
    joined = good.join(bound, ["path", "member"])
    raws, typed = [], []
    for t in spec.targets:
        raw = empty_to_null(F.try_element_at(F.col("fields"), F.col(f"pos_{t.name}")))
        raws.append(raw.alias(f"raw_{t.name}"))
    staged = joined.select("path", "member", "record_no", "malformed", *lineage, *raws)
    for t in spec.targets:
        typed.append(parse_as(F.col(f"raw_{t.name}"), t.type_name, time_formats).alias(t.name))
    return parsed_once(staged.select("*", *typed))


def parsed_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-element generator so their values are computed once.

    Catalyst would otherwise copy the parsing expressions into every predicate that
    uses them (including the broadcast join's condition), evaluating each regex and
    cast two or three times per record; predicates on a generator's output stay above it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _bad(t: str) -> Column:
    return is_bad(F.col(f"raw_{t}"), F.col(t))


def trip_reason(floor: str = END_TIME_FLOOR) -> Column:
    """First reason a well-formed trip record is dropped, else NULL."""
    coords = _bad("start_lat") | _bad("start_lng") | _bad("end_lat") | _bad("end_lng")
    return (
        F.when(_bad("start_time"), "bad_start_time")
        .when(_bad("end_time"), "bad_end_time")
        .when(coords, "bad_coordinate")
        .when(F.col("end_time") < F.lit(floor).cast("timestamp_ntz"), "end_before_2011")
    )


def trip_bound(headers: DataFrame, spec: FeedSpec = TRIPS) -> DataFrame:
    """Trip bindings per member, with the month taken from the archive's name."""
    month = F.regexp_extract(file_name(F.col("path")), TRIP_ARCHIVE_NAME, 1)
    return bind_headers(headers, spec).withColumn("yyyymm", month)


def trip_binding(headers: DataFrame, spec: FeedSpec = TRIPS) -> DataFrame:
    """The per-member trip binding, materialised and broadcast when proven small."""
    return small_lookup(trip_bound(headers, spec))


def typed_trips(records: DataFrame, headers: DataFrame, keep_malformed: bool = False,
                binding: DataFrame | None = None, time_formats: Sequence[str] = (),
                spec: FeedSpec = TRIPS) -> DataFrame:
    """Typed trip records with ``reason`` (NULL when kept, ``malformed`` for bad records).

    ``binding`` may pass a prepared :func:`trip_binding` of ``headers``, and ``spec`` the trip
    targets with further ones.
    """
    binding = trip_binding(headers, spec) if binding is None else binding
    staged = typed_records(records, binding, spec, [F.col("yyyymm")], keep_malformed, time_formats)
    reason = F.when(F.col("malformed"), F.lit("malformed")).otherwise(trip_reason())
    return staged.withColumn("reason", reason)


def conform_trips(records: DataFrame, headers: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Kept trip records in the 14-column schema, with ``path`` and ``member`` lineage.

    Times are ISO, or in one of ``time_formats`` such as ``M/d/yyyy H:mm``.
    """
    return typed_trips(records, headers, time_formats=time_formats).where(F.col("reason").isNull()).select(
        "path", "member", *TRIPS.names, "yyyymm"
    )


def trip_rejects(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Well-formed trip records dropped by the type and end-time rules, with the first reason."""
    return typed_trips(records, headers).where(F.col("reason").isNotNull()).select(
        "path", "member", "record_no", "reason"
    )


def _snapshot_date() -> Column:
    return F.to_date(F.regexp_extract(file_name(F.col("path")), FEED_NAME, 1))


def gtfs_reason(spec: FeedSpec) -> Column:
    """First typed column of a feed spec whose non-empty value does not parse, else NULL."""
    expr = F.lit(None).cast("string")
    for t in reversed([t for t in spec.targets if t.type_name != "string"]):
        expr = F.when(_bad(t.name), F.lit(f"bad_{t.name}")).otherwise(expr)
    return expr


def typed_gtfs(records: DataFrame, headers: DataFrame, spec: FeedSpec, wanted: str) -> DataFrame:
    """Typed records of one feed member kind, dated by the feed's name, with ``reason``."""
    bound = bind_headers(headers.where(F.col("wanted") == wanted), spec)
    raise_on_unbound(bound, spec)
    recs = records.where(F.col("wanted") == wanted)
    staged = typed_records(recs, small_lookup(bound.drop("wanted")), spec, [_snapshot_date().alias("gtfs_snapshot_date")])
    return staged.withColumn("reason", gtfs_reason(spec))


def conform_member(records: DataFrame, headers: DataFrame, spec: FeedSpec) -> DataFrame:
    """Kept records of any feed member in its spec's columns, with the agency's folder and the date."""
    typed = typed_gtfs(records, headers, spec, spec.member).where(F.col("reason").isNull())
    return typed.select(folder_of(F.col("path")).alias("agency"), *spec.names, "gtfs_snapshot_date")


def conform_stops(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Kept stops records in the stop table's columns, dated."""
    typed = typed_gtfs(records, headers, STOPS, "stops.txt")
    return typed.where(F.col("reason").isNull()).select(*STOPS.names, "gtfs_snapshot_date")


def conform_routes(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Kept routes records in the route table's columns, dated."""
    typed = typed_gtfs(records, headers, ROUTES, "routes.txt")
    return typed.where(F.col("reason").isNull()).select(*ROUTES.names, "gtfs_snapshot_date")


def gtfs_rejects(records: DataFrame, headers: DataFrame, specs: Sequence[FeedSpec] = (STOPS, ROUTES)) -> DataFrame:
    """Records of the feed members not loaded: malformed, or the first unparseable typed value."""
    malformed = records.where("malformed").select("path", "member", "record_no", F.lit("malformed").alias("reason"))
    parts = [malformed]
    for spec in specs:
        typed = typed_gtfs(records, headers, spec, spec.member)
        parts.append(typed.where(F.col("reason").isNotNull()).select("path", "member", "record_no", "reason"))
    return reduce(DataFrame.unionByName, parts)
