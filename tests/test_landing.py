"""Landing-folder jobs against brute-force oracles that follow the written rules."""

import datetime as dt

import pandas as pd
import pytest

from tests import brute
from tests.compare import assert_same_rows
from velolake.jobs import deliveries, landing
from velolake.plans.specs import TRIP_COLUMNS

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def trips_brute(folder):
    return brute.trip_rows(folder)


def test_conform_trips(spark, folder, trips_brute):
    kept, _, _ = trips_brute
    got = landing.conform_trips(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(kept, columns=["path", "member", *TRIP_COLUMNS]))


def test_trip_rejects(spark, folder, trips_brute):
    _, rejects, _ = trips_brute
    got = landing.trip_rejects(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(rejects, columns=["path", "member", "record_no", "reason"]))


def test_csv_skip_malformed(spark, folder, trips_brute):
    _, _, malformed = trips_brute
    gtfs = []
    for f in brute.landed(folder, "gtfs_feeds"):
        for member, _ in brute.members_of(f["content"], gtfs=True):
            header, _, recs = brute.parse_member(f["content"], member)
            gtfs += [(f["path"], member, no, n, len(header), text) for no, fields, n, text in recs if fields is None]
    want = pd.DataFrame(malformed + gtfs, columns=["path", "member", "record_no", "fields", "expected", "record"])
    assert_same_rows(landing.csv_skip_malformed(spark, folder).toPandas(), want)


def test_archive_resolve(spark, folder):
    want = pd.DataFrame([(f, m, *v) for (f, m), v in brute.resolve(folder).items()],
                        columns=["folder", "yyyymm", "chosen_path", "fallback_used", "candidates"])
    assert_same_rows(landing.archive_resolve(spark, folder).toPandas(), want)


def test_missing_months(spark, folder):
    have = brute.resolve(folder)
    folders = {p.rsplit("/", 1)[0] for p in (a["path"] for a in brute.landed(folder, "trip_archives"))}
    plan = brute.months("202112", dt.date(2025, 2, 1), 0)
    want = pd.DataFrame([(f, m) for f in folders for m in plan if (f + "/", m) not in have],
                        columns=["folder", "yyyymm"])
    assert len(want) > 0
    assert_same_rows(landing.missing_months(spark, folder).toPandas(), want)


@pytest.mark.parametrize("wanted,job", [("stops.txt", "ingest_gtfs_stops"), ("routes.txt", "ingest_gtfs_routes")])
def test_gtfs_conform(spark, folder, wanted, job):
    kept, _ = brute.gtfs_rows(folder, wanted)
    got = getattr(landing, job)(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(kept, columns=list(got.columns)))


def test_gtfs_rejects(spark, folder):
    rows = []
    for wanted in ("stops.txt", "routes.txt"):
        rows += brute.gtfs_rows(folder, wanted)[1]
    want = pd.DataFrame(rows, columns=["path", "member", "record_no", "reason"])
    assert_same_rows(landing.gtfs_rejects(spark, folder).toPandas(), want)


def test_header_layouts_and_delimiters(spark, folder):
    layouts, delims = [], []
    for table, gtfs in (("trip_archives", False), ("gtfs_feeds", True)):
        for a in brute.landed(folder, table):
            name = a["path"].rsplit("/", 1)[1]
            if not gtfs and not brute.ARCHIVE.match(name):
                continue
            for member, _ in brute.members_of(a["content"], gtfs=gtfs):
                header, d, _ = brute.parse_member(a["content"], member)
                delims.append((a["path"], member, d))
                layouts += [(a["path"], member, i + 1, h, brute.normalize(h)) for i, h in enumerate(header)]
    assert_same_rows(landing.header_layouts(spark, folder).toPandas(),
                     pd.DataFrame(layouts, columns=["path", "member", "position", "raw_name", "normalized"]))
    assert_same_rows(landing.csv_detect_delimiter(spark, folder).toPandas(),
                     pd.DataFrame(delims, columns=["path", "member", "delimiter"]))


def test_archive_inventory_balances(spark, folder):
    inv = landing.archive_inventory(spark, folder).toPandas()
    assert (inv["records"] == inv["malformed"] + inv["rejected"] + inv["kept"]).all()
    kept, rejects, malformed = brute.trip_rows(folder)
    members = {}
    for a in brute.landed(folder, "trip_archives"):
        if brute.ARCHIVE.match(a["path"].rsplit("/", 1)[1]):
            import io
            import zipfile

            infos = zipfile.ZipFile(io.BytesIO(a["content"])).infolist()
            sel = [i for i in infos if not i.is_dir() and i.filename.lower().endswith(".csv")
                   and not i.filename.split("/")[-1].startswith("._")]
            members[a["path"]] = (len(sel), sum(i.file_size for i in sel))
    assert {p: (c, b) for p, c, b in zip(inv.path, inv.csv_members, inv.uncompressed_bytes)} == members
    assert inv["kept"].sum() == len(kept)
    assert inv["rejected"].sum() == len(rejects)
    assert inv["malformed"].sum() == len(malformed)


def test_ingest_rows_equal_records_of_chosen_archives(spark, folder):
    chosen = {v[0] for (f, m), v in brute.resolve(folder).items() if "202201" <= m <= "202412"}
    kept, _, _ = brute.trip_rows(folder, chosen)
    got = landing.backfill_rows(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(kept).drop(columns=["path", "member"])[TRIP_COLUMNS])


def test_trip_quarantine_summary(spark, folder, trips_brute):
    _, rejects, malformed = trips_brute
    month = {a["path"]: brute.ARCHIVE.match(a["path"].rsplit("/", 1)[1]).group(1)
             for a in brute.landed(folder, "trip_archives") if brute.ARCHIVE.match(a["path"].rsplit("/", 1)[1])}
    groups = {}
    for path, reason in [(r[0], r[3]) for r in rejects] + [(m[0], "malformed") for m in malformed]:
        g = groups.setdefault((month[path], reason), [0, set()])
        g[0] += 1
        g[1].add(path)
    want = pd.DataFrame([(m, r, n, len(p)) for (m, r), (n, p) in groups.items()],
                        columns=["yyyymm", "reason", "records", "archives"])
    assert_same_rows(landing.trip_quarantine_summary(spark, folder).toPandas(), want)


def _backfill_brute(folder):
    chosen = {v[0] for (f, m), v in brute.resolve(folder).items() if "202201" <= m <= "202412"}
    kept, _, _ = brute.trip_rows(folder, chosen)
    return kept


def _row_key(r):
    return tuple(r[c] for c in TRIP_COLUMNS)


def test_archive_duplicate_records(spark, folder):
    per_archive = {}
    for r in _backfill_brute(folder):
        per_archive.setdefault(r["path"], []).append((r["member"], _row_key(r)))
    want = []
    for path, rows in per_archive.items():
        members_of_row = {}
        for member, key in rows:
            members_of_row.setdefault(key, set()).add(member)
        want.append((path, len(rows), len(members_of_row), sum(1 for m in members_of_row.values() if len(m) >= 2)))
    got = landing.archive_duplicate_records(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=["path", "rows", "distinct_rows", "cross_member_rows"]))


def test_late_trip_rows(spark, folder):
    counts = {}
    for r in _backfill_brute(folder):
        if r["start_time"] is not None:
            sm = r["start_time"].strftime("%Y%m")
            if sm != r["yyyymm"]:
                counts[(r["yyyymm"], sm)] = counts.get((r["yyyymm"], sm), 0) + 1
    want = pd.DataFrame([(*k, v) for k, v in counts.items()], columns=["yyyymm", "start_month", "rows"])
    assert_same_rows(landing.late_trip_rows(spark, folder).toPandas(), want)


def test_lake_vs_archive_months(spark, folder):
    lake = pd.read_parquet(f"{folder}/bike_trips.parquet")
    lake_rows = [tuple(None if pd.isna(v) else v for v in r) for r in lake[TRIP_COLUMNS].astype(object).itertuples(index=False)]
    lake_rows = [tuple(v.to_pydatetime() if isinstance(v, pd.Timestamp) else v for v in r) for r in lake_rows]
    fresh = [_row_key(r) for r in _backfill_brute(folder)]
    months = {r[-1] for r in lake_rows} | {r[-1] for r in fresh}
    lake_set, fresh_set = set(lake_rows), set(fresh)
    want = []
    for m in months:
        ls = {r for r in lake_set if r[-1] == m}
        want.append((m, sum(1 for r in lake_rows if r[-1] == m), len(ls), sum(1 for r in fresh if r[-1] == m),
                     len(ls & {r for r in fresh_set if r[-1] == m})))
    got = landing.lake_vs_archive_months(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=["yyyymm", "lake_rows", "lake_distinct", "archive_rows",
                                                      "common_rows"]))


def test_layout_timeline(spark, folder):
    layouts = {}
    for a in brute.landed(folder, "trip_archives"):
        if not brute.ARCHIVE.match(a["path"].rsplit("/", 1)[1]):
            continue
        found = set()
        for member, _ in brute.members_of(a["content"], gtfs=False):
            header, _, _ = brute.parse_member(a["content"], member)
            found.add(",".join(brute.normalize(h) for h in header))
        layouts[a["path"]] = "|".join(sorted(found))
    rows = sorted(((f, m, layouts[v[0]]) for (f, m), v in brute.resolve(folder).items()))
    want, prev = [], {}
    for f, m, lay in rows:
        want.append((f, m, lay, f in prev and prev[f] != lay))
        prev[f] = lay
    got = landing.layout_timeline(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=["folder", "yyyymm", "layout", "changed"]))


BIGINT = __import__("re").compile(r"^-?(0|[1-9][0-9]*)$")
DOUBLE = __import__("re").compile(r"^[+-]?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def _infer(values):
    vals = [v for v in values if v != ""]
    if not vals:
        return "string"
    if all(BIGINT.match(v) and -(2**63) <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(DOUBLE.match(v) for v in vals):
        return "double"
    if all(brute.parse_ts(v) not in (None, "bad") for v in vals):
        return "timestamp_ntz"
    return "string"


def test_csv_infer_types(spark, folder):
    want = []
    for table, gtfs in (("trip_archives", False), ("gtfs_feeds", True)):
        for a in brute.landed(folder, table):
            if not gtfs and not brute.ARCHIVE.match(a["path"].rsplit("/", 1)[1]):
                continue
            for member, _ in brute.members_of(a["content"], gtfs=gtfs):
                header, _, recs = brute.parse_member(a["content"], member)
                good = [f for _, f, _, _ in recs if f is not None]
                for i, h in enumerate(header):
                    want.append((a["path"], member, i + 1, brute.normalize(h), _infer([f[i] for f in good])))
    got = landing.csv_infer_types(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=["path", "member", "position", "column_name", "inferred_type"]))


def test_resolve_aliases_and_names(spark, folder):
    layouts, raw_names = set(), set()
    for table, gtfs in (("trip_archives", False), ("gtfs_feeds", True)):
        for a in brute.landed(folder, table):
            if not gtfs and not brute.ARCHIVE.match(a["path"].rsplit("/", 1)[1]):
                continue
            for member, _ in brute.members_of(a["content"], gtfs=gtfs):
                header, _, _ = brute.parse_member(a["content"], member)
                raw_names.update(header)
                if not gtfs:
                    layouts.add(tuple(brute.normalize(h) for h in header))
    want = []
    for lay in layouts:
        for target, aliases in brute.TRIP_ALIASES.items():
            name = next((al for al in aliases if al in lay), None)
            want.append((",".join(lay), target, name, None if name is None else lay.index(name) + 1))
    got = landing.resolve_aliases(spark, folder).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=["layout", "target", "source_name", "source_position"]))
    names = pd.DataFrame([(r, brute.normalize(r)) for r in raw_names], columns=["raw_name", "normalized"])
    assert_same_rows(landing.normalize_columns(spark, folder).toPandas(), names)


def test_member_inventories(spark, folder):
    import io
    import zipfile

    want_suffix, want_name = [], []
    for a in brute.landed(folder, "trip_archives"):
        if not brute.ARCHIVE.match(a["path"].rsplit("/", 1)[1]):
            continue
        for info in zipfile.ZipFile(io.BytesIO(a["content"])).infolist():
            if info.is_dir():
                continue
            n = info.filename
            want_suffix.append((a["path"], n, info.file_size,
                                n.lower().endswith(".csv") and not n.split("/")[-1].startswith("._")))
    for f in brute.landed(folder, "gtfs_feeds"):
        found = dict((w, m) for m, w in brute.members_of(f["content"], gtfs=True))
        want_name += [(f["path"], w, found.get(w), w in found) for w in ("stops.txt", "routes.txt")]
    assert_same_rows(landing.zip_members_by_suffix(spark, folder).toPandas(),
                     pd.DataFrame(want_suffix, columns=["path", "member", "uncompressed_bytes", "selected"]))
    assert_same_rows(landing.zip_members_by_name(spark, folder).toPandas(),
                     pd.DataFrame(want_name, columns=["path", "wanted", "member", "found"]))


def test_stop_history_with_feeds(spark, folder):
    new, _ = brute.gtfs_rows(folder, "stops.txt")
    new = pd.DataFrame(new)
    history = pd.read_parquet(f"{folder}/stop_history.parquet")
    dates = set(new.gtfs_snapshot_date)
    kept = history[~history.gtfs_snapshot_date.isin(dates)]
    want = pd.concat([kept, new[history.columns]])
    assert_same_rows(deliveries.stop_history_with_feeds(spark, folder).toPandas(), want)


def test_gtfs_feed_inventory_balances(spark, folder):
    inv = landing.gtfs_feed_inventory(spark, folder).toPandas()
    assert (inv["records"] == inv["malformed"] + inv["rejected"] + inv["loaded"]).all()
    loaded = sum(len(brute.gtfs_rows(folder, w)[0]) for w in ("stops.txt", "routes.txt"))
    dropped = sum(len(brute.gtfs_rows(folder, w)[1]) for w in ("stops.txt", "routes.txt"))
    assert inv["loaded"].sum() == loaded
    assert (inv["malformed"] + inv["rejected"]).sum() == dropped
