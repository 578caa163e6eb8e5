"""Brute-force, single-process versions of the landing queries, used only as test oracles.

They follow the written rules directly, with a character-level CSV state machine and
plain Python loops, independent of the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile

import pyarrow.parquet as pq

ARCHIVE = re.compile(r"^(\d{6})-(bluebikes|hubway)-tripdata\.zip$")
FEED = re.compile(r"^transit_gtfs_(\d{4}-\d{2}-\d{2})\.zip$")
TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$")
DEC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")
INT = re.compile(r"^[+-]?\d+$")

TRIP_ALIASES = {
    "ride_id": ["ride_id", "trip_id"],
    "rideable_type": ["rideable_type", "bike_type"],
    "start_time": ["started_at", "start_time", "starttime"],
    "end_time": ["ended_at", "end_time", "stoptime", "stop_time"],
    "start_station_id": ["start_station_id", "start_station_number", "start_station_code", "start_station_id_id"],
    "start_station_name": ["start_station_name", "start_station"],
    "end_station_id": ["end_station_id", "end_station_number", "end_station_code", "end_station_id_id"],
    "end_station_name": ["end_station_name", "end_station"],
    "start_lat": ["start_lat", "start_latitude", "start_station_latitude"],
    "start_lng": ["start_lng", "start_longitude", "start_station_longitude"],
    "end_lat": ["end_lat", "end_latitude", "end_station_latitude"],
    "end_lng": ["end_lng", "end_longitude", "end_station_longitude"],
    "member_type": ["member_casual", "usertype", "member_type"],
}


def normalize(name: str) -> str:
    out, run = [], False
    for ch in name.strip().lower():
        if ch.isalnum() or ch == "_":
            out.append(ch)
            run = False
        elif not run:
            out.append("_")
            run = True
    return "".join(out).strip("_")


def cut_records(data: bytes) -> list[tuple[bytes, bool]]:
    """Character-level cut: LF ends a record outside quotes; CR before it is dropped."""
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    records, cur, inq = [], bytearray(), False
    for b in data:
        if b == 0x22:
            inq = not inq
            cur.append(b)
        elif b == 0x0A and not inq:
            if cur.endswith(b"\r"):
                cur = cur[:-1]
            records.append((bytes(cur), True))
            cur = bytearray()
        else:
            cur.append(b)
    if cur or inq:
        if cur.endswith(b"\r"):
            cur = cur[:-1]
        records.append((bytes(cur), not inq))
    if records and records[-1][0] == b"" and records[-1][1]:
        records.pop()
    return records


def split(text: str, delim: str) -> list[str]:
    fields, cur, inq, i = [], [], False, 0
    while i < len(text):
        ch = text[i]
        if inq:
            if ch == '"':
                if i + 1 < len(text) and text[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    inq = False
            else:
                cur.append(ch)
        elif ch == '"':
            inq = True
        elif ch == delim:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def delimiter(header_text: str) -> str:
    line = header_text.split("\n")[0].rstrip("\r")
    best = ","
    for d in [",", ";", "|", "\t"]:
        if line.count(d) > line.count(best):
            best = d
    return best


def members_of(content: bytes, gtfs: bool, wanted=("stops.txt", "routes.txt")) -> list[tuple[str, str | None]]:
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = [i.filename for i in zf.infolist() if not i.filename.endswith("/")]
    if not gtfs:
        return [(n, None) for n in names if n.lower().endswith(".csv") and not n.split("/")[-1].startswith("._")]
    last = {}
    for n in names:
        last[n.lower()] = n
    return [(last[w], w) for w in wanted if w in last]


def parse_member(content: bytes, member: str):
    """(header fields, delimiter, [(record_no, fields or None, n_fields, raw text)])."""
    data = zipfile.ZipFile(io.BytesIO(content)).read(member)
    recs = cut_records(data)
    if not recs:
        return None
    head = recs[0][0].decode("utf-8", errors="replace")
    d = delimiter(head)
    header = split(head, d)
    out = []
    for no, (raw, balanced) in enumerate(recs[1:], start=1):
        try:
            text, ok = raw.decode("utf-8"), True
        except UnicodeDecodeError:
            text, ok = raw.decode("utf-8", errors="replace"), False
        fields = split(text, d)
        bad = not ok or not balanced or len(fields) != len(header)
        out.append((no, None if bad else fields, len(fields), text))
    return header, d, out


def landed(root: str, table: str):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def parse_ts(v):
    if v is None:
        return None
    if not TS.match(v):
        return "bad"
    try:
        frac = v.split(".")[1][:6].ljust(6, "0") if "." in v else "000000"
        return dt.datetime.strptime(v[:19], "%Y-%m-%d %H:%M:%S").replace(microsecond=int(frac))
    except ValueError:
        return "bad"


def parse_dec(v):
    if v is None:
        return None
    return float(v) if DEC.match(v) else "bad"


def parse_int(v):
    if v is None:
        return None
    if not INT.match(v) or not (-(2**63) <= int(v) < 2**63):
        return "bad"
    return int(v)


def parse_day(v):
    """A date written YYYYMMDD."""
    if v is None:
        return None
    try:
        return dt.date(int(v[:4]), int(v[4:6]), int(v[6:])) if re.fullmatch(r"[0-9]{8}", v) else "bad"
    except ValueError:
        return "bad"


def bike_rides(root: str) -> dict:
    """Distinct rides of the chosen archives per folder and named bike."""
    rides = {}
    aliases = {**TRIP_ALIASES, "bike_id": ["bikeid", "bike_id"]}
    for row in trip_rows(root, {path for path, *_ in resolve(root).values()}, aliases)[0]:
        if row["bike_id"] and row["start_time"]:
            bike = rides.setdefault((row["path"].rsplit("/", 1)[0], row["bike_id"]), {})
            key = {k: v for k, v in row.items() if k not in ("path", "member")}
            bike[tuple(key.values())] = key
    return {k: list(v.values()) for k, v in rides.items()}


def trip_rows(root: str, paths: set[str] | None = None, targets: dict[str, list[str]] = TRIP_ALIASES):
    """(kept rows with lineage, rejects, malformed) over pattern-named archives."""
    kept, rejects, malformed = [], [], []
    for a in landed(root, "trip_archives"):
        name = a["path"].rsplit("/", 1)[1]
        m = ARCHIVE.match(name)
        if not m or (paths is not None and a["path"] not in paths):
            continue
        for member, _ in members_of(a["content"], gtfs=False):
            parsed = parse_member(a["content"], member)
            if parsed is None:
                continue
            header, _, recs = parsed
            norm = [normalize(h) for h in header]
            pos = {}
            for t, aliases in targets.items():
                pos[t] = next((norm.index(al) for al in aliases if al in norm), None)
            for no, fields, n, text in recs:
                if fields is None:
                    malformed.append((a["path"], member, no, n, len(header), text))
                    continue
                raw = {t: (fields[p] if p is not None and fields[p] != "" else None) for t, p in pos.items()}
                st, et = parse_ts(raw["start_time"]), parse_ts(raw["end_time"])
                coords = {c: parse_dec(raw[c]) for c in ("start_lat", "start_lng", "end_lat", "end_lng")}
                reason = None
                if st == "bad":
                    reason = "bad_start_time"
                elif et == "bad":
                    reason = "bad_end_time"
                elif "bad" in coords.values():
                    reason = "bad_coordinate"
                elif et is not None and et < dt.datetime(2011, 1, 1):
                    reason = "end_before_2011"
                if reason:
                    rejects.append((a["path"], member, no, reason))
                    continue
                kept.append({
                    "path": a["path"], "member": member, **raw, "start_time": st, "end_time": et, **coords,
                    "yyyymm": m.group(1),
                })
    return kept, rejects, malformed


def resolve(root: str):
    """{(folder_with_slash, yyyymm): (chosen_path, fallback_used, candidates)}."""
    found = {}
    for a in landed(root, "trip_archives"):
        folder, name = a["path"].rsplit("/", 1)
        m = ARCHIVE.match(name)
        if m:
            found.setdefault((folder + "/", m.group(1)), {})[m.group(2)] = a["path"]
    out = {}
    for k, kinds in found.items():
        chosen = kinds.get("bluebikes") or kinds["hubway"]
        out[k] = (chosen, "bluebikes" not in kinds, len(kinds))
    return out


def months(start: str, as_of: dt.date, cap: int) -> list[str]:
    y, m = int(start[:4]), int(start[4:])
    out = []
    while dt.date(y, m, 1) < as_of.replace(day=1):
        out.append(f"{y}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out[-cap:] if cap else out


def gtfs_rows(root: str, wanted: str):
    """(kept rows, rejects) of one GTFS member kind over every named feed."""
    spec = {
        "stops.txt": [("stop_id", "s"), ("stop_name", "s"), ("stop_lat", "d"), ("stop_lon", "d"),
                      ("location_type", "i"), ("parent_station", "s")],
        "routes.txt": [("route_id", "s"), ("agency_id", "s"), ("route_short_name", "s"), ("route_long_name", "s"),
                       ("route_type", "i")],
        "calendar.txt": [("service_id", "s"), *((day, "i") for day in (
            "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")), ("start_date", "t"), ("end_date", "t")],
    }[wanted]
    kept, rejects = [], []
    for f in landed(root, "gtfs_feeds"):
        m = FEED.match(f["path"].rsplit("/", 1)[1])
        if not m:
            continue
        for member, w in members_of(f["content"], True, (wanted,)):
            if w != wanted:
                continue
            header, _, recs = parse_member(f["content"], member)
            norm = [normalize(h) for h in header]
            for no, fields, n, text in recs:
                if fields is None:
                    rejects.append((f["path"], member, no, "malformed"))
                    continue
                row, reason = {}, None
                for col, kind in spec:
                    v = fields[norm.index(col)]
                    v = None if v == "" else v
                    val = {"s": lambda x: x, "d": parse_dec, "i": parse_int, "t": parse_day}[kind](v)
                    if val == "bad" and reason is None:
                        reason = f"bad_{col}"
                    row[col] = val
                if reason:
                    rejects.append((f["path"], member, no, reason))
                else:
                    if wanted == "calendar.txt":
                        row["agency"] = f["path"].rsplit("/", 1)[0]
                    row["gtfs_snapshot_date"] = dt.date.fromisoformat(m.group(1))
                    kept.append(row)
    return kept, rejects
