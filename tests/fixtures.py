"""Small landing folders built in the test process: ZIP archives of CSV members.

All contents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

LANDING_SCHEMA = pa.schema([
    ("path", pa.string()),
    ("modificationTime", pa.timestamp("us", tz="UTC")),
    ("length", pa.int64()),
    ("content", pa.binary()),
])


def zip_bytes(members: dict[str, bytes | str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data.encode("utf-8") if isinstance(data, str) else data)
    return buf.getvalue()


def write_landing(folder, table: str, files: list[tuple[str, dict[str, bytes | str] | bytes, dt.datetime]]) -> None:
    rows = []
    for path, members, landed in files:
        content = members if isinstance(members, bytes) else zip_bytes(members)
        rows.append({"path": path, "modificationTime": landed.replace(tzinfo=dt.timezone.utc),
                     "length": len(content), "content": content})
    pq.write_table(pa.Table.from_pylist(rows, schema=LANDING_SCHEMA), f"{folder}/{table}.parquet")


def csv_text(header: list[str], rows: list[list[str]], delim: str = ",", newline: str = "\n", bom: bool = False) -> str:
    def q(v: str) -> str:
        return '"' + v.replace('"', '""') + '"' if any(c in v for c in (delim, '"', "\n")) else v

    lines = [delim.join(q(h) for h in header)] + [delim.join(q(v) for v in r) for r in rows]
    return ("﻿" if bom else "") + newline.join(lines) + newline
