"""Executor-side helpers that open ZIP archives and cut their CSV members into records.

Spark has no ZIP reader, so this is the one step that runs Python on executors: each
task inflates the archives of its partition and yields Arrow batches of bounded size.
Everything after that (binding columns by name, typing, filtering) is Catalyst work.

Record rules: text is UTF-8 with an optional leading BOM; a record ends at LF or CRLF
outside double quotes; inside quotes a doubled quote is a literal quote and line breaks
belong to the field; the first record is the header; a final empty line is not a record.
A record is malformed when its field count differs from the header's, its quotes are
unbalanced, or its bytes are not valid UTF-8.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Executors receive these functions by value, so they need only pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOM = b"\xef\xbb\xbf"
# Candidate delimiters in tie-break order: comma, semicolon, pipe, tab.
DELIMITERS = (",", ";", "|", "\t")
# Rows per Arrow batch handed back to the JVM.
BATCH_ROWS = 8192
# Bytes read per step while looking for the end of a header record.
HEADER_CHUNK = 64 * 1024
# Bytes inflated per step while reading a member, and records split per call.
READ_CHUNK = 8 * 1024 * 1024
SPLIT_BATCH = 4096

MEMBER_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("member", pa.string()),
        ("entry_no", pa.int32()),
        ("uncompressed_bytes", pa.int64()),
    ]
)

HEADER_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("member", pa.string()),
        ("uncompressed_bytes", pa.int64()),
        ("wanted", pa.string()),
        ("header_line", pa.string()),
        ("delimiter", pa.string()),
        ("header", pa.list_(pa.string())),
    ]
)

RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("member", pa.string()),
        ("wanted", pa.string()),
        ("record_no", pa.int64()),
        ("fields", pa.list_(pa.string())),
        ("n_fields", pa.int32()),
        ("expected", pa.int32()),
        ("malformed", pa.bool_()),
        ("record", pa.string()),
    ]
)


def base_name(member: str) -> str:
    """The member's name after its last ``/``."""
    return member.rsplit("/", 1)[-1]


def is_csv_data(member: str) -> bool:
    """A trip data member: ends with .csv in any case, and is not resource-fork junk."""
    return member.lower().endswith(".csv") and not base_name(member).startswith("._")


class MemberRule:
    """Which members of an archive to read.

    ``names`` empty: every CSV data member (trip archives). Otherwise each wanted name is
    looked up by the whole stored path, lower-cased; of several matches the one stored
    last wins, and a member inside a folder never matches a bare name.
    """

    def __init__(self, names: tuple[str, ...] = ()):
        self.names = tuple(n.lower() for n in names)

    def pick(self, zf: zipfile.ZipFile) -> list[tuple[str, str | None]]:
        entries = [i.filename for i in zf.infolist() if not i.is_dir()]
        if not self.names:
            return [(m, None) for m in entries if is_csv_data(m)]
        by_lower = {}
        for m in entries:
            by_lower[m.lower()] = m
        return [(by_lower[w], w) for w in self.names if w in by_lower]


def open_zip(content: bytes) -> zipfile.ZipFile | None:
    """The archive, or None when the bytes are not a ZIP."""
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, OSError, ValueError):
        return None


def detect_delimiter(header_line: str) -> str:
    """The most frequent of comma, semicolon, pipe and tab; ties in that order."""
    counts = [header_line.count(d) for d in DELIMITERS]
    return DELIMITERS[counts.index(max(counts))]


def split_fields(text: str, delimiter: str) -> list[str]:
    """Fields of one record, split at the delimiter outside double quotes; a doubled quote is a literal quote.

    Quotes open and close wherever they stand, the rule by which records are cut.
    """
    if '"' not in text:
        return text.split(delimiter)
    parts = text.split('"')
    fields, field = [], []
    for i, part in enumerate(parts):
        if i % 2:  # inside quotes
            field.append(part)
        elif part == "" and 0 < i < len(parts) - 1:  # a quote closed and opened again
            field.append('"')
        else:
            first, *more = part.split(delimiter)
            field.append(first)
            for piece in more:
                fields.append("".join(field))
                field = [piece]
    fields.append("".join(field))
    return fields


def _line_lists(chunks: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Lists of lines of a byte stream split at LF, BOM removed, like ``data.split(b"\\n")``.

    The piece after the last LF is kept only when it is not empty, and a final empty
    line (LF LF or CRLF CRLF at the end) is dropped, so it never becomes a record. Only
    one chunk and one held-back line are in memory at a time.
    """
    tail = b""
    start = b""
    held: bytes | None = None
    for chunk in chunks:
        if start is not None:
            # Gather the first bytes until a leading BOM can be recognised.
            start += chunk
            if len(start) < len(BOM) and start == BOM[: len(start)]:
                continue
            chunk = start[len(BOM):] if start.startswith(BOM) else start
            start = None
        parts = (tail + chunk).split(b"\n")
        tail = parts.pop()
        if parts:
            out = parts[:-1] if held is None else [held, *parts[:-1]]
            held = parts[-1]
            if out:
                yield out
    if start:
        tail = start
    if tail in (b"", b"\r"):
        # The stream ended with LF (then the held line is the last one) or with a lone
        # CR line (itself the final empty line).
        if held is not None and (tail == b"\r" or held not in (b"", b"\r")):
            yield [held]
    else:
        yield [tail] if held is None else [held, tail]


def _strip_cr(line: bytes) -> bytes:
    return line[:-1] if line.endswith(b"\r") else line


def _record_lists(line_lists: Iterator[list[bytes]]) -> Iterator[list[tuple[bytes, bool]]]:
    """Records of each list of lines: a line is a record unless a quote stays open.

    Lists without any double quote (the common case) are taken whole; otherwise lines
    are joined while the count of quotes is odd.
    """
    pending: list[bytes] = []
    quotes = 0
    for lines in line_lists:
        if not pending and b'"' not in b"".join(lines):
            yield [(line[:-1] if line.endswith(b"\r") else line, True) for line in lines]
            continue
        out = []
        for line in lines:
            q = line.count(b'"')
            if not pending and not q & 1:
                out.append((line[:-1] if line.endswith(b"\r") else line, True))
                continue
            pending.append(line)
            quotes += q
            if quotes % 2 == 0:
                rec = b"\n".join(pending) if len(pending) > 1 else pending[0]
                out.append((_strip_cr(rec), True))
                pending = []
                quotes = 0
        if out:
            yield out
    if pending:
        yield [(_strip_cr(b"\n".join(pending)), False)]


def iter_raw_records(data: bytes) -> Iterator[tuple[bytes, bool]]:
    """Yield (record bytes without its line break, quotes balanced)."""
    for records in _record_lists(_line_lists(iter([data]))):
        yield from records


def member_record_lists(fh, chunk_size: int = READ_CHUNK) -> Iterator[list[tuple[bytes, bool]]]:
    """Records of an open member in lists, read in chunks of ``chunk_size`` bytes."""
    return _record_lists(_line_lists(iter(lambda: fh.read(chunk_size), b"")))


def iter_member_records(fh, chunk_size: int = READ_CHUNK) -> Iterator[tuple[bytes, bool]]:
    """Records of an open member, read in chunks of ``chunk_size`` bytes."""
    for records in member_record_lists(fh, chunk_size):
        yield from records


def read_header(zf: zipfile.ZipFile, member: str) -> bytes:
    """Bytes of the first record of a member, read incrementally."""
    buf = b""
    with zf.open(member) as fh:
        while True:
            chunk = fh.read(HEADER_CHUNK)
            buf += chunk
            start = len(BOM) if buf.startswith(BOM) else 0
            quotes = 0
            pos = start
            while True:
                nl = buf.find(b"\n", pos)
                if nl < 0:
                    break
                quotes += buf.count(b'"', pos, nl)
                if quotes % 2 == 0:
                    return buf[:nl + 1]
                pos = nl + 1
            if not chunk:
                return buf


def _decode(raw: bytes) -> tuple[str, bool]:
    try:
        return raw.decode("utf-8"), True
    except UnicodeDecodeError:
        return raw.decode("utf-8", errors="replace"), False


def header_of(raw_member_head: bytes) -> tuple[str, str, list[str]]:
    """(header line, delimiter, header fields) from the first bytes of a member."""
    first = next(iter_raw_records(raw_member_head), (b"", True))[0]
    text, _ = _decode(first)
    line = text.split("\n", 1)[0].rstrip("\r")
    delim = detect_delimiter(line)
    return line, delim, split_fields(text, delim)


def _rows_to_batch(cols: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(cols[f.name], type=f.type) for f in schema], schema=schema)


class _Buffer:
    def __init__(self, schema: pa.Schema):
        self.schema = schema
        self.cols: dict[str, list] = {f.name: [] for f in schema}
        self.n = 0

    def add(self, *values) -> None:
        for f, v in zip(self.schema, values):
            self.cols[f.name].append(v)
        self.n += 1

    def extend(self, n: int, **columns) -> None:
        """Append ``n`` rows given column-wise (each value a sequence of ``n`` items)."""
        for name, values in columns.items():
            self.cols[name].extend(values)
        self.n += n

    def full(self) -> bool:
        return self.n >= BATCH_ROWS

    def flush(self) -> pa.RecordBatch:
        batch = _rows_to_batch(self.cols, self.schema)
        self.cols = {f.name: [] for f in self.schema}
        self.n = 0
        return batch


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            yield path, contents[i].as_py()


def list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per non-directory entry of every archive (central directory only)."""
    out = _Buffer(MEMBER_SCHEMA)
    for path, content in _archives(batches):
        zf = open_zip(content)
        if zf is None:
            continue
        entries = [i for i in zf.infolist() if not i.is_dir()]
        for n, info in enumerate(entries):
            out.add(path, info.filename, n, info.file_size)
            if out.full():
                yield out.flush()
    if out.n:
        yield out.flush()


# What reading a member with damaged data raises.
DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError)


def is_intact(zf: zipfile.ZipFile) -> bool:
    """Whether an archive has CSV data members that all inflate and match their checksums."""
    members = [m for m, _ in MemberRule().pick(zf)]
    try:
        for member in members:
            with zf.open(member) as fh:
                while fh.read(READ_CHUNK):
                    pass
    except DAMAGED:
        return False
    return bool(members)


def intact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of intact trip archives."""
    for path, content in _archives(batches):
        zf = open_zip(content)
        if zf is not None and is_intact(zf):
            yield pa.record_batch([pa.array([path])], ["path"])


def read_headers(rule: MemberRule):
    """An Arrow batch function yielding the header of every picked member."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Buffer(HEADER_SCHEMA)
        for path, content in _archives(batches):
            zf = open_zip(content)
            if zf is None:
                continue
            for member, wanted in rule.pick(zf):
                line, delim, fields = header_of(read_header(zf, member))
                out.add(path, member, zf.getinfo(member).file_size, wanted, line, delim, fields)
                if out.full():
                    yield out.flush()
        if out.n:
            yield out.flush()

    return run


def split_all(texts: list[str], delimiter: str) -> list[list[str]]:
    """Fields of many records."""
    return [split_fields(t, delimiter) for t in texts]


def _rest(first: list, more: Iterator[list]) -> Iterator[list]:
    if first:
        yield first
    yield from more


def _slices(lists: Iterator[list], n: int) -> Iterator[list]:
    """Re-cut a stream of lists into lists of about ``n`` items."""
    batch: list = []
    for items in lists:
        batch.extend(items)
        while len(batch) >= n:
            yield batch[:n]
            batch = batch[n:]
    if batch:
        yield batch


def read_records(rule: MemberRule):
    """Cut every picked member into records; numbering starts after the header.

    Members are inflated as a stream and handled in slices of records, so memory stays
    bounded by the read chunk and the Arrow batch, whatever the member's size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Buffer(RECORD_SCHEMA)
        for path, content in _archives(batches):
            zf = open_zip(content)
            if zf is None:
                continue
            for member, wanted in rule.pick(zf):
                try:
                    with zf.open(member) as fh:
                        lists = member_record_lists(fh)
                        first_list = next(lists, None)
                        if not first_list:
                            continue
                        head_text, _ = _decode(first_list[0][0])
                        delim = detect_delimiter(head_text.split("\n", 1)[0].rstrip("\r"))
                        expected = len(split_fields(head_text, delim))
                        no = 0
                        for raw in _slices(_rest(first_list[1:], lists), SPLIT_BATCH):
                            k = len(raw)
                            decoded = [_decode(r) for r, _ in raw]
                            split = split_all([t for t, _ in decoded], delim)
                            counts = [len(f) for f in split]
                            bad = [(not ok) or (not balanced) or c != expected
                                   for (_, balanced), (_, ok), c in zip(raw, decoded, counts)]
                            out.extend(
                                k,
                                path=[path] * k,
                                member=[member] * k,
                                wanted=[wanted] * k,
                                record_no=range(no + 1, no + k + 1),
                                fields=[None if b else f for b, f in zip(bad, split)],
                                n_fields=counts,
                                expected=[expected] * k,
                                malformed=bad,
                                record=[t if b else None for b, (t, _) in zip(bad, decoded)],
                            )
                            no += k
                            if out.full():
                                yield out.flush()
                except DAMAGED as error:
                    raise ValueError(f"damaged archive {path}, member {member}: {error}") from error
        if out.n:
            yield out.flush()

    return run
