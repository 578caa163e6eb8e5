"""Unit behaviour: month plans, name normalisation, record cutting, alias binding."""

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from velolake.functions import parse
from velolake.functions.months import month_plan
from velolake.functions.text import normalize_name, rider_class
from velolake.operators.graph import connected_components
from velolake.sources import zipcsv
from velolake.sources.archives import raise_on_missing, spread


@pytest.mark.parametrize("start,as_of,cap,want", [
    ("202301", "2024-03-15", 2, ["202401", "202402"]),
    ("202402", "2024-03-01", 2, ["202402"]),
    ("202403", "2024-03-31", 2, []),
    ("202311", "2024-01-01", 5, ["202311", "202312"]),
    ("202311", "2024-02-15", 0, ["202311", "202312", "202401"]),
    ("202201", "2025-01-06", 0, [f"{y}{m:02d}" for y in (2022, 2023, 2024) for m in range(1, 13)]),
])
def test_month_plan(start, as_of, cap, want):
    assert month_plan(start, as_of, cap) == want


def test_month_plan_rejects_negative_cap():
    with pytest.raises(ValueError):
        month_plan("202301", "2024-01-01", -1)


NAMES = [
    (" Start Station ID ", "start_station_id"),
    ("Trip-Duration (sec)", "trip_duration_sec"),
    ("Start.Time", "start_time"),
    ("End-Station Code", "end_station_code"),
    ("__x__", "x"),
    ("a _ b", "a___b"),
    ("Durée", "durée"),
    ("%%", ""),
]


def test_normalize_examples(spark):
    df = spark.createDataFrame(NAMES, "raw string, want string")
    got = df.select("want", normalize_name(F.col("raw")).alias("got")).collect()
    assert [(r.want, r.got) for r in got] == [(w, w) for _, w in NAMES]


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x250), max_size=20))
def test_normalize_idempotent_and_matches_rule(spark, raw):
    once, twice = spark.createDataFrame([(raw,)], "raw string").select(
        normalize_name(F.col("raw")).alias("a")).select("a", normalize_name(F.col("a")).alias("b")).first()
    assert once == twice == brute.normalize(raw)


def test_rider_class(spark):
    rows = [(" Subscriber ",), ("MEMBER",), ("Customer",), ("casual",), ("Dependent",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "m string").select(rider_class(F.col("m"))).collect()]
    assert got == ["member", "member", "casual", "casual", None, None]


@pytest.mark.parametrize("data,want", [
    (b"h\na\nb\n", [(b"h", True), (b"a", True), (b"b", True)]),
    (b"\xef\xbb\xbfh\r\na\r\n", [(b"h", True), (b"a", True)]),
    (b'h\n"x\ny",z\n', [(b"h", True), (b'"x\ny",z', True)]),
    (b"h\na\n\n", [(b"h", True), (b"a", True)]),
    (b'h\n"open\nrest', [(b"h", True), (b'"open\nrest', False)]),
    (b"h", [(b"h", True)]),
])
def test_record_cutting(data, want):
    assert list(zipcsv.iter_raw_records(data)) == want
    assert brute.cut_records(data) == want


@pytest.mark.parametrize("line,want", [
    ("a,b;c", ","), ("a;b;c,d", ";"), ("a|b|c", "|"), ("a\tb\tc", "\t"), ("a;b,c", ","), ("abc", ","),
    ("a;b|c|d;e", ";"),
])
def test_delimiter(line, want):
    assert zipcsv.detect_delimiter(line) == want == brute.delimiter(line)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.text(alphabet='ab ,;"\n', max_size=5), min_size=1, max_size=4), min_size=1, max_size=5))
def test_split_matches_quote_rules(rows):
    from tests.fixtures import csv_text

    width = len(rows[0])
    rows = [r[:width] + [""] * (width - len(r)) for r in rows]
    # A one-column empty value writes an empty line, which is not a record at the end.
    assume(not (width == 1 and rows[-1] == [""]))
    text = csv_text([f"c{i}" for i in range(width)], rows).encode()
    records = list(zipcsv.iter_raw_records(text))
    assert len(records) == len(rows) + 1
    fields = zipcsv.split_all([r.decode() for r, _ in records[1:]], ",")
    assert fields == rows


def test_member_rule():
    from tests.fixtures import zip_bytes

    # Made-up archive entries: nested, upper-case, resource-fork junk and a text file.
    zf = zipcsv.open_zip(zip_bytes({"a/t.csv": "x", "b/t.csv": "y", "__MACOSX/._t.csv": "z", "DATA.CSV": "w",
                                    "notes.txt": "n"}))
    assert [m for m, _ in zipcsv.MemberRule().pick(zf)] == ["a/t.csv", "b/t.csv", "DATA.CSV"]
    gz = zipcsv.open_zip(zip_bytes({"feed/stops.txt": "x", "Stops.TXT": "y", "routes.txt": "r"}))
    assert zipcsv.MemberRule(("stops.txt", "routes.txt")).pick(gz) == [("Stops.TXT", "stops.txt"),
                                                                      ("routes.txt", "routes.txt")]


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=60).map(lambda b: b.replace(b"\x00", b"a")), st.sampled_from([b"", b"\xef\xbb\xbf"]),
       st.integers(min_value=1, max_value=9))
def test_streamed_cutting_equals_whole(data, bom, chunk):
    import io

    data = bom + data.replace(b"x", b'"').replace(b"y", b"\n").replace(b"z", b"\r")
    whole = list(zipcsv.iter_raw_records(data))
    assert list(zipcsv.iter_member_records(io.BytesIO(data), chunk)) == whole
    assert whole == brute.cut_records(data)


def test_row_digest_separates_rows_like_distinct(spark):
    from velolake.streaming.trips import row_digest

    # Made-up rows: NULL placement, the text "null", and signed zero.
    rows = [("a", None, 0.0), (None, "a", 0.0), ("null", None, 0.0), ("a", None, -0.0), ("a", None, 0.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    keys = df.select(row_digest(df, ["x", "y", "z"]).alias("k")).distinct().count()
    assert keys == df.distinct().count() == 3


def test_split_fields_follows_the_record_cutters_quotes():
    # Made-up records with quotes, delimiters and carriage returns in odd places.
    long = "x," * 100_000
    cases = {f'a,"{long}",b': ["a", long, "b"], "a\rb,c": ["a\rb", "c"], 'a "b,c" d,e': ["a b,c d", "e"],
             '"a""b",""': ['a"b', ""], "": [""], ",": ["", ""], '"a\n",b': ["a\n", "b"]}
    assert {text: zipcsv.split_fields(text, ",") for text in cases} == cases
    assert all(brute.split(text, ",") == fields for text, fields in cases.items())


def test_values_with_a_trailing_line_break_do_not_parse(spark):
    rows = spark.createDataFrame([("2024-01-01 00:00:00\n", "42.1\n", "7\n")], "t string, d string, n string")
    parsed = rows.select(parse.parse_timestamp(F.col("t")), parse.parse_double(F.col("d")), parse.parse_long(F.col("n")))
    assert tuple(parsed.first()) == (None, None, None)


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.createDataFrame([(900, 900), (901, 902), (902, 901)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain.union(apart)).collect()}
    assert found == {n: 1 for n in range(1, 301)} | {900: 900, 901: 901, 902: 901}


def test_one_task_does_not_get_all_archives(spark):
    rows = spark.range(400).select(F.format_string("a%d.zip", "id").alias("path")).coalesce(1)
    per_task = spread(rows).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_task) < 100


def test_every_missing_month_is_named(spark):
    rows = spark.range(1100).select(F.format_string("f%d", "id").alias("folder"), F.explode(F.array(F.lit("202401"), F.lit("202402"))).alias("yyyymm"))
    with pytest.raises(FileNotFoundError, match="202401.*202402"):
        raise_on_missing(rows)
