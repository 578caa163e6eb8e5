"""Benchmark passages against a brute-force scan, on invented texts with odd rows."""

import hashlib
import random
import re

import pytest

from velolake.llm import decontamination, jobs

SIGNS = "abcdefgh"


def invented(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(SIGNS).upper() + draw.choice(SIGNS) + draw.choice([" ", ", ", "\n", "-", ". "]) for _ in range(n))


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def scan(text, items, window=10):
    """Numbers of the hit words of ``text`` and the items found, window by window."""
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        wanted = words(passage)
        size = min(window, len(wanted))
        for at in range(len(wanted) - size + 1 if size else 0):
            for i in range(len(own) - size + 1):
                if own[i:i + size] == wanted[at:at + size]:
                    hit |= set(range(i + 1, i + size + 1))
                    found |= {str(item)} - {"None"}
    return hit, sorted(found)


ITEMS = [(1, invented(1, 30)), (2, invented(2, 12)), (10, invented(1, 15)), (3, "Été ÉTÉ 中文"), (4, ""), (5, None), (6, "?!"),
         (7, "rare"), (7, "rare"), (None, "unnamed thing")]
TEXTS = [invented(3, 200), invented(4, 9) + invented(1, 30) + "after " + invented(1, 30), invented(2, 12).lower(), invented(2, 11)[:-1],
         "Été ÉTÉ 中文 and été ÉTÉ 中文", "Été été 中文", None, "", "...", "so rare, RARE!", "an unnamed thing", invented(5, 20_000) + invented(2, 12),
         " 12 rare\x00rare rare"]


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 0) for i, t in enumerate(TEXTS)] + [(1, TEXTS[1], "x", 1), (None, TEXTS[9], None, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, hits string, text_key int")


def test_passages_are_found_word_by_word(docs, items):
    wanted = [(str(r.doc_id), len(words(r.text)), *scan(r.text, ITEMS)) for r in docs.collect()]
    got = [(str(r.doc_id), r.n_words, set(r.hits), r["items"]) for r in decontamination.find_passages(docs, items).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_empty_tables(docs, items):
    assert decontamination.find_passages(docs.limit(0), items).count() == 0
    clean = decontamination.find_passages(docs, items.limit(0)).collect()
    assert len(clean) == len(TEXTS) + 2 and not any(r.hits or r["items"] for r in clean)
    assert decontamination.remove_passages(docs, items.limit(0)).exceptAll(docs).count() == 0


def test_removal_cuts_passages_and_drops_bare_documents(docs, items):
    left = decontamination.remove_passages(docs, items, max_share=0.7)
    assert left.columns == docs.columns
    got = {r.doc_id: r.text for r in left.collect()}
    assert 1 not in got and 2 not in got  # nearly every word lies in a passage
    assert got[4] == "and été ÉTÉ 中文"  # only A-Z have a lower case here
    assert got[0] == TEXTS[0] and got[6] is None and got[7] == "" and got[8] == "..."
    assert got[9] == "so " and got[10] == "an "
    assert got[11] == TEXTS[11][:len(TEXTS[11]) - len(invented(2, 12))]
    assert all(not scan(got[i], ITEMS)[0] for i in got if i is not None)


def test_digests(spark, docs, items, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    for r in jobs.benchmark_leaks(spark, str(tmp_path)).where("doc_id is not null").collect():
        hit, found = scan(TEXTS[r.doc_id], ITEMS)
        assert (r.n_hit, r.n_items, r.contaminated) == (len(hit), len(found), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
