"""Operators on rows that share an id or have none (made-up texts and vectors)."""

from velolake.llm import simhash, voronoi


def test_near_duplicates_are_dropped_by_row(spark):
    one, two = " ".join("abcdefghijklmnop"), " ".join("QRSTUVWXYZ123456")
    rows = [(1, one, 0), (1, two, 0), (None, "x y z " * 9, 1), (None, "x y z " * 9, 2), (5, two, 3), (7, None, 4), (None, None, 5), (8, one + "!", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key int")
    kept = simhash.drop_near_duplicates(docs, shingle=1, max_bits=4)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect() if r.row_key != 6) == sorted([(1, one), (1, two), (0, "x y z " * 9), (7, "")])


def test_a_repeated_query_row_finds_the_others(spark):
    rows = [(1, [1.0, 1.0])] * 8 + [(i, [1.0, i / 100]) for i in range(2, 40)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = voronoi.top_k(vectors, vectors.where("vec_id = 1"), 5).collect()
    assert sorted((r.rank, r.vec_id) for r in got) == [(1, 39), (2, 38), (3, 37), (4, 36), (5, 35)]
