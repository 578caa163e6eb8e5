"""Whitened vectors against numpy on small tables with odd rows."""

import numpy as np
import pytest

from velolake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, number int, place string"


@pytest.mark.parametrize("rows_per_block", [7, 1024])
def test_whitening_equals_numpy(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(whitening, "ROWS", rows_per_block)
    monkeypatch.setattr(whitening, "COLUMNS", 5 if rows_per_block == 7 else 1024)
    draw = np.random.default_rng(1)
    data = (draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12)) * 0.1).astype("float32")
    data[5] = data[4]
    odd = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(data)] + [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(None, data[0].tolist(), 0, "x")]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA), components=8, scale=1024, shift=100_000).collect()

    x = np.floor(np.vstack([data, data[:1]]).astype(float) * 1024).astype(int) + 100_000
    n, total = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov((x - total / n).T, bias=True))
    wanted = (x - total / n) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert sorted(r.vec_id for r in got if r.vec_id is not None) == list(range(300)) and len(got) == n
    at = [300 if r.vec_id is None else r.vec_id for r in got]
    mine = np.array([r.whitened for r in got])
    assert np.allclose(np.abs(mine), np.abs(wanted[at]), atol=1e-8)
    assert np.allclose(np.abs((mine * wanted[at]).mean(0)), 1)  # one sign for a whole component
    assert all(r.n == n and r.deviation == int(((n * x[i] - total) ** 2).sum()) and r.identity_error < 1e-9 for r, i in zip(got, at))
    assert np.allclose(got[0].explained, values[::-1][:8] / values.sum(), rtol=1e-9)


def test_flat_and_empty_tables(spark):
    flat = spark.createDataFrame([(i, [1.0, float(i), 2.0 * i], 0, "x") for i in range(4)], SCHEMA)
    for r in whitening.whiten(flat).collect():
        assert len(r.whitened) == 3 and r.whitened[1:] == [0, 0] and abs(r.identity_error) < 1e-9
    same = whitening.whiten(flat.limit(1).union(flat.limit(1))).collect()
    assert [r.whitened for r in same] == [[0, 0, 0]] * 2 and same[0].deviation == 0
    assert whitening.whiten(flat.limit(0)).count() == 0
