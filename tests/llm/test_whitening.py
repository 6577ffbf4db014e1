"""Whitening against numpy's own covariance, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from entryflow.llm import whitening
from entryflow.llm.common import prepare


def frame(spark, rows):
    prepare(spark)
    return spark.createDataFrame([(r,) for r in rows], "vector array<bigint>")


def test_components_equal_those_of_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 3)).astype(int)
    rows = frame(spark, vectors.tolist())
    (model,) = whitening.fit_whitening(rows).values()
    centred = vectors - vectors.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 500)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = rows.select("vector", whitening.whiten({6: model}).alias("w")).select("vector", "w.*")
    for row in found.collect():
        place = np.flatnonzero((vectors == row["vector"]).all(axis=1))[0]
        assert np.abs([c["whitened"] for c in row["components"]]) == pytest.approx(np.abs(expected[place]), abs=1e-9)
        assert row["deviation"] == sum((500 * int(x) - int(s)) ** 2 for x, s in zip(vectors[place], vectors.sum(axis=0)))
        assert row["n"] == 500
    assert model.explained == pytest.approx(values[::-1][:4] / values.sum(), rel=1e-12)
    assert whitening.identity_error(found) < 1e-9


def test_odd_vectors(spark):
    """Lengths have models of their own; null, empty and lonely vectors have no components."""
    top = 2**63 - 1
    rows = frame(spark, [None, [], [5], [1, 2], [3, 4], [3, 5], [top, -top, 0], [-top, top, 0], [0, 0, 1]])
    models = whitening.fit_whitening(rows)
    found = [r["w"] for r in rows.select(whitening.whiten(models).alias("w")).collect()]
    assert found[:2] == [None, None]
    assert found[2]["deviation"] == 0 and found[2]["components"] == []
    assert [len(w["components"]) for w in found[3:]] == [2, 2, 2, 1, 1, 1]
    assert found[6]["deviation"] is None  # more than 38 digits
    assert np.array([w["components"][0]["whitened"] for w in found[6:]]) ** 2 == pytest.approx([1.5, 1.5, 0])
    assert whitening.fit_whitening(rows.limit(0)) == {}


def test_all_embeddings_are_whitened(spark, tmp_path):
    rows = [(i, [0.1 * i, float(i % 3)], "x") for i in range(20)] + [(20, [0.0, 0.0], "x"), (21, None, "x"), (22, [float("nan"), 1.0], None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert {(r["vec_id"], r["component"]) for r in found} == {(i, c) for i in range(21) for c in (1, 2)}
    assert {r["n"] for r in found} == {20} and found[0]["identity_error"] < 1e-9
