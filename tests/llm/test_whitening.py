"""Whitening against a direct eigendecomposition, and odd tables."""

import numpy as np
import pytest

from citeweave.llm import jobs, whitening


def frame(spark, x):
    return spark.createDataFrame([(k, row, 1.5) for k, row in enumerate(x.tolist())], "vec_id long, vector array<long>, Whitened double")


@pytest.mark.parametrize("size, scale", [(90, 1.0), (90, 1000.0), (6, 1.0)])
def test_whitening_equals_direct_eigenvectors(spark, size, scale):
    rng = np.random.default_rng(4)
    x = np.rint(rng.normal(size=(700, size)) * 50 * np.r_[scale, np.linspace(2, 1, size - 1)] + 1_000_000).astype(np.int64)
    x[300:400] = x[300]  # repeated vectors
    table = frame(spark, x)
    model = whitening.fit_whitening(table, components=32)
    found = whitening.add_whitened(table, model).orderBy("vec_id").toPandas()
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    want, got = centred @ axes / np.sqrt(values), np.stack(found["whitened"])
    assert np.allclose(got * np.sign((want * got).sum(0)), want, atol=1e-8)
    assert np.allclose(model.explained, values / centred.var(0).sum()) and model.identity_error < 1e-8
    assert (found["deviation"] == np.square(x * len(x) - x.sum(0)).sum(1)).all()


def test_flat_empty_and_uneven_tables(spark):
    flat = frame(spark, np.full((5, 3), 7))
    model = whitening.fit_whitening(flat)
    assert [(row.whitened, row.deviation) for row in whitening.add_whitened(flat, model).collect()] == [([], 0)] * 5
    empty = flat.where("false")
    assert whitening.add_whitened(empty, whitening.fit_whitening(empty)).count() == 0
    line = frame(spark, np.outer(np.arange(9), [1, 2, 3]))
    assert whitening.fit_whitening(line).axes.shape == (3, 1)
    with pytest.raises(ValueError, match=r"found \[2, 3\]"):
        whitening.fit_whitening(flat.union(frame(spark, np.ones((1, 2), int))))


def test_deviations_beyond_64_bits_are_null(spark):
    table = frame(spark, np.array([[-(1 << 40)], [1 << 40], [0]]))
    found = whitening.add_whitened(table, whitening.fit_whitening(table)).orderBy("vec_id").collect()
    assert [row.deviation for row in found] == [None, None, 0]


def test_embeddings_with_missing_entries_take_no_part(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(k, row) for k, row in enumerate(rng.normal(size=(60, 5)).tolist())]
    odd = [(90, None), (91, [None] * 5), (92, [float("nan")] * 5), (93, [float("inf")] * 5), (None, [0.0] * 5), (0, rows[0][1])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.embedding_whitening(spark, str(tmp_path)).toPandas()
    assert len(found) == 62 * 5 and (found["n"] == 62).all() and found["vec_id"].isna().sum() == 5
    assert set(found["component"]) == {1, 2, 3, 4, 5} and found["explained"].groupby(found["component"]).first().sum() == pytest.approx(1)
