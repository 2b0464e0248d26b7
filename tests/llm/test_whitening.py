"""Whitening against sums in plain whole numbers; all vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmarts.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string"


@pytest.mark.parametrize("spread", [1, 60, 10**6, 2**44])
def test_products_of_bit_planes_are_exact(spread):
    rows = np.random.default_rng(1).integers(-spread, spread, (200, 5)) + 10**6
    sums, cross = whitening.products(rows)
    plain = [[int(x) for x in row] for row in rows]
    assert sums.tolist() == [sum(c) for c in zip(*plain)]
    assert cross.tolist() == [[sum(r[i] * r[j] for r in plain) for j in range(5)] for i in range(5)]


def made_up(n=300, width=6):
    pick = np.random.default_rng(4)
    return (pick.normal(size=(n, width)) @ pick.normal(size=(width, width)) + 9).astype(np.float32)


def test_whitened_vectors_have_no_covariance(spark, tmp_path):
    points = made_up()
    rows = [(2**60 + i, v.tolist(), "taken") for i, v in enumerate(points)]
    odd = [(1, None, None), (2, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (3, [math.nan] * 6, None), (4, [math.inf] * 6, None), (5, [], None)]
    frame = spark.createDataFrame(rows + odd, SCHEMA)
    model = whitening.fit(frame, "embedding")
    whole = [[math.floor(64 * float(c)) + 10**6 for c in v] for v in points]
    n, sums = len(whole), [sum(c) for c in zip(*whole)]
    found = {r["vec_id"]: r for r in whitening.whitened(frame, "embedding", model).collect()}
    assert model.count == n and sorted(found) == [i for i, *_ in rows]
    assert [int(found[2**60 + i]["deviation"]) for i in range(n)] == [sum((n * x - s) ** 2 for x, s in zip(v, sums)) for v in whole]
    white = np.array([found[2**60 + i]["components"] for i in range(n)])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(6), atol=1e-9) and model.identity_error < 1e-9
    centred = np.array(whole) - np.array(sums) / n
    values = np.sort(np.linalg.eigvalsh(np.cov(centred.T, bias=True)))[::-1]
    assert np.allclose(model.variances, values) and np.allclose(model.explained, values / values.sum())

    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    listed = whitening.whitened_embeddings(spark, str(tmp_path))
    assert listed.groupBy("vec_id").agg(F.count("*").alias("n"), F.max("component").alias("c")).where("n = 6 and c = 6").count() == n
    assert listed.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([(1, None, None)], SCHEMA)
    assert whitening.fit(none, "embedding") is None
    assert whitening.whitened(none, "embedding", None).columns == ["vec_id", "embedding", "deviation", "components"]
    assert whitening.whitened(none, "embedding", None).count() == 0
    alike = spark.createDataFrame([(None, [0.5, 0.25], "x")] * 3, SCHEMA)
    rows = whitening.whitened(alike, "embedding", whitening.fit(alike, "embedding")).collect()
    assert [(r["vec_id"], int(r["deviation"]), r["components"]) for r in rows] == [(None, 0, [])] * 3
    line = spark.createDataFrame([(i, [i / 64, 2 * i / 64], None) for i in range(5)], SCHEMA)
    assert len(whitening.fit(line, "embedding").variances) == 1


def test_vectors_of_several_lengths_are_refused(spark):
    mixed = spark.createDataFrame([(1, [1.0], None), (2, [1.0, 2.0], None)], SCHEMA)
    with pytest.raises(Exception, match="length"):
        whitening.fit(mixed, "embedding")
