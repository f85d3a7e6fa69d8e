import numpy as np
import pytest

from clubledger.llm.vector_search import top_products

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, queries, k=5):
    whole = [(i, [int(np.floor(256.0 * float(np.float32(x)))) for x in v]) for i, v in rows
             if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, a in {i: v for i, v in whole if i in queries}.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:k]
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_equals_brute_force(spark, spread):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 12)) * np.exp(rng.normal(size=(600, 1)) * spread)
    vectors[:40] = vectors[40] + rng.normal(size=(40, 12)) * 1e-3  # near copies: high cosines, many ties
    vectors[50:60] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = top_products(df, df.where("vec_id % 10 = 0"), bucket_size=100, query_block=25, seeds=30)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, set(range(0, 600, 10)))


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]),
            (5, [0.5, 0.5]), (6, [3e30, -1.0]), (7, [-1.0, -1.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).withColumnsRenamed({"label": "score"})
    got = [tuple(r) for r in top_products(df, df.where("vec_id in (0, 1)")).collect()]
    assert [(r[1], r[2]) for r in got] == [(1, 6), (2, 5), (3, 7)]
    assert top_products(df.limit(0), df).count() == 0


def test_a_query_id_that_repeats_with_a_null_vector_is_answered(spark):
    df = spark.createDataFrame([(0, None, 1)] * 5 + [(0, [1.0], 1), (1, [2.0], 1)], SCHEMA)
    assert [tuple(r) for r in top_products(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
