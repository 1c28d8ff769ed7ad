"""Hard negatives against all inner products. All vectors are made up."""

import numpy as np
from pyspark.sql import functions as F

from hourlypanel.llm import hard_negatives
from hourlypanel.llm.hard_negatives import mine_hard_negatives

KIND = "vec_id long, embedding array<double>, label int, rank string"  # the last name clashes with a result's
COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def direct(rows, every):
    """The result from the scores of all pairs, in whole Python numbers."""
    vectors = {i: np.floor(np.array(v) * 256).astype(int).tolist() for i, v, label, _ in rows if label is not None}
    labels, result = {r[0]: r[2] for r in rows}, set()
    for a in (i for i in vectors if i % every == 0):
        scores = sorted((-sum(x * y for x, y in zip(vectors[a], vectors[i])), i) for i in vectors if i != a)
        for s, p in [x for x in scores if labels[x[1]] == labels[a]][:5]:
            fits = [x for x in scores if labels[x[1]] != labels[a] and 50 * -s <= 100 * -x[0] <= 95 * -s]
            result |= {(a, p, k + 1, i, -s, -t) for k, (t, i) in enumerate(fits[:3])}
    return result


def test_negatives_equal_all_products(spark, monkeypatch):
    own = np.random.default_rng(8)
    centres = own.normal(size=(6, 8))
    values = (centres[own.integers(0, 6, 900)] + own.normal(size=(900, 8)) * 0.6).round(2)
    values[100:160] = values[50]  # copies: ties of scores
    values[200] = 0
    rows = [(k, v.tolist(), int(own.integers(0, 4)) if k % 50 else 1, "x") for k, v in enumerate(values)]
    rows += [(1000, rows[0][1], None, ""), (1050, values[3][:5].tolist(), 1, "")]  # no label; a shorter vector
    odd = [(1100, None, 1, ""), (1150, [None] * 8, 1, ""), (1200, [float("nan")] * 8, 1, ""), (1250, [float("inf")] * 8, 2, "")]
    df = spark.createDataFrame(rows + odd + rows[:3], KIND).repartition(4)
    want = direct(rows, 50)
    assert len(want) > 100

    def mine():
        return sorted(map(tuple, mine_hard_negatives(df, F.col("vec_id") % 50 == 0).select(COLUMNS).collect()))

    assert mine() == sorted(want)
    for name, value in {"SHARD": 200, "BLOCK": 4, "STEP": 32, "FIRST_STEP": 8}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    assert mine() == sorted(want)
    assert mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_walk_stops_early_where_clusters_are_narrow():
    own = np.random.default_rng(4)
    units = own.normal(size=(5000, 3))
    vectors = (1000 * units / np.linalg.norm(units, axis=1, keepdims=True)).astype(np.int64)
    near = np.argsort(-vectors @ vectors[0])[:6]

    class Counted(np.ndarray):
        seen = 0

        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                Counted.seen += len(key)
            return super().__getitem__(key)

    def rows(at, kind=np.ndarray):
        return hard_negatives.Rows(at, np.zeros(len(at), int), vectors[at].view(kind), np.linalg.norm(vectors[at], axis=1))

    asks = hard_negatives.Asks(np.arange(6), np.zeros(6, int), np.full(6, -(1 << 62)), np.full(6, 1 << 62))
    ask, found, score = hard_negatives.walk(rows(near), asks, rows(np.arange(5000), Counted), vectors[0] / 1000, True, 5)
    for k, anchor in enumerate(near):
        scores = vectors @ vectors[anchor]
        best = [i for i in np.lexsort((np.arange(5000), -scores)) if i != anchor][:5]
        assert found[ask == k].tolist() == best and score[ask == k].tolist() == scores[best].tolist()
    assert Counted.seen < 1500
