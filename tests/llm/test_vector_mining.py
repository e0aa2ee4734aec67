"""Hard negatives and approximate neighbours against brute force, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm import hard_negatives, nearest_vectors, vector_search, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cell string, score string, row string"


@pytest.fixture(scope="module")
def data():
    """Clustered vectors, copies, short and zero ones."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(6, 12))
    rows = {i: (centres[i % 6] + rng.normal(size=12) * 0.7).astype(np.float32).tolist() for i in range(900)}
    rows |= {i: [0.5] * 12 for i in range(900, 1300)} | {1300: [1.0, 2.0], 1301: [0.0] * 12, 1302: [-0.3] * 12}
    return rows


@pytest.fixture(scope="module")
def table(spark, data):
    odd = [(None, [1.0] * 12, 1), (2000, None, 1), (2100, [1.0, None], 1), (2200, [float("nan")] * 12, 1),
           (2300, [float("-inf")] * 12, 1), (2400, [], 1)]
    rows = [(i, v, i % 5 % 4) for i, v in data.items()] + odd + [(0, data[0], 0), (900, data[900], 0)]
    return spark.createDataFrame([(*r, "c", "s", "r") for r in rows], SCHEMA).repartition(3).cache()


def padded(data):
    return np.array(list(data)), np.array([np.pad(np.array(v, np.float32), (0, 12 - len(v))) for v in data.values()], float)


@pytest.mark.parametrize("size", [8192, 50])
def test_hard_negatives(table, data, monkeypatch, size):
    monkeypatch.setattr(vectors, "ROWS", size)
    monkeypatch.setattr(vectors, "ASKS", size)
    ids, values = padded(data)
    codes, labels = np.floor(256 * values).astype(int), ids % 5 % 4
    expected = []
    for anchor in np.flatnonzero(ids % 100 == 0):
        scores = codes @ codes[anchor]
        order = [i for i in np.lexsort((ids, -scores)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            fit = [i for i in order if labels[i] != labels[anchor]
                   and 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]][:5]
            expected += [(ids[anchor], ids[positive], rank, ids[i], scores[positive], scores[i]) for rank, i in enumerate(fit, 1)]
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 100 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and expected


@pytest.mark.parametrize(("cell", "size"), [(4096, 8192), (40, 50), (1, 8192)])
def test_largest_products_over_cells(table, data, monkeypatch, cell, size):
    monkeypatch.setattr(vector_search, "CELL", cell)
    monkeypatch.setattr(vectors, "ROWS", size)
    monkeypatch.setattr(vectors, "ASKS", size)
    ids, values = padded(data)
    codes = np.floor(256 * values).astype(int)
    expected = []
    for query in np.flatnonzero(ids % 50 == 0):
        scores = codes @ codes[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:5]
        expected += [(ids[query], rank, ids[i], scores[i]) for rank, i in enumerate(order, 1)]
    found = vector_search.largest_inner_products(table, table.where("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.largest_inner_products(table.limit(0), table).count() == 0
    assert vector_search.largest_inner_products(table, table.limit(0)).count() == 0


def test_search_skips_most_cells_of_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    centres /= np.sqrt((centres ** 2).sum(1))[:, None]
    rows = [(i, (centres[i % 40] + rng.normal(size=16) * 0.01).tolist()) for i in range(4000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    visits, meet = [], vector_search.meet_in_cells

    def counted(rows, asks, *rest):
        visits.append((asks.count(), rows.select("cell").distinct().count()))
        return meet(rows, asks, *rest)
    monkeypatch.setattr(vector_search, "meet_in_cells", counted)
    monkeypatch.setattr(vector_search, "CELL", 20)
    vector_search.largest_inner_products(table, table.where("vec_id % 50 = 0"))
    (first, cells), (others, _) = visits
    assert first == 80 and cells > 100
    assert others < 0.1 * 80 * cells


def test_vectors_without_a_label_take_no_part(table):
    unlabelled = table.withColumn("label", F.lit(None).cast("int"))
    assert hard_negatives.hard_negatives(unlabelled, F.col("vec_id") % 100 == 0).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_near_vectors_are_found(table, data):
    ids, values = padded({i: v for i, v in data.items() if any(v)})
    lengths = np.sqrt((values ** 2).sum(1))
    found = {}
    for r in nearest_vectors.nearest_by_angle(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    queries, right = np.flatnonzero(ids % 50 == 0), 0
    assert set(found) == set(ids[queries].tolist())
    for query in queries:
        cosines = (values * values[query]).sum(1) / (lengths * lengths[query])
        order = [i for i in np.lexsort((ids, -cosines.round(12))) if i != query][:5]
        ranked = [found[ids[query]][rank] for rank in range(1, 6)]
        assert ranked == sorted(ranked, key=lambda x: (-x[1], x[0]))
        assert all(score == pytest.approx(cosines[ids.tolist().index(i)]) for i, score in ranked)
        right += len({i for i, _ in ranked} & set(ids[order].tolist()))
    assert right >= 0.9 * 5 * len(queries)
    # Copies of one vector tie, so the smallest ids win.
    assert [found[900][rank][0] for rank in range(1, 6)] == [901, 902, 903, 904, 905]
    assert nearest_vectors.nearest_by_angle(table.limit(0), F.lit(True)).count() == 0


def test_hadamard_keeps_lengths_and_inverts_itself():
    rows = np.random.default_rng(1).normal(size=(5, 16))
    assert np.allclose(nearest_vectors.hadamard(nearest_vectors.hadamard(rows)), rows)
    assert np.allclose((nearest_vectors.hadamard(rows) ** 2).sum(1), (rows ** 2).sum(1))
