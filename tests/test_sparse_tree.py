import random

import pytest
from pyspark.ml.linalg import Vectors

from fundlens.operators.modeling import decision_tree


def _rows(spark, n, width, seed=3):
    # Made-up rows: three numbers in every row and a few of many other features, the first ten of them indicators.
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        entries = {i: rng.choice([1.5, 3.0, 4.5]) if i > 9 else 1.0 for i in rng.sample(range(width - 3), 6)}
        entries |= {width - 3: float(rng.randrange(-1, 40)), width - 2: rng.random() * 100, width - 1: float(rng.choice([0, 5, 5, 5, 9]))}
        entries |= {9: float(rng.random() < 0.7)}
        odds = 0.1 + 0.3 * entries[9] + 0.3 * (0 in entries or 1 in entries) + 0.3 * (entries[width - 2] > 60)
        rows.append((Vectors.sparse(width, {i: v for i, v in entries.items() if v}), float(rng.random() < odds)))
    kinds = {"ml_attr": {"attrs": {"binary": [{"idx": i} for i in range(10)]}, "num_attrs": width}}
    return spark.createDataFrame(rows, ["features", "final_status"]).withMetadata("features", kinds)


@pytest.mark.parametrize("depth,bins", [(5, 32), (8, 2), (4, 10)])
def test_trees_equal_those_of_mllib(spark, depth, bins):
    rows = _rows(spark, 700, 60).cache()
    ours = decision_tree(depth, bins)
    theirs = ours.settings.fit(rows)
    found = ours.fit(rows)
    tree = lambda model: model.toDebugString.split("\n", 1)[1]
    assert tree(found) == tree(theirs) and "in {1.0}" in tree(found) and "in {0.0}" in tree(found)
    assert found.transform(rows).select("probability", "prediction").collect() == \
        theirs.transform(rows).select("probability", "prediction").collect()


def test_very_many_features_stay_sparse(spark):
    """Dense rows would take 12 GB here."""
    model = decision_tree(3).fit(_rows(spark, 3000, 1_000_000))
    assert model.numFeatures == 1_000_000 and model.depth == 3
