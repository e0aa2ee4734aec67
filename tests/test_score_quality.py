"""Corrected scores and error bars, on scores made up here."""

import datetime as dt
import random

import pytest

from fundlens.operators.score_quality import accuracy_intervals, recalibrated_scores

SCHEMA = "project_id string, model string, final_status int, p double, scored_at timestamp_ntz"
NOW = dt.datetime(2015, 1, 1)


def test_corrections_rise_and_keep_the_mean(spark):
    labelled = [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)]
    rows = [("p", "m", y, p, NOW) for p, y in labelled] + [("q", "m", None, p, NOW) for p in (0.0, 0.15, 0.9, None)]
    rows += [("r", "unlabelled", None, 0.5, NOW), ("r", "unlabelled", None, 0.5, NOW)]
    found = recalibrated_scores(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.model, r.p): r.calibrated_p for r in found} == {
        ("m", 0.1): 0, ("m", 0.2): 0.5, ("m", 0.3): 0.5, ("m", 0.4): 1, ("m", 0.0): 0, ("m", 0.15): pytest.approx(0.25),
        ("m", 0.9): 1, ("unlabelled", 0.5): None}
    assert len(found) == 9
    assert recalibrated_scores(spark.createDataFrame([], SCHEMA)).count() == 0


def test_intervals_follow_the_spread_between_projects(spark):
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        easy = rng.random() < 0.7         # all rows of a project go right or wrong together
        for model in ("a", "b"):
            rows += [(f"p{i}", model, 1, 0.9 if easy or (model == "b" and rng.random() < 0.2) else 0.1, NOW)] * rng.randint(1, 3)
    table = spark.createDataFrame(rows, SCHEMA)
    found = {(r.model, r.other_model): r for r in accuracy_intervals(table).collect()}
    assert set(found) == {("a", None), ("b", None), ("a", "b")}
    by_model = {m: {} for m in "ab"}
    for project, model, _, p, _ in rows:
        n, right = by_model[model].get(project, (0, 0))
        by_model[model][project] = (n + 1, right + (p > 0.5))
    total = {m: sum(n for n, _ in v.values()) for m, v in by_model.items()}
    share = {m: sum(r for _, r in v.values()) / total[m] for m, v in by_model.items()}
    apart = {m: {i: (r - share[m] * n) / total[m] for i, (n, r) in v.items()} for m, v in by_model.items()}
    for (model, other), r in found.items():
        estimate = share[model] - (share[other] if other else 0)
        s = sum((d - (apart[other][i] if other else 0)) ** 2 for i, d in apart[model].items()) ** 0.5
        assert (r.n_projects, r.estimate) == (1500, pytest.approx(estimate))
        assert abs(r.low - (estimate - 1.96 * s)) < 0.5 * s and abs(r.high - (estimate + 1.96 * s)) < 0.5 * s
    again = accuracy_intervals(table.repartition(5)).collect()
    assert {(r.model, r.other_model): r for r in again} == found
    assert accuracy_intervals(table.limit(0)).count() == 0
