import datetime as dt

import pytest

from fundlens.operators import model_store, modeling
from fundlens.plans import retraining

DAY = dt.datetime(2015, 1, 1)


def _campaigns(spark, rule, days, project="p"):
    """Campaigns of which the goal decides the outcome: above 50 they succeed, or fail, as ``rule`` says."""
    rows = [(f"{project}{i}", DAY - dt.timedelta(days=days), 30, 1.0, i, "US", "USD", f"word{i % 3}", int((i > 50) == rule))
            for i in range(100)]
    return spark.createDataFrame(rows, "project_id string, exported_at timestamp_ntz, days_campaign int, hours_prepa double, "
                                       "goal int, country2 string, currency2 string, text string, final_status int")


def _published(spark, folder, rows):
    model_store.publish(spark, folder, modeling.fit_pipeline(rows, ["the"], modeling.decision_tree()), rows.count())


@pytest.mark.parametrize("recent_rule", [True, False])
def test_only_a_better_model_replaces_the_published_one(spark, tmp_path, recent_rule):
    folder = str(tmp_path / "model")
    old = _campaigns(spark, True, 900, "old")
    _published(spark, folder, old)
    middle = _campaigns(spark, recent_rule, 400, "middle")
    latest = _campaigns(spark, recent_rule, 0, "latest")
    rows = middle.unionByName(middle).unionByName(latest)
    report = {r.version: r for r in retraining.retrain(rows, ["the"], folder).collect()}
    assert (report["saved"].train_rows, report["new"].train_rows) == (100, 200)
    assert report["saved"].test_rows == report["new"].test_rows == 100
    assert (report["saved"].accuracy, report["new"].accuracy) == (1.0 if recent_rule else 0.0, 1.0)
    assert (report["saved"].kept, report["new"].kept) == (recent_rule, not recent_rule)
    model, n = model_store.current(spark, folder)
    assert n == (100 if recent_rule else 200)
    assert modeling.score(model, latest, ["final_status"]).where("prediction = final_status").count() == 100


def test_rows_of_tested_projects_teach_nothing(spark):
    rows = _campaigns(spark, True, 0).unionByName(_campaigns(spark, True, 500)).unionByName(_campaigns(spark, True, 365, "q"))
    assert retraining.latest_rows(rows).count() == 100
    assert {r.project_id[0] for r in retraining.earlier_rows(rows).collect()} == {"q"}
    assert retraining.earlier_rows(rows, 366).count() == 0


def test_a_stop_before_publishing_keeps_the_former_model(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        model_store.current(spark, folder)
    _published(spark, folder, _campaigns(spark, True, 0))

    def stop(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(model_store, "write_text_file", stop)
        with pytest.raises(KeyboardInterrupt):
            _published(spark, folder, _campaigns(spark, False, 0).limit(60))
    assert model_store.current(spark, folder)[1] == 100
