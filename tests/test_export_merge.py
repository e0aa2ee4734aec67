import datetime as dt

import pytest
from fundlens.plans.campaign_jobs import read_campaigns
from fundlens.plans.export_merge import PreparedCampaignStore, merged_campaign_exports
from fundlens.schemas import CAMPAIGN_SCHEMA, RAW_TEXT_COLUMNS


def test_restart_and_rerun_change_nothing(spark, odd, tmp_path):
    raw = read_campaigns(spark, odd)
    one_shot = PreparedCampaignStore(spark, str(tmp_path / "a"))
    one_shot.apply_all(raw)
    store = PreparedCampaignStore(spark, str(tmp_path / "b"))
    first = store.apply(raw, max_batches=40)
    # A new store object on the same folder stands for a restarted process.
    resumed = PreparedCampaignStore(spark, str(tmp_path / "b"))
    resumed.apply_all(raw, batches_per_commit=500)
    resumed.apply(raw, days=first[:5] + first[-3:])
    assert resumed.pending_days(raw) == []
    a = sorted(tuple(r) for r in one_shot.current().collect())
    b = sorted(tuple(r) for r in resumed.current().collect())
    assert a == b


def _raw(pid, ts, label, name="x"):
    values = {c: None for c in RAW_TEXT_COLUMNS}
    values.update(project_id=pid, final_status=label, name=name, desc="d", keywords="k")
    return tuple(values[c] for c in RAW_TEXT_COLUMNS) + (ts,)


def test_late_rows_and_removals(spark, tmp_path):
    # Made-up exports of two projects over three days.
    d = dt.datetime
    rows = [_raw("p1", d(2014, 1, 1, 10), "0", "old"), _raw("p1", d(2014, 1, 2, 10), "1", "new"),
            _raw("p2", d(2014, 1, 1, 9), "1"), _raw("p2", d(2014, 1, 3, 9), "2")]
    raw = spark.createDataFrame(rows, CAMPAIGN_SCHEMA)
    store = PreparedCampaignStore(spark, str(tmp_path / "s"))
    store.apply_all(raw, batches_per_commit=1)
    assert [(r.project_id, r.name) for r in store.current().collect()] == [("p1", "new")]
    store.apply(raw, days=["2014-01-01"])
    assert [(r.project_id, r.name) for r in store.current().collect()] == [("p1", "new")]
    assert len(store.commits()) == 4


def test_compaction_keeps_the_table(spark, odd, tmp_path):
    raw = read_campaigns(spark, odd)
    plain = PreparedCampaignStore(spark, str(tmp_path / "plain"), compact_every=10**6)
    plain.apply_all(raw, batches_per_commit=400)
    compacting = PreparedCampaignStore(spark, str(tmp_path / "compacting"), compact_every=2)
    compacting.apply_all(raw, batches_per_commit=400)
    kinds = [c["kind"] for c in compacting.commits()]
    assert "base" in kinds
    compacting.apply(raw, days=compacting.commits()[0]["days"][:3])
    a = sorted(tuple(r) for r in plain.current().collect())
    b = sorted(tuple(r) for r in compacting.current().collect())
    assert a == b
