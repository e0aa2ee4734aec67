import datetime as dt

import pytest

from fundlens.operators import words
from fundlens.schemas import CAMPAIGN_SCHEMA, RAW_TEXT_COLUMNS, TEXT_LINE_SCHEMA
from fundlens.streaming.live_accuracy import LiveAccuracy
from fundlens.streaming.outcome_counts import start_daily_outcome_counts
from fundlens.streaming.overdue import overdue_projects, start_overdue_projects
from fundlens.streaming.prepare import start_prepare_stream
from fundlens.streaming.result_table import KeyedResultTable
from fundlens.streaming.word_counts import start_word_count


def _deliver(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def _run(query):
    query.awaitTermination()
    query.stop()


def test_word_count_stream_survives_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # Made-up lines delivered as three files, one subfolder each.
    batches = [[("f", 1, "a  b "), ("f", 2, "")], [("g", 1, "The the  ")], [("f", 3, "a")]]
    table = KeyedResultTable(str(tmp_path / "counts"), ["word"])
    for i, rows in enumerate(batches):
        _deliver(spark, rows, TEXT_LINE_SCHEMA, landing, f"part{i}")
        stream = (spark.readStream.schema(TEXT_LINE_SCHEMA).option("recursiveFileLookup", True)
                  .parquet(landing))
        _run(start_word_count(stream, table, str(tmp_path / "ckpt")))
    got = {r.word: r["count"] for r in table.read(spark).collect()}
    all_rows = spark.createDataFrame([r for b in batches for r in b], TEXT_LINE_SCHEMA)
    want = {r.word: r["count"] for r in words.word_count(all_rows).collect()}
    assert got == want


def test_file_word_counts_keep_no_state_for_each_word(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # Made-up lines; those of one file arrive in two parts.
    batches = [[("f", 1, "a  b "), ("g", 1, "a")], [("f", 2, "a b"), ("f", 3, "")]]
    table = KeyedResultTable(str(tmp_path / "counts"), ["file_name", "word"], compact_every=1, adds=True)
    for i, rows in enumerate(batches):
        _deliver(spark, rows, TEXT_LINE_SCHEMA, landing, f"part{i}")
        stream = spark.readStream.schema(TEXT_LINE_SCHEMA).option("recursiveFileLookup", True).parquet(landing)
        query = start_word_count(stream, table, str(tmp_path / "ckpt"))
        _run(query)
        assert not query.lastProgress["stateOperators"]
    # The last batch is written again, as after a failure.
    table.write_batch(words.word_count_by_file(spark.createDataFrame(batches[1], TEXT_LINE_SCHEMA)), 1)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [
        ("f", "", 3), ("f", "a", 2), ("f", "b", 2), ("g", "a", 1)]


def test_replayed_batch_is_not_doubled(spark, tmp_path):
    table = KeyedResultTable(str(tmp_path / "t"), ["k"])
    updates = spark.createDataFrame([("a", 3)], "k string, v long")
    table.write_batch(updates, 0)
    table.write_batch(updates, 0)
    table.write_batch(spark.createDataFrame([("a", 5), ("b", 1)], "k string, v long"), 1)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", 5), ("b", 1)]


def _raw(pid, label, sca, exported):
    values = {c: None for c in RAW_TEXT_COLUMNS}
    values.update(project_id=pid, final_status=label, state_changed_at=sca, name="n", desc="d",
                  keywords="k")
    return tuple(values[c] for c in RAW_TEXT_COLUMNS) + (exported,)


def test_prepare_and_outcome_streams(spark, tmp_path):
    landing = str(tmp_path / "landing")
    day = 86400 * 16000  # 2013-10-22 00:00 UTC
    base = dt.datetime(2013, 10, 22)
    # Made-up export rows: on time, exactly at the limit, late, no event time, bad label.
    rows = [_raw("p1", "1", str(day + 10), base + dt.timedelta(hours=5)),
            _raw("p2", "0", str(day + 20), base + dt.timedelta(hours=72)),
            _raw("p3", "1", str(day + 30), base + dt.timedelta(hours=72, microseconds=1)),
            _raw("p4", "1", None, base),
            _raw("p5", "x", str(day), base)]
    sink, late = str(tmp_path / "prepared"), str(tmp_path / "late")
    table = KeyedResultTable(str(tmp_path / "daily"), ["event_day", "final_status"])
    for name, part in (("a", rows[:2]), ("b", rows[2:])):
        _deliver(spark, part, CAMPAIGN_SCHEMA, landing, name)
        stream = spark.readStream.schema(CAMPAIGN_SCHEMA).option("recursiveFileLookup", True).parquet(landing)
        _run(start_prepare_stream(stream, sink, str(tmp_path / "ckpt_prep")))
        for q in start_daily_outcome_counts(stream, table, late, str(tmp_path / "ckpt_daily")):
            _run(q)
    assert sorted(r.project_id for r in spark.read.parquet(sink).collect()) == ["p1", "p2", "p3", "p4"]
    counts = sorted(((str(r.event_day), r.final_status, r["count"]) for r in table.read(spark).collect()),
                    key=lambda c: (c[0], -1 if c[1] is None else c[1]))
    assert counts == [("2013-10-22", None, 1), ("2013-10-22", 0, 1), ("2013-10-22", 1, 1)]
    assert [r.project_id for r in spark.read.parquet(late).collect()] == ["p3"]


def test_compacted_result_table_reads_the_same(spark, tmp_path):
    plain = KeyedResultTable(str(tmp_path / "plain"), ["k"], compact_every=10**6)
    compacting = KeyedResultTable(str(tmp_path / "compacting"), ["k"], compact_every=2)
    for batch in range(7):
        rows = [(f"k{(batch * 3 + i) % 5}", batch * 10 + i) for i in range(3)]
        df = spark.createDataFrame(rows, "k string, v long")
        plain.write_batch(df, batch)
        compacting.write_batch(df, batch)
    # A replay after a failure writes the same rows again.
    compacting.write_batch(df, 6)
    for batch in (7, 8):
        df = spark.createDataFrame([(f"k{batch % 5}", 1000 + batch)], "k string, v long")
        plain.write_batch(df, batch)
        compacting.write_batch(df, batch)
    assert compacting._latest_base(spark)[0] == 8
    assert sorted(tuple(r) for r in plain.read(spark).collect()) == \
        sorted(tuple(r) for r in compacting.read(spark).collect())


def test_compaction_stopped_halfway_loses_nothing(spark, tmp_path, monkeypatch):
    table = KeyedResultTable(str(tmp_path / "table"), ["k"], compact_every=2)

    def stop(*_):
        raise RuntimeError("stopped before the base was published")
    for batch in range(4):
        df = spark.createDataFrame([(f"k{batch}", batch)], "k string, v long")
        if batch == 2:
            with monkeypatch.context() as patch:
                patch.setattr("fundlens.streaming.result_table.write_text_file", stop)
                with pytest.raises(RuntimeError):
                    table.write_batch(df, batch)
            assert table._latest_base(spark) is None
            assert table.read(spark).count() == 3
        table.write_batch(df, batch)  # the restarted stream replays batch 2
    assert table._latest_base(spark)[0] == 2
    assert sorted(map(tuple, table.read(spark).collect())) == [(f"k{i}", i) for i in range(4)]


def test_overdue_projects_are_reported_without_their_next_row(spark, tmp_path):
    day0, landing = dt.datetime(2013, 1, 1), str(tmp_path / "landing")
    second = lambda day: str(int((day0 + dt.timedelta(days=day)).replace(tzinfo=dt.timezone.utc).timestamp()))

    def row(project, deadline, status, day):
        values = dict.fromkeys(RAW_TEXT_COLUMNS) | {"project_id": project, "deadline": deadline, "final_status": status}
        return (*(values[c] for c in RAW_TEXT_COLUMNS), day0 + dt.timedelta(days=day))

    # Made-up exports: an outcome in time, none at all, one that comes late, a deadline beyond the end, no deadline.
    batches = [[row("in time", second(5), None, 0), row("silent", second(5), None, 0), row("late", second(5), "x", 0),
                row("later", second(90), None, 0), row("undated", "junk", None, 0)],
               [row("in time", second(5), "1", 6)], [row("other", second(3), None, 8)],
               [row("late", second(50), "0", 20), row("late", second(5), "0", 20)], [row("late", second(5), "1", 30)]]
    table = KeyedResultTable(str(tmp_path / "overdue"), ["project_id"])
    seen = []
    for i, rows in enumerate(batches):
        _deliver(spark, rows, CAMPAIGN_SCHEMA, landing, f"part{i}")
        stream = spark.readStream.schema(CAMPAIGN_SCHEMA).option("recursiveFileLookup", True).parquet(landing)
        _run(start_overdue_projects(stream, table, str(tmp_path / "ckpt")))
        seen.append({r.project_id: (r.overdue_from, r.resolved_at) for r in table.read(spark).collect()})
    due = day0 + dt.timedelta(days=6)
    assert seen[0] == seen[1] == {}
    assert seen[2] == {"silent": (due, None), "late": (due, None), "other": (day0 + dt.timedelta(days=8), None)}
    assert seen[4] == seen[3] == seen[2] | {"late": (due, day0 + dt.timedelta(days=20))}


def test_overdue_projects_follow_from_a_few_times_each(spark):
    day = 86_400
    at = lambda days: dt.datetime(1970, 1, 1) + dt.timedelta(days=days)
    # Made-up times: never resolved, resolved late, resolved in time, due beyond any time, undated.
    rows = [("open", 5 * day, 0, None, 3), ("late", 5 * day, 7, 9, 9), ("good", 5 * day, 0, 6, 6),
            ("never", 2**63 - 1, 0, None, 0), ("undated", None, None, None, 10)]
    micros = lambda days: None if days is None else days * day * 1_000_000
    times = spark.createDataFrame([(p, d, *map(micros, t)) for p, d, *t in rows],
                                  "project_id string, deadline long, seen_at long, outcome_at long, last_at long")
    found = {r.project_id: (r.deadline, r.overdue_from, r.resolved_at) for r in overdue_projects(times).collect()}
    assert found == {"open": (5 * day, at(6), None), "late": (5 * day, at(7), at(9))}


def test_live_accuracy_does_not_depend_on_order_or_repeats(spark, tmp_path):
    day0 = dt.datetime(2013, 1, 1)
    at = lambda day: day0 + dt.timedelta(days=day)
    # Made-up scores and outcomes; the outcome of "far" lies over a year away.
    scores = [[("a", "m", 0, 0.9, at(0)), ("far", "m", 0, 0.9, at(0)), ("null", "m", 0, None, at(0))],
              [("a", "m", 0, 0.2, at(40)), ("a", "m", 0, 0.2, at(40)), ("b", "m", None, 0.6, at(40))]]
    raw = lambda project, status, day: (*((project if c == "project_id" else status if c == "final_status" else None)
                                          for c in RAW_TEXT_COLUMNS), at(day))
    outcomes = [[raw("a", "0", 1)], [raw("a", "1", 50), raw("b", "junk", 50), raw("far", "1", 366)]]
    schema = "project_id string, model string, final_status int, p double, scored_at timestamp_ntz"
    for name, order in (("scores first", "ssoo"), ("outcomes first", "ooss"), ("by turns", "soso")):
        folder, left = tmp_path / name.replace(" ", "_"), {"s": list(scores), "o": list(outcomes)}
        live = LiveAccuracy(str(folder / "live"))
        for kind, table_schema in (("s", schema), ("o", CAMPAIGN_SCHEMA)):
            _deliver(spark, [], table_schema, str(folder / kind), "empty")
        for i, kind in enumerate(order):
            _deliver(spark, left[kind].pop(0), schema if kind == "s" else CAMPAIGN_SCHEMA, str(folder / kind), f"part{i}")
            read = lambda k, s: spark.readStream.schema(s).option("recursiveFileLookup", True).parquet(str(folder / k))
            for query in live.start(read("s", schema), read("o", CAMPAIGN_SCHEMA)):
                _run(query)
        found = {(r.score_day, r.model): tuple(r)[2:] for r in live.report(spark).collect()}
        assert found == {(at(0).date(), "m"): (2, 1, 1.0), (at(40).date(), "m"): (2, 1, 0.0)}, name
