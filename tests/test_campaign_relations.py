"""Relaunches, keyword rules, topics and times to an outcome, on projects made up here."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from fundlens.operators import keyword_rules, outcomes, relaunches
from fundlens.schemas import CAMPAIGN_SCHEMA


def test_relaunches_are_those_of_all_pairs(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(60):
        text = rng.sample(words, rng.randint(1, 40))
        for copy in range(rng.choice([1, 2, 4])):
            changed = [w if rng.random() > 0.06 * copy else rng.choice(words) for w in text]
            rng.shuffle(changed)
            rows.append((f"p{i}-{copy}", rng.randint(0, 9), " ".join(changed).upper(), "", ""))
    rows += [("n1", None, "a", "b", "c"), ("n2", 1, None, "b", "c"), ("e1", 1, "", "", ""), ("e2", 2, "é", "", "")]
    known = sorted((at, i, set(name.lower().split())) for i, at, name, _, _ in rows[:-4])
    expected = []
    for n, (_, project, mine) in enumerate(known):
        alike = [(-len(mine & other) / len(mine | other), at, i) for at, i, other in known[:n]
                 if 5 * len(mine & other) >= 4 * len(mine | other)]
        if alike:
            expected.append((project, min(alike)[2], pytest.approx(-min(alike)[0])))
    table = spark.createDataFrame(rows, "project_id string, launched_at long, name string, desc string, keywords string")
    assert sorted(map(tuple, relaunches.relaunched_campaigns(table).collect())) == sorted(expected, key=lambda r: r[0])
    assert relaunches.relaunched_campaigns(table.limit(0)).count() == 0


def test_only_sets_that_share_two_rare_words_are_compared(spark):
    # Made-up sets: all hold the same rare word, and only the first and the last are alike.
    rows = [(i, " ".join(["rare", *(f"w{i}x{j}" for j in range(9))])) for i in range(50)]
    rows += [(50, rows[0][1] + " more")]
    sets = spark.createDataFrame(rows, "key long, words string")
    marked = relaunches._marked(sets)
    shared = marked.groupBy("mark").agg(F.collect_set("key").alias("keys")).where("size(keys) > 1")
    assert {tuple(sorted(r.keys)) for r in shared.collect()} == {(0, 50)}
    assert [tuple(r) for r in relaunches.similar_sets(sets).collect()] == [(0, 50, pytest.approx(10 / 11))]


def test_keyword_rules_are_those_of_all_combinations(spark):
    rng = random.Random(5)
    rows = [("-".join(rng.choices(["Film", "short", "new", "the", "music", "", "art"], k=rng.randint(0, 6))), rng.randint(0, 1))
            for _ in range(150)] + [(None, 1)]
    sets = [({w.lower() for w in (k or "").split("-")} - {"", "the"}, s) for k, s in rows]
    single = Counter(w for s, _ in sets for w in s)
    held = {c: [y for s, y in sets if set(c) <= s] for n in range(2, 6) for c in combinations(sorted(single), n)}
    rate, expected = sum(y for _, y in sets) / len(sets), {}
    for c, y in held.items():
        if len(y) >= 10:
            chance = 1
            for w in c:
                chance *= single[w] / len(sets)
            share = sum(y) / len(y)
            expected["-".join(c)] = (len(c), len(y), *map(pytest.approx, (len(y) / len(sets) / chance, share, share / rate)))
    table = spark.createDataFrame(rows, "keywords string, final_status int")
    assert {r[0]: tuple(r)[1:] for r in keyword_rules.keyword_rules(table, ["the"]).collect()} == expected and expected
    failed = keyword_rules.keyword_rules(table.withColumn("final_status", F.lit(0)), ["the"])
    assert failed.count() == len(expected) and failed.where("lift is not null").count() == 0
    assert keyword_rules.keyword_rules(table.limit(0), ["the"]).count() == 0


def test_open_campaigns_count_until_their_export(spark):
    day, blank = 86_400, {f.name: None for f in CAMPAIGN_SCHEMA}
    # Outcomes after 10 and 30 days, one still open after 20, one without a launch, one that ended before it.
    cases = [("1", 0, 10 * day, 50), ("0", day, 31 * day + 5, 50), (None, 0, None, 20), ("1", None, day, 50), ("0", 9 * day, day, 50)]
    rows = [tuple((blank | {"project_id": str(i), "final_status": status, "launched_at": launched if launched is None else str(launched),
                            "state_changed_at": changed if changed is None else str(changed)}).values())
            for i, (status, launched, changed, _) in enumerate(cases)]
    exported = F.element_at(F.array(*[F.lit(c[3]) for c in cases]), F.col("project_id").cast("int") + 1)
    table = spark.createDataFrame(rows, CAMPAIGN_SCHEMA).withColumn(
        "exported_at", F.timestamp_add("DAY", exported, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    assert [tuple(r) for r in outcomes.time_to_outcome(table).orderBy("days").collect()] == [
        (10, 3, 1, pytest.approx(2 / 3)), (30, 1, 1, 0.0)]
    assert outcomes.time_to_outcome(table.limit(0)).count() == 0
