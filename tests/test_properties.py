"""Property tests: Spark expressions against brute-force Python definitions."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlens.functions import lenient_integer, split_on_spaces, split_on_spaces_trimmed
from fundlens.functions.dates import days_between_in_zone
from fundlens.operators import words

NUMBERISH = st.text(alphabet=" +-.0123456789eax\n\r", max_size=12)
LINES = st.text(alphabet=" ab\tAB.é", max_size=12)


def lenient_reference(text, bits):
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([+-]?)([0-9]*)(\.([0-9]*))?", t)
    if not m or not (m.group(2) or m.group(4)):
        return None
    value = int(m.group(2) or "0") * (-1 if m.group(1) == "-" else 1)
    limit = 2 ** (bits - 1)
    return value if -limit <= value < limit else None


def trimmed_reference(line):
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), NUMBERISH, st.sampled_from(["3000000000", "-2147483648", "2147483648", "99999999999999999999"])), min_size=1, max_size=40))
def test_lenient_integer_matches_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(lenient_integer("s", "int").alias("i"), lenient_integer("s", "bigint").alias("b")).collect()
    assert [r.i for r in rows] == [lenient_reference(v, 32) for v in values]
    assert [r.b for r in rows] == [lenient_reference(v, 64) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(LINES, min_size=1, max_size=40))
def test_splits_match_definition(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    rows = df.select(split_on_spaces("v").alias("a"), split_on_spaces_trimmed("v").alias("t"),
                     words.trimmed_piece_count(F.col("v")).alias("k")).collect()
    assert [r.a for r in rows] == [v.split(" ") for v in lines]
    assert [r.t for r in rows] == [trimmed_reference(v) for v in lines]
    assert [r.k for r in rows] == [len(trimmed_reference(v)) for v in lines]


@settings(max_examples=10, deadline=None)
@given(st.lists(LINES, min_size=1, max_size=40))
def test_folding_keeps_totals_and_ignores_case(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    counts = words.word_count(df)
    total = counts.agg(F.sum("count")).first()[0]
    folded = words.fold_case(counts)
    assert folded.agg(F.sum("count")).first()[0] == total
    upper = spark.createDataFrame([(v.upper(),) for v in lines], "value string")
    a = {r.word: r["count"] for r in folded.collect()}
    b = {r.word: r["count"] for r in words.fold_case(words.word_count(upper)).collect()}
    assert a == b


EPOCHS = st.integers(min_value=1_200_000_000, max_value=1_500_000_000)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(EPOCHS, EPOCHS), min_size=1, max_size=40))
def test_hours_and_days_match_definition(spark, pairs):
    import datetime as dt
    from decimal import ROUND_HALF_UP, Decimal
    from zoneinfo import ZoneInfo

    from fundlens.functions import days_between_in_zone, hours_between

    df = spark.createDataFrame(pairs, "a long, b long")
    rows = df.select(hours_between("a", "b").alias("h"),
                     days_between_in_zone("a", "b", "Europe/Paris").alias("d")).collect()
    paris = ZoneInfo("Europe/Paris")
    for (a, b), r in zip(pairs, rows):
        exact = (Decimal(a - b) / Decimal(3600)).copy_abs().quantize(Decimal("0.001"), ROUND_HALF_UP)
        assert r.h == float(exact if a >= b else -exact)
        day = lambda s: dt.datetime.fromtimestamp(s, paris).date()
        assert r.d == (day(a) - day(b)).days


def test_campaign_days_of_extreme_instants(spark):
    low, high = -2**63, 2**63 - 1
    rows = spark.createDataFrame([(low, low), (high, high), (86400, 0), (None, 0)], "a long, b long")
    for zone in ("UTC", "Europe/Paris"):
        assert [r[0] for r in rows.select(days_between_in_zone("a", "b", zone)).collect()] == [0, 0, 1, None]
