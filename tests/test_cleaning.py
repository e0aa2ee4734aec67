import pytest
from pyspark.sql import functions as F

from fundlens.functions import days_between_in_zone, days_between_utc, hours_between, lenient_integer
from fundlens.operators import cleaning
from fundlens.plans import campaign_jobs as jobs

JOBS = {
    "prepare_campaigns": jobs.prepared_campaigns,
    "lenient_cast_campaigns": jobs.lenient_cast_table,
    "drop_leakage_columns": jobs.without_leakage_columns,
    "shifted_rows": jobs.shifted_campaign_rows,
    "repair_country_currency": jobs.repaired_country_currency,
    "valid_label_rows": jobs.rows_with_valid_label,
    "campaign_days": jobs.campaign_length_days,
    "preparation_hours": jobs.preparation_hours_table,
    "campaign_text": jobs.campaign_text_table,
    "quarantine_invalid_campaigns": jobs.quarantined_campaigns,
}


def test_lenient_integer_edge_cases(spark):
    values = ["12.7", "-12.7", " 12 ", ".5", "abc", "", "1e3", "3000000000", ".", "12.", "+7",
              "-.5", "  ", None, "0012", "1 2"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(lenient_integer("s", "int")).collect()]
    assert got == [12, -12, 12, 0, None, None, None, None, None, 12, 7, 0, None, None, 12, None]
    big = spark.createDataFrame([("3000000000",), ("99999999999999999999",)], "s string")
    assert [r[0] for r in big.select(lenient_integer("s", "bigint")).collect()] == [3000000000, None]


def test_days_and_hours(spark):
    df = spark.createDataFrame([(86460, 86340, 9), (0, 0, 27), (None, 5, -3600)],
                               "d long, l long, secs long")
    rows = df.select(days_between_utc("d", "l"), days_between_in_zone("d", "l", "Europe/Paris"),
                     hours_between(F.col("secs"), F.lit(0))).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0.003), (0, 0, 0.008), (None, None, -1.0)]


def test_repair_and_fill(spark):
    # Made-up raw rows covering the repair rules.
    rows = [("US", "USD"), ("False", "GB"), ("False", None), ("false", "123"), (None, "EURO")]
    df = spark.createDataFrame(rows, "country string, currency string")
    got = df.select(F.coalesce(cleaning.repaired_country(), F.lit("unknown")),
                    F.coalesce(cleaning.validated_currency(), F.lit("unknown"))).collect()
    assert [tuple(r) for r in got] == [("US", "USD"), ("GB", "unknown"), ("unknown", "unknown"),
                                       ("false", "123"), ("unknown", "unknown")]


def test_prepared_table_written_once(spark, sf001, tmp_path):
    target = str(tmp_path / "prepared")
    first = jobs.prepare_campaigns_table(spark, sf001, target)
    assert first.count() == jobs.prepared_campaigns(spark, sf001).count()
    with pytest.raises(Exception):
        jobs.prepare_campaigns_table(spark, sf001, target)


def test_preparation_plan_has_no_shuffle(spark, sf001):
    plan = jobs.prepared_campaigns(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_quarantine_and_prepared_partition_the_input(spark, odd):
    raw = jobs.read_campaigns(spark, odd).count()
    assert jobs.prepared_campaigns(spark, odd).count() + jobs.quarantined_campaigns(spark, odd).count() == raw
