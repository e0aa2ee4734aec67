import datetime as dt

import pytest

from fundlens.operators.drift import feature_drift
from fundlens.plans import reference_sql
from fundlens.plans.feature_jobs import feature_drift_table
from tests.helpers import assert_same_rows

COLUMNS = ("exported_at timestamp_ntz, goal int, days_campaign int, hours_prepa double, country2 string, "
           "currency2 string, final_status int, filtered array<string>")


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_matches_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(feature_drift_table(spark, base), base, reference_sql("feature_drift_by_year"))


def test_distances_of_numbers_labels_and_tokens(spark):
    def row(year, goal, country, tokens):
        return dt.datetime(year, 5, 1), goal, -3, None, country, "USD", 0, tokens
    rows = [row(2010, 1, "US", ["a"]), row(2010, 1, "US", []), row(2010, 2, "GB", []), row(2010, 3, "GB", []),
            row(2013, 2, "US", ["a", "b"]), row(2013, 3, "FR", [])]
    drift = {r.feature: r for r in feature_drift(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert {f: round(r.distance, 9) for f, r in drift.items()} == {
        "goal": 0.5, "days_campaign": 0, "country2": 0.5, "currency2": 0, "final_status": 0, "text": 0.5}
    assert {r.export_year for r in drift.values()} == {2013}
    assert (drift["text"].n_past, drift["text"].n_new, drift["goal"].n_past) == (1, 2, 4)


def test_one_year_or_no_rows_have_nothing_to_compare(spark):
    rows = [(dt.datetime(2010, 5, 1), 1, 1, 1.0, "US", "USD", 0, ["a"])]
    for some in (rows, []):
        assert feature_drift(spark.createDataFrame(some, COLUMNS)).collect() == []
