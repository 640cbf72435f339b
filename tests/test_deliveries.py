"""Versions and delays of deliveries; every file and line here is made up."""

import datetime as dt

from casebook.operators.deliveries import deliveries_in_force, delivery_lag

SCHEMA = (
    "source_file string, line_no long, delivered_at timestamp_ntz, jdc string, parish string, age string, charge string,"
    " conviction_date string"
)
DAY = dt.datetime(2024, 3, 10, 23, 30)


def line(file, number, days, charge, date="1/5/2024"):
    return (file, number, DAY + dt.timedelta(days=days), "1", " Caddo", "", charge, date)


LINES = [
    line("a.csv", 2, 0, "old"),
    line("a.csv", 3, 0, "only in the older version"),
    line("a_resend.csv", 2, 30, "new", "3/9/2024"),
    line("a_resend.csv", 2, 30, "new", "3/9/2024"),
    line("a_resend.csv", 4, 30, None, "13/45/2024"),
    line("b.csv", 2, 5, "tie"),
    line("b_resend.csv", 2, 5, "tie, greater name"),
    line("c_resend_resend.csv", 2, 1, "original absent", None),
    line("d.csv", 2, 1, "never sent again", "4/1/2024"),
]


def test_latest_version_replaces_the_others_whole(spark):
    raw = spark.createDataFrame(LINES, SCHEMA)
    current = deliveries_in_force(raw)
    got = {(r.file, r.line_no, r.source_file, r.charge) for r in current.collect()}
    assert got == {
        ("a.csv", 2, "a_resend.csv", "new"),
        ("a.csv", 4, "a_resend.csv", None),
        ("b.csv", 2, "b_resend.csv", "tie, greater name"),
        ("c.csv", 2, "c_resend_resend.csv", "original absent"),
        ("d.csv", 2, "d.csv", "never sent again"),
    }
    assert current.count() == len(got)
    assert sorted(deliveries_in_force(current).collect(), key=str) == sorted(current.collect(), key=str)


def test_lag_and_delay(spark):
    got = {r.source_file: tuple(r)[2:] for r in delivery_lag(spark.createDataFrame(LINES, SCHEMA)).collect()}
    assert got["a.csv"] == (dt.date(2024, 1, 5), 65, None, None)
    assert got["a_resend.csv"] == (dt.date(2024, 3, 9), 31, "a.csv", 30)
    assert got["c_resend_resend.csv"] == (None, None, "c_resend.csv", None)
    assert got["d.csv"] == (dt.date(2024, 4, 1), -21, None, None)
    assert len(got) == 6
