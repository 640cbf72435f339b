"""Public groups, time served against expectation, victim flags and the account of delivered lines.

All people, files and lines here are made up.
"""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from casebook.operators.deliveries import accepted_rows, account_of_lines, both_feeds
from casebook.operators.parishes import time_served_gaps
from casebook.operators.release import public_release
from casebook.operators.victims import with_victim_flag

PEOPLE = "parish string, age double, conviction_date date, charge_clean_full string"


def _people(rnd, n):
    labels = ["Armed Robbery", "Theft", None]
    dates = [None, dt.date(1999, 12, 31), dt.date(2000, 1, 1), dt.date(2009, 5, 5)]
    ages = [None, 29.0, 30.0, 39.5]
    return [(rnd.choice(["CADDO", "caddo", "Winn", "Nowhere", None]), rnd.choice(ages), rnd.choice(dates), rnd.choice(labels)) for _ in range(n)]


def test_public_groups_against_repeated_grouping(spark):
    rows = _people(random.Random(4), 700)
    population = spark.createDataFrame([("1", "Caddo Parish", 200_000), ("2", "Winn Parish", 9_000)], "geoid string, parish string, estimate long")
    names = {"CADDO": ("Caddo Parish", "> 100k"), "caddo": ("Caddo Parish", "> 100k"), "Winn": ("Winn Parish", "< 10k"), "Nowhere": ("Nowhere Parish", None), None: ("NA Parish", None)}
    left = []
    for parish, age, day, label in rows:
        facts = (None if age is None else int(age // 10 * 10), None if day is None else day.year // 10 * 10)
        flags = (None,) * 4 if label is None else tuple(int(w in label) for w in ("Burglary", "Rape", "Robbery", "Second Degree Murder"))
        left.append((*names[parish], *facts, *flags))
    want = set()
    for level, hidden in ((1, 0), (2, 1), (3, 2)):
        keys = [(None,) * hidden + k[hidden:] for k in left]
        sizes = Counter(keys)
        want |= {(level, *k, n) for k, n in sizes.items() if n >= 10}
        left = [k for k in keys if sizes[k] < 10]
    got = public_release(spark.createDataFrame(rows, PEOPLE), population).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {r.level for r in got} == {1, 2, 3}
    assert public_release(spark.createDataFrame([], PEOPLE), population).collect() == []


def test_expected_years_follow_the_charges(spark):
    rows = _people(random.Random(5), 200)
    day = dt.date(2025, 1, 1)
    served = [((p or "NA").title() + " Parish", label, round((day - d).days / 365.25)) for p, _, d, label in rows if d]
    by_label, by_parish = defaultdict(list), defaultdict(list)
    for _, label, years in served:
        by_label[label].append(years)
    for parish, label, years in served:
        by_parish[parish.replace("Na Parish", "NA Parish")].append((years, sum(by_label[label]) / len(by_label[label])))
    got = {r.parish: r for r in time_served_gaps(spark.createDataFrame(rows, PEOPLE), as_of=day).collect()}
    assert got.keys() == by_parish.keys()
    for parish, years in by_parish.items():
        mean, expected = (sum(x) / len(years) for x in zip(*years, strict=True))
        assert tuple(got[parish])[1:] == (len(years), pytest.approx(mean), pytest.approx(expected), pytest.approx(mean / expected))
    today = spark.createDataFrame([("Winn", 1.0, day, "Theft")], PEOPLE)
    assert tuple(time_served_gaps(today, as_of=day).first()) == ("Winn Parish", 1, 0.0, 0.0, None)


def test_victim_flags_of_matching_records(spark):
    typed = "jdc string, parish string, age double, charge string"
    records = [(1, "1", "Caddo", 30.0, "RS 1 A"), (2, None, " ", None, " rs 2 "), (3, "1", "Caddo", 30.0, None), (4, "1", "Winn", 30.0, "RS 1 A"), (5, "9", "x", 1.0, "RS 3")]
    older = [
        ("1", "CADDO\t", 30.0, "rs 1 a", 1), ("1", "caddo", 30.0, "RS 1 A", None), ("1", "caddo", 30.0, "RS 1 A", 1),
        (None, None, None, "RS 2", 0), ("1", "Caddo", 30.0, None, 1), ("1", "Caddo", 30.0, "", 1),
        ("9", "x", 1.0, "RS 3", 0), ("9", "x", 1.0, "RS 3", 1),
    ]
    people = spark.createDataFrame([(r[0], "kept") for r in records], "id long, charge string")
    got = with_victim_flag(people, spark.createDataFrame(records, f"id long, {typed}"), spark.createDataFrame(older, f"{typed}, victim_crime int"))
    assert {tuple(r) for r in got.collect()} == {(1, "kept", 3, 1), (2, "kept", 1, 0), (3, "kept", 0, None), (4, "kept", 0, None), (5, "kept", 2, None)}
