"""Fact sheets, rates and spellings by parish, and labels found together; all people are made up."""

import datetime as dt
import itertools
import random
from collections import Counter

from casebook.operators.associations import charge_associations
from casebook.operators.audits import statute_code_map
from casebook.operators.cohort import CohortRequest, cohort_members, request_members
from casebook.operators.parishes import parish_conviction_rates, parish_profiles, parish_spelling_suggestions

POPULATION = [("1", "Caddo Parish", 200), ("2", "St. Mary Parish", 0), ("3", "Bossier Parish", None)]


def test_associations_against_all_pairs(spark):
    rnd = random.Random(3)
    labels = ["Théft", "Theft", "Arson", "NA", "arson", "Fraud"]
    rows = [(i, rnd.choice(labels)) for i in range(150) for _ in range(rnd.randint(1, 6))]
    sets = {}
    for i, label in rows:
        sets.setdefault(i, set()).update({label} - {"NA"})
    single = Counter(x for s in sets.values() for x in s)
    both = Counter(p for s in sets.values() for p in itertools.combinations(sorted(s, key=str.encode), 2))
    want = {(a, b, n, single[a], single[b], round(n * len(sets) / (single[a] * single[b]), 9)) for (a, b), n in both.items()}
    got = charge_associations(spark.createDataFrame(rows, "id long, charge_clean_full string")).collect()
    assert {(*r[:5], round(r.lift, 9)) for r in got} == want and len(got) == len(want)
    assert charge_associations(spark.createDataFrame([(1, "NA")], "id long, charge_clean_full string")).collect() == []


def test_profiles(spark):
    day = dt.date(2015, 1, 1)
    people = [("CADDO", 20.0, day), ("caddo", 31.0, None), ("Caddo", None, dt.date(2011, 1, 1)), (None, None, None)]
    charges = [(1, "CADDO", "Theft"), (1, "CADDO", "Theft"), (1, "CADDO", "Arson"), (2, "caddo", "NA"), (3, "Caddo", "Theft"), (4, None, "NA")]
    got = parish_profiles(
        spark.createDataFrame(people, "parish string, age double, conviction_date date"),
        spark.createDataFrame(charges, "id long, parish string, charge_clean_full string"),
        as_of=dt.date(2025, 1, 1),
    )
    assert {tuple(r) for r in got.collect()} == {("Caddo Parish", 3, 25.5, 12.0, "Theft", 2), ("NA Parish", 1, None, None, None, None)}


def test_rates_keep_parishes_without_people(spark):
    people = spark.createDataFrame([("caddo", dt.date(2020, 5, 1)), ("CADDO", dt.date(2020, 1, 1)), ("Caddo", None), ("x", dt.date(2020, 1, 1))], "parish string, conviction_date date")
    yearly = spark.createDataFrame([(*p, y) for p in POPULATION for y in (2020, 2021)], "geoid string, parish string, estimate long, year int")
    got = {(r.geoid, r.year): (r.people, r.rate) for r in parish_conviction_rates(people, yearly).collect()}
    assert got == {("1", 2020): (2, 1000.0), ("1", 2021): (0, 0.0), ("2", 2020): (0, None), ("2", 2021): (0, None), ("3", 2020): (0, None), ("3", 2021): (0, None)}


def test_nearest_official_name(spark):
    raw = spark.createDataFrame([("Cado",), ("Cado",), (" BOSSIER\t",), ("caddo",), ("",), (None,), ("Bossiêr",)], "parish string")
    population = spark.createDataFrame(POPULATION, "geoid string, parish string, estimate long")
    got = {tuple(r) for r in parish_spelling_suggestions(raw, population).collect()}
    assert got == {("Cado", 2, "Caddo Parish", 1), (" BOSSIER\t", 1, "Bossier Parish", 0), ("Bossiêr", 1, "Bossier Parish", 1)}
    assert {tuple(r)[2:] for r in parish_spelling_suggestions(raw, population.limit(0)).collect()} == {(None, None)}


def test_standard_codes(spark):
    codes = ["RS 14:30", "RS 14:30", "RS14:30", "RS 14:30:", "RS 14:30(b)", "RS :.", "RS .", None]
    got = {r.state_crime_id: tuple(r)[1:] for r in statute_code_map(spark.createDataFrame([(c,) for c in codes], "state_crime_id string")).collect()}
    assert got["RS 14:30"] == ("RS 14:30", 2, 3) and got["RS14:30"] == ("RS 14:30", 1, 3)
    assert got["RS 14:30(b)"] == ("RS 14:30(B)", 1, 1) and got["RS ."] == (None, 1, 2) and len(got) == 6


def test_members_of_stored_requests_equal_single_questions(spark):
    rnd = random.Random(8)
    labels = ["Armed Robbery", "Robbery (inclusive)", "Theft", "Rape / Theft", None]
    parishes = ["Caddo Parish", "Bossier Parish", "NA Parish"]
    sentences = [(rnd.randint(1, 60), rnd.choice([None, 20.0, 40.0]), rnd.choice([None, dt.date(2010, 1, 1), dt.date(2020, 7, 2)]), rnd.choice(parishes), rnd.choice(labels)) for _ in range(200)]
    enriched = spark.createDataFrame(sentences, "id long, age double, conviction_date date, parish string, charge_clean_full string")
    choices = ["Robbery (inclusive)", "Rape (inclusive)", "Theft", "Theft"]
    requests = [
        (n, *rnd.choice([(18.0, 30.0), (0.0, 99.0), (50.0, 18.0)]), *rnd.choice([(0, 5), (0, 30)]), c, p, dt.date(2025, 1, 1))
        for n, (c, p) in enumerate(itertools.product([["All"], ["All", "Theft"], choices, choices[:1], []], [["All"], parishes[:2], ["nowhere"], []]))
    ]
    table = spark.createDataFrame(requests, "request_id long, age_lo double, age_hi double, years_lo long, years_hi long, charge_select array<string>, parish_select array<string>, as_of date")
    got = sorted(map(tuple, request_members(enriched, table).collect()))
    want = []
    for n, *ranges, c, p, day in requests:
        members = cohort_members(enriched, CohortRequest(*ranges, tuple(c), tuple(p), day)).collect()
        want += [(n, r.id) for r in members]
    assert got == sorted(want) and want
