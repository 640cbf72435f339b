import datetime as dt

import pytest

from casebook.operators import cohort
from casebook.operators.enrich import enriched_sentences
from casebook.plans import etl
from casebook.plans.etl import normalise
from tests.fixture_records import CHARGES, PEOPLE, population, raw_records

AS_OF = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    return normalise(raw_records(spark))


def test_charges_match_traced_rows(tables):
    got = sorted(
        (r.id, r.sentence_id, r.rs_flag, r.state_crime_id, r.charge_clean_full)
        for r in tables.charges.collect()
    )
    assert got == sorted(CHARGES)


@pytest.mark.parametrize("block", [1, 2, 3, 5, 1 << 18])
def test_label_fill_does_not_depend_on_block_size(spark, block):
    charges = normalise(raw_records(spark), fill_block=block).charges
    got = sorted((r.id, r.rs_flag, r.charge_clean_full) for r in charges.collect())
    assert got == sorted((c[0], c[2], c[4]) for c in CHARGES)


def test_people_roll_up(tables):
    got = sorted((r.id, r.state_crime_id, r.charge_clean_full) for r in tables.people.collect())
    assert got == sorted(PEOPLE)


def test_sentence_of_person_two_merges(tables):
    row = tables.sentences.where("id = 2 AND sentence_id = 2").first()
    assert row.charge == "RS 14:27 Attempt; RS 14:30.1 Second Degree Murder"
    assert tables.sentences.count() == 15
    assert tables.sentences.where("id = 8 AND sentence_id = 1").first().charge == "NA Habitual Offender"


def test_people_are_distinct_ids_of_charges(tables):
    ids = {r.id for r in tables.charges.select("id").distinct().collect()}
    assert ids == {r.id for r in tables.people.collect()}


def test_enriched_people_values(spark, tables):
    enriched = enriched_sentences(tables.sentences, population(spark), AS_OF)
    rows = {(r.id, r.sentence_id): r for r in enriched.collect()}
    assert rows[(2, 2)].charge_clean_full == "Attempted Second Degree Murder"
    assert rows[(4, 1)].parish == "De Soto Parish" and rows[(4, 1)].pop_estimate == 26897
    assert rows[(6, 1)].parish == "Lasalle Parish" and rows[(6, 1)].pop_estimate is None
    assert rows[(9, 1)].parish == "NA Parish"
    assert rows[(3, 1)].parish == "St. John the Baptist Parish"
    assert rows[(1, 1)].time_inc_years == 24
    assert rows[(6, 1)].time_inc_years is None
    assert rows[(1, 1)].pop_estimate_cat == "> 100k" and rows[(1, 1)].pop_estimate_order == 5


COHORT_CASES = [
    (dict(), {1, 2, 4, 5, 8, 10, 11}, set(), (70.0, 0.0), (100.0, 0.0)),
    (
        dict(charges=("Robbery (inclusive)",)),
        {2, 4, 5, 8, 11},
        {1, 2, 3, 4, 5, 6, 8, 9, 10},
        (50.0, 90.0),
        (35.7, 64.3),
    ),
    (
        dict(charges=("Attempted Second Degree Murder",)),
        {2},
        set(range(1, 12)) - {7},
        (10.0, 100.0),
        (9.1, 90.9),
    ),
    (
        dict(parishes=("Orleans Parish",), age_lo=40.0, age_hi=70.0),
        {1, 8},
        {2, 3, 4, 5, 6, 9, 10, 11},
        (20.0, 80.0),
        (20.0, 80.0),
    ),
    (dict(charges=()), set(), set(range(1, 12)) - {7}, (0.0, 100.0), (0.0, 100.0)),
]


@pytest.mark.parametrize("change,included,excluded,summary_pct,share_pct", COHORT_CASES)
def test_cohorts(spark, tables, change, included, excluded, summary_pct, share_pct):
    enriched = enriched_sentences(tables.sentences, population(spark), AS_OF)
    base = dict(age_lo=29.0, age_hi=70.0, years_lo=3, years_hi=39, as_of=AS_OF)
    base.update(change)
    req = cohort.CohortRequest(**base)
    assert {r.id for r in cohort.cohort_members(enriched, req, True).collect()} == included
    assert {r.id for r in cohort.cohort_members(enriched, req, False).collect()} == excluded
    s = cohort.cohort_summary(enriched, req).first()
    assert (s.total, s.included, s.excluded) == (10, len(included), len(excluded))
    assert (s.included_pct, s.excluded_pct) == summary_pct
    shares = {r.status: r for r in cohort.cohort_shares(enriched, req).collect()}
    got = (shares["Included"].percentage, shares["Excluded"].percentage)
    got = tuple(None if g is None else round(g, 1) for g in got)
    assert got == share_pct


def test_default_bounds(spark, tables):
    enriched = enriched_sentences(tables.sentences, population(spark), AS_OF)
    b = cohort.filter_bounds(enriched).first()
    assert (b.age_min, b.age_max, b.years_min, b.years_max) == (29.0, 70.0, 3, 39)


def test_batch_equals_single_requests(spark, tables):
    enriched = enriched_sentences(tables.sentences, population(spark), AS_OF)
    reqs = []
    for i, (change, *_rest) in enumerate(COHORT_CASES):
        base = dict(age_lo=29.0, age_hi=70.0, years_lo=3, years_hi=39, as_of=AS_OF, request_id=100 + i)
        base.update(change)
        reqs.append(cohort.CohortRequest(**base))
    reqs.append(cohort.CohortRequest(age_lo=70.0, age_hi=29.0, years_lo=3, years_hi=39, as_of=AS_OF, request_id=200))
    batch = {r.request_id: r for r in cohort.cohort_batch(enriched, reqs).collect()}
    for req in reqs:
        one = cohort.cohort_summary(enriched, req).first()
        got = batch[req.request_id]
        assert (got.total, got.included, got.excluded, got.included_pct, got.excluded_pct) == (
            one.total,
            one.included,
            one.excluded,
            one.included_pct,
            one.excluded_pct,
        )
    assert batch[200].included == 0


def test_fields_are_typed_once_after_the_range_shuffle(spark, monkeypatch):
    """The shuffle's sampling pass reads its input a first time, so that must be plain columns."""
    shuffled, number = [], etl.number_records
    monkeypatch.setattr(etl, "number_records", lambda rows, **how: shuffled.append(dict(rows.dtypes)) or number(rows, **how))
    people = normalise(raw_records(spark)).people
    assert shuffled[0]["age"] == "string"
    assert dict(people.dtypes)["age"] == "double"
