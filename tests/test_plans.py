"""Physical plans of the ETL stay in the JVM and never gather fact rows into one task."""

import pytest

from casebook.operators.charges import with_parsed_charges
from casebook.operators.rollups import people_rollup, sentence_rollup
from casebook.plans import jobs
from casebook.plans.etl import CONVICTIONS, VICTIMS, normalise, people_of, person_fields


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", ["charges", "sentences", "people"])
def test_etl_tables_stay_in_the_jvm_and_spread(spark, data_dir, table):
    plan = _plan(getattr(jobs.convictions(spark, f"{data_dir}/sf0.001"), table))
    assert "Exchange" in plan
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["record_ids", "charge_table", "people_table", "enriched_sentences", "cohort_summary"])
def test_no_python_and_no_single_partition(spark, data_dir, name):
    plan = _plan(getattr(jobs, f"run_{name}")(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan or name == "cohort_summary"


def test_rollups_share_one_exchange(spark, data_dir):
    people = jobs.convictions(spark, f"{data_dir}/sf0.001").people
    people.collect()
    plan = people._jdf.queryExecution().executedPlan().toString()
    final = plan.split("+- == Initial Plan ==")[0]
    assert final.count("hashpartitioning(id") == 1


def test_rollups_share_one_sort(spark):
    """Null ids and texts, repeated charges and an empty text keep their places."""
    charges = spark.createDataFrame(
        [
            (1, 1, 2, "b", None, "B"),
            (1, 1, 1, "a", "RS 1", "A"),
            (2, None, 1, "x", "", ""),
            (2, 1, 3, "y", "RS 3", "Z"),
            (2, 1, 3, "y", "RS 3", "Z"),
            (None, 1, 1, "n", "RS 9", None),
            (None, 2, 2, None, None, "N"),
        ],
        "id long, sentence_id long, rs_flag long, charge string, state_crime_id string, charge_clean_full string",
    )
    people = people_rollup(sentence_rollup(charges, ()), ())
    assert {tuple(r) for r in people.collect()} == {
        (1, "a; b", "RS 1; NA", "A; B"),
        (2, "x / y; y", " / RS 3; RS 3", " / Z; Z"),
        (None, "n / ", "RS 9 / NA", " / N"),
    }
    assert people_rollup(sentence_rollup(charges.limit(0), ()), ()).count() == 0
    plan = people._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]
    assert plan.count("Sort [") == 1
    assert "ObjectHashAggregate" not in plan


@pytest.mark.parametrize("name", ["conviction_year_counts", "district_counts", "population_band_counts"])
def test_person_reports_only_filter_and_count(spark, data_dir, name):
    plan = _plan(getattr(jobs, f"run_{name}")(spark, f"{data_dir}/sf0.001"))
    assert "rangepartitioning" not in plan
    assert "ExistingRDD" not in plan
    assert "hashpartitioning(id" not in plan


@pytest.mark.parametrize("table, layout", [("conviction_records", CONVICTIONS), ("victim_records", VICTIMS)])
def test_person_fields_are_those_of_the_people_table(spark, data_dir, table, layout):
    raw = spark.read.parquet(f"{data_dir}/odd/{table}.parquet")
    people = normalise(raw, layout).people.select(*layout.person_fields)
    short = person_fields(raw, layout)
    assert short.exceptAll(people).count() == people.exceptAll(short).count() == 0
    assert short.count() > 0


def test_charge_labels_are_cut_out_once_per_charge(spark, data_dir):
    parsed = jobs.convictions(spark, f"{data_dir}/sf0.001").records.drop("id")
    plan = with_parsed_charges(parsed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(?sU)^(.*?)") == 1


def test_texts_are_gathered_once_per_rollup(spark):
    charges = spark.createDataFrame(
        [(1, 1, 2, "b", None, "B"), (1, 1, 1, "a", "RS 1", "A"), (1, 2, 3, "c", "RS 3", "A")],
        "id long, sentence_id long, rs_flag long, charge string, state_crime_id string, charge_clean_full string",
    )
    sentences = sentence_rollup(charges, ())
    people = people_rollup(sentences, ())
    assert people.first() == (1, "c / a; b", "RS 3 / RS 1; NA", "A / A; B")
    assert people._jdf.queryExecution().optimizedPlan().toString().count("collect_list(") == 2


def test_profiles_read_charge_cells_once(spark, data_dir):
    profiles = jobs.run_parish_profiles(spark, f"{data_dir}/sf0.001")
    assert "[,/]" not in profiles._jdf.queryExecution().optimizedPlan().toString()


def test_people_of_parsed_records_are_those_of_the_people_table(spark):
    cells = ["RS 14:30 Murder, 14:64 Robbery", "Theft", "", None, " / ,", '""', "x"]
    rows = [("a.csv", i, "1", "Caddo", f"{i} years", "1/2/2010", cell) for i, cell in enumerate(cells)]
    tables = normalise(spark.createDataFrame(rows, "source_file string, line_no long, jdc string, parish string, age string, conviction_date string, charge string"))
    got, want = (df.select("id", *CONVICTIONS.person_fields) for df in (people_of(tables.parsed), tables.people))
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert got.count() == 3
