"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler calls.  Every job reads the Parquet
tables it needs from ``folder`` (``conviction_records``, ``victim_records``,
``intake_lines``, ``census_extract``, ``cohort_requests``) and returns a lazy
DataFrame; jobs that publish tables write them under
:func:`casebook.session.output_dir`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casebook.operators import approx, associations, audits, cohort, deliveries, enrich, parishes, release, reports
from casebook.operators import charges as charge_ops
from casebook.operators import victims as victim_ops
from casebook.operators.records import CONVICTION_FIELDS, record_ids, type_records
from casebook.operators.rollups import people_rollup, people_with_words
from casebook.plans import app, incremental, publish
from casebook.plans.etl import CONVICTIONS, INTAKE, VICTIMS, normalise, people_of, person_fields
from casebook.session import input_dir, output_dir
from casebook.sources import intake
from casebook.sources.census import parish_population_bands, population_extract, yearly_population
from casebook.sources.tables import (
    CENSUS_EXTRACT,
    COHORT_REQUESTS,
    CONVICTION_RECORDS,
    INTAKE_LINES,
    VICTIM_RECORDS,
    read_table,
)

# The day "today" means in scheduled runs, fixed so reruns agree.
AS_OF = dt.date(2025, 1, 1)

# A standing question for streams: people with a robbery charge, every parish,
# the full age and years ranges.
STANDING_CHARGES = ("Robbery (inclusive)",)

TOP_PARISHES = 8


def convictions(spark: SparkSession, folder: str):
    return normalise(read_table(spark, folder, CONVICTION_RECORDS), CONVICTIONS)


def victims(spark: SparkSession, folder: str):
    return normalise(read_table(spark, folder, VICTIM_RECORDS), VICTIMS)


def convicted(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone in the people table, with person fields only."""
    return person_fields(read_table(spark, folder, CONVICTION_RECORDS))


def with_families(charges: DataFrame) -> DataFrame:
    """People with the charge families that their labels name, for reports that ask for no more."""
    return people_with_words(charges, CONVICTION_FIELDS, [word for _, word in reports.FAMILY_FLAGS])


def people_by_family(spark: SparkSession, folder: str) -> DataFrame:
    return with_families(convictions(spark, folder).charges)


def population(spark: SparkSession, folder: str) -> DataFrame:
    return population_extract(read_table(spark, folder, CENSUS_EXTRACT))


def enriched(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return enrich.enriched_sentences(convictions(spark, folder).sentences, population(spark, folder), as_of)


def standing_request(as_of=AS_OF) -> cohort.CohortRequest:
    return cohort.CohortRequest(as_of=as_of, charges=STANDING_CHARGES)


# Every charge and parish, from the smallest to the largest known age and years served.
DEFAULT_REQUEST = cohort.CohortRequest(as_of=AS_OF)


def written(df: DataFrame, job: str, folder: str) -> DataFrame:
    """Write a job's table and return it as written."""
    spark = df.sparkSession
    return spark.read.parquet(publish.write_table(df, f"{input_dir(spark, job, folder)}/table"))


# --- ETL tables -------------------------------------------------------------


def run_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    return record_ids(read_table(spark, folder, CONVICTION_RECORDS))


def run_charge_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return charge_ops.charge_pieces(convictions(spark, folder).records)


def run_charge_segments(spark: SparkSession, folder: str) -> DataFrame:
    parsed = charge_ops.explode_parsed_charges(convictions(spark, folder).parsed, CONVICTION_FIELDS)
    return parsed.select("id", "rs_flag", "sentence_id", *CONVICTION_FIELDS, "charge")


def run_charge_codes(spark: SparkSession, folder: str) -> DataFrame:
    parsed = charge_ops.explode_parsed_charges(convictions(spark, folder).parsed, CONVICTION_FIELDS)
    return parsed.select("id", "rs_flag", "sentence_id", "state_crime_id", "charge_clean")


def run_charge_table(spark: SparkSession, folder: str) -> DataFrame:
    return written(convictions(spark, folder).charges, "charge_table", folder)


def run_sentence_table(spark: SparkSession, folder: str) -> DataFrame:
    return written(convictions(spark, folder).sentences, "sentence_table", folder)


def run_people_table(spark: SparkSession, folder: str) -> DataFrame:
    return written(convictions(spark, folder).people, "people_table", folder)


def run_victim_charge_table(spark: SparkSession, folder: str) -> DataFrame:
    return victims(spark, folder).charges


def run_victim_sentence_table(spark: SparkSession, folder: str) -> DataFrame:
    return victims(spark, folder).sentences


def run_victim_people_table(spark: SparkSession, folder: str) -> DataFrame:
    return victims(spark, folder).people


def run_population_extract(spark: SparkSession, folder: str) -> DataFrame:
    return population(spark, folder)


def run_parish_population_bands(spark: SparkSession, folder: str) -> DataFrame:
    return parish_population_bands(population(spark, folder))


def run_enriched_sentences(spark: SparkSession, folder: str) -> DataFrame:
    return enriched(spark, folder)


def run_parish_name_map(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.parish_name_map(read_table(spark, folder, CONVICTION_RECORDS), population(spark, folder))


# --- cohort tool --------------------------------------------------------------


def run_cohort_included(spark: SparkSession, folder: str) -> DataFrame:
    e = enriched(spark, folder)
    return cohort.cohort_members(e, DEFAULT_REQUEST, included=True)


def run_cohort_excluded(spark: SparkSession, folder: str) -> DataFrame:
    e = enriched(spark, folder)
    return cohort.cohort_members(e, DEFAULT_REQUEST, included=False)


def run_cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    e = enriched(spark, folder)
    return cohort.cohort_summary(e, DEFAULT_REQUEST)


def run_cohort_shares(spark: SparkSession, folder: str) -> DataFrame:
    e = enriched(spark, folder)
    return cohort.cohort_shares(e, DEFAULT_REQUEST)


def run_cohort_by_parish(spark: SparkSession, folder: str) -> DataFrame:
    e = enriched(spark, folder)
    return cohort.cohort_by_parish(e, DEFAULT_REQUEST)


def run_cohort_batch(spark: SparkSession, folder: str) -> DataFrame:
    e = enriched(spark, folder)
    requests = cohort.requests_from_table(read_table(spark, folder, COHORT_REQUESTS))
    return cohort.cohort_batch(e, requests)


def run_cohort_request_members(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.request_members(enriched(spark, folder), read_table(spark, folder, COHORT_REQUESTS))


def run_filter_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.filter_bounds(enriched(spark, folder))


def run_parish_choices(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.parish_choices(enriched(spark, folder))


def run_charge_choices(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.charge_choices(enriched(spark, folder))


# --- reports ------------------------------------------------------------------


def run_charge_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.charge_frequency(convictions(spark, folder).people)


def run_parish_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.parish_counts(convicted(spark, folder), population(spark, folder))


def run_age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.age_histogram(convicted(spark, folder))


def run_top_parish_age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_parish_age_histogram(
        convicted(spark, folder), population(spark, folder), k=TOP_PARISHES
    )


def run_time_served_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.time_served_histogram(people_by_family(spark, folder), as_of=AS_OF)


def run_time_served_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.time_served_counts(people_by_family(spark, folder), as_of=AS_OF)


def run_parish_size_rank(spark: SparkSession, folder: str) -> DataFrame:
    return reports.parish_size_rank(convicted(spark, folder))


def run_population_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.population_band_counts(convicted(spark, folder), population(spark, folder))


def run_charge_family_flags(spark: SparkSession, folder: str) -> DataFrame:
    return reports.charge_family_flags(people_by_family(spark, folder))


def run_charge_family_by_parish(spark: SparkSession, folder: str) -> DataFrame:
    return reports.charge_family_by_parish(people_by_family(spark, folder))


def run_sentences_per_person(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentences_per_person(convictions(spark, folder).sentences)


def run_conviction_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conviction_year_counts(convicted(spark, folder))


def run_district_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.district_counts(convicted(spark, folder))


def run_time_served_by_band(spark: SparkSession, folder: str) -> DataFrame:
    return reports.time_served_by_band(convicted(spark, folder), population(spark, folder), as_of=AS_OF)


def run_age_by_family_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.age_by_family_histogram(people_by_family(spark, folder))


def run_victim_share_by_parish(spark: SparkSession, folder: str) -> DataFrame:
    return reports.victim_share_by_parish(person_fields(read_table(spark, folder, VICTIM_RECORDS), VICTIMS))


def run_charge_associations(spark: SparkSession, folder: str) -> DataFrame:
    return associations.charge_associations(convictions(spark, folder).charges)


def run_parish_profiles(spark: SparkSession, folder: str) -> DataFrame:
    tables = convictions(spark, folder)
    return parishes.parish_profiles(people_of(tables.parsed), tables.charges, as_of=AS_OF)


def run_parish_conviction_rates(spark: SparkSession, folder: str) -> DataFrame:
    return parishes.parish_conviction_rates(
        convicted(spark, folder), yearly_population(read_table(spark, folder, CENSUS_EXTRACT))
    )


def run_time_served_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return parishes.time_served_gaps(convictions(spark, folder).people, as_of=AS_OF)


def run_people_with_victim_flag(spark: SparkSession, folder: str) -> DataFrame:
    tables = convictions(spark, folder)
    older = type_records(read_table(spark, folder, VICTIM_RECORDS))
    return victim_ops.with_victim_flag(tables.people, tables.records, older)


def run_public_release(spark: SparkSession, folder: str) -> DataFrame:
    current = deliveries.deliveries_in_force(read_table(spark, folder, CONVICTION_RECORDS))
    people = with_families(normalise(current).charges)
    return written(release.public_release(people, population(spark, folder)), "public_release", folder)


# --- audits and approximations ------------------------------------------------


def run_delivery_quality(spark: SparkSession, folder: str) -> DataFrame:
    return audits.delivery_quality(read_table(spark, folder, CONVICTION_RECORDS))


def run_repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeated_records(read_table(spark, folder, CONVICTION_RECORDS))


def run_label_fill_audit(spark: SparkSession, folder: str) -> DataFrame:
    parsed = convictions(spark, folder).parsed
    charges = charge_ops.charge_table(parsed, CONVICTION_FIELDS, keep_own_label=True)
    return audits.label_fill_audit(charges)


def run_statute_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return audits.statute_catalog(convictions(spark, folder).charges)


def run_statute_code_map(spark: SparkSession, folder: str) -> DataFrame:
    return audits.statute_code_map(
        charge_ops.explode_parsed_charges(convictions(spark, folder).parsed, CONVICTION_FIELDS)
    )


def run_statute_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    parsed = convictions(spark, folder).parsed
    return audits.statute_label_variants(charge_ops.charge_table(parsed, CONVICTION_FIELDS, keep_own_label=True))


def run_parish_spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return parishes.parish_spelling_suggestions(
        read_table(spark, folder, CONVICTION_RECORDS), population(spark, folder)
    )


def run_deliveries_in_force(spark: SparkSession, folder: str) -> DataFrame:
    current = deliveries.deliveries_in_force(read_table(spark, folder, CONVICTION_RECORDS))
    return written(current, "deliveries_in_force", folder)


def run_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.delivery_lag(read_table(spark, folder, CONVICTION_RECORDS))


def run_uncoded_charges(spark: SparkSession, folder: str) -> DataFrame:
    parsed = charge_ops.explode_parsed_charges(convictions(spark, folder).parsed, CONVICTION_FIELDS)
    return audits.uncoded_charges(parsed)


def run_approx_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_quantiles(convicted(spark, folder), "age")


def run_approx_distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_labels(convictions(spark, folder).charges)


def run_approx_top_charge_combinations(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_charge_combinations(convictions(spark, folder).people)


# --- CSV intake -----------------------------------------------------------------


def run_intake_header_map(spark: SparkSession, folder: str) -> DataFrame:
    return intake.header_map(read_table(spark, folder, INTAKE_LINES))


def run_intake_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    parsed = written(intake.parsed_lines(read_table(spark, folder, INTAKE_LINES)), "intake_lines", folder)
    written(intake.quarantine(parsed), "intake_quarantine", folder)
    return intake.records(parsed)


def run_intake_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return intake.csv_rejects(read_table(spark, folder, INTAKE_LINES))


def run_intake_conviction_etl(spark: SparkSession, folder: str) -> DataFrame:
    parsed = run_intake_csv_scan(spark, folder)
    out = output_dir(spark, "intake_conviction_etl")
    written = publish.run_etl(spark, parsed, out, layout=INTAKE)
    return spark.read.parquet(written.people)


# --- published tables and reports ---------------------------------------------


def run_conviction_etl(spark: SparkSession, folder: str) -> DataFrame:
    out = output_dir(spark, "conviction_etl")
    written = publish.run_etl(
        spark, read_table(spark, folder, CONVICTION_RECORDS), out, population=population(spark, folder)
    )
    return spark.read.parquet(written.people)


def run_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the published tables from records and CSV lines together; returns what became of every line."""
    parsed = written(intake.parsed_lines(read_table(spark, folder, INTAKE_LINES)), "refresh_lines", folder)
    written(intake.quarantine(parsed), "refresh_quarantine", folder)
    delivered = deliveries.both_feeds(read_table(spark, folder, CONVICTION_RECORDS), parsed)
    accepted = written(deliveries.accepted_rows(delivered), "refresh_records", folder)
    out = input_dir(spark, "full_refresh", folder)
    publish.run_etl(spark, accepted.where("in_force"), out, population=population(spark, folder))
    return deliveries.account_of_lines(delivered, accepted)


def run_sentencing_report(spark: SparkSession, folder: str) -> DataFrame:
    out = output_dir(spark, "sentencing_report")
    pop = population(spark, folder)
    written = publish.run_etl(spark, read_table(spark, folder, CONVICTION_RECORDS), out, population=pop)
    people = spark.read.parquet(written.people)
    paths = publish.write_report(spark, people, spark.read.parquet(written.population), out, as_of=AS_OF, k=TOP_PARISHES)
    return spark.read.parquet(paths["charge_frequency"])


def run_victim_report(spark: SparkSession, folder: str) -> DataFrame:
    out = output_dir(spark, "victim_report")
    written = publish.run_etl(spark, read_table(spark, folder, VICTIM_RECORDS), out, layout=VICTIMS)
    people = spark.read.parquet(written.people)
    paths = publish.write_report(
        spark, people, population(spark, folder), out, k=TOP_PARISHES, time_served=False
    )
    return spark.read.parquet(paths["charge_frequency"])


def run_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    out = output_dir(spark, "csv_export")
    tables = convictions(spark, folder)
    sentences = publish.write_table(tables.sentences, f"{out}/parquet/sentences")
    people = people_rollup(spark.read.parquet(sentences), CONVICTION_FIELDS)
    publish.write_csv(spark.read.parquet(sentences), f"{out}/sentences")
    publish.write_csv(people, f"{out}/people")
    publish.write_csv(population(spark, folder), f"{out}/population")
    return publish.read_csv_text(spark, f"{out}/people")


def run_cohort_app_entry(spark: SparkSession, folder: str) -> DataFrame:
    return app.cohort_app(
        convictions(spark, folder).sentences, population(spark, folder), as_of=AS_OF
    ).default_shares


def run_incremental_conviction_etl(spark: SparkSession, folder: str) -> DataFrame:
    state = input_dir(spark, "incremental_conviction_etl", folder)
    published = incremental.apply_deliveries(
        read_table(spark, folder, CONVICTION_RECORDS), state, population=population(spark, folder)
    )
    return spark.read.parquet(published.people)
