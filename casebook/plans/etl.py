"""The normalisation ETL: raw records to charge, sentence and people tables.

Two record layouts share one pipeline: current deliveries carry a
``conviction_date``, older ones a ``victim_crime`` flag in its place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import blank_to_null
from casebook.operators.charges import DEFAULT_FILL_BLOCK, charge_table, names_a_charge, with_parsed_charges
from casebook.operators.records import CONVICTION_FIELDS, VICTIM_FIELDS, number_records, type_records
from casebook.operators.rollups import people_rollup, sentence_rollup


@dataclass(frozen=True)
class Layout:
    """Which person fields a record layout carries."""

    person_fields: tuple[str, ...]
    file_col: str = "source_file"


CONVICTIONS = Layout(CONVICTION_FIELDS)
VICTIMS = Layout(VICTIM_FIELDS)
INTAKE = Layout(CONVICTION_FIELDS, file_col="file_name")


@dataclass
class EtlTables:
    """Lazy DataFrames of one ETL run over one set of raw records."""

    records: DataFrame
    parsed: DataFrame
    charges: DataFrame
    sentences: DataFrame
    people: DataFrame


def parsed_records(raw: DataFrame, layout: Layout = CONVICTIONS) -> DataFrame:
    """Numbered, typed records with their parsed charges.

    Fields are typed after the range shuffle too: its sampling pass would
    evaluate them a first time.
    """
    file_col = layout.file_col
    columns = type_records(raw, file_col=file_col).columns
    rows = raw.withColumn(file_col, blank_to_null(file_col)).select(*columns)
    typed_and_parsed = lambda df: with_parsed_charges(type_records(df, file_col=file_col))
    parsed = number_records(rows, order=(file_col, "line_no"), prepare=typed_and_parsed)
    return parsed.select("id", *columns, "_charges")


def normalise(
    raw: DataFrame, layout: Layout = CONVICTIONS, fill_block: int = DEFAULT_FILL_BLOCK
) -> EtlTables:
    """Build the charge, sentence and people tables of ``raw`` records.

    Charge cells are parsed per record while records are numbered, so the
    numbering's checkpoint holds the parsed charges and later steps (label
    filling reads them twice) never parse again.  Sentences and people share the charge
    table's plan, so write what several outputs reuse.
    """
    parsed = parsed_records(raw, layout)
    records = parsed.drop("_charges")
    charges = charge_table(parsed, layout.person_fields, block=fill_block)
    sentences = sentence_rollup(charges, layout.person_fields)
    people = people_rollup(sentences, layout.person_fields)
    return EtlTables(records, parsed, charges, sentences, people)


def person_fields(raw: DataFrame, layout: Layout = CONVICTIONS) -> DataFrame:
    """The person fields of the people table, without ids or charges.

    A record makes one person when its charge cell names a charge, so this is
    a filter over the records; reports that need no charge start here.
    """
    typed = type_records(raw, file_col=layout.file_col)
    return typed.where(names_a_charge("charge")).select(*layout.person_fields)


def people_of(parsed: DataFrame) -> DataFrame:
    """The records that make a person, from those whose charges are already parsed."""
    return parsed.where(F.size("_charges.rs_flag") > 0)
