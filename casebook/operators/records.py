"""Typing and numbering of raw conviction records.

A raw record is one delivered CSV line: one convicted person with a free-text
charge cell.  Records are numbered in delivery-file order; that number, the
person ``id``, is the key of every table derived from them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import blank_to_null, parse_age, parse_date, yes_no_flag
from casebook.operators.numbering import number_rows

# Person fields carried from a record into every derived table, by layout.
CONVICTION_FIELDS = ("jdc", "parish", "age", "conviction_date")
VICTIM_FIELDS = ("jdc", "parish", "age", "victim_crime")

RAW_TEXT_COLUMNS = ("jdc", "parish", "age", "conviction_date", "victim_crime", "charge")


def blank_strings_to_null(df: DataFrame) -> DataFrame:
    """Turn ``""`` into null in every string column."""
    cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: blank_to_null(c) for c in cols})


def type_records(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Type the person fields of raw records after blanks become null.

    ``age`` becomes a double and ``conviction_date`` a date where the layout
    has them; ``victim_crime`` becomes a 1/0/null flag.  ``time_spent*``
    columns and other extras are dropped.  Text fields are kept unchanged.
    """
    df = blank_strings_to_null(raw)
    typed = {}
    if "age" in df.columns:
        typed["age"] = parse_age("age")
    if "conviction_date" in df.columns:
        typed["conviction_date"] = parse_date("conviction_date")
    if "victim_crime" in df.columns:
        typed["victim_crime"] = yes_no_flag("victim_crime")
    df = df.withColumns(typed)
    keep = [file_col, "line_no"] + [c for c in RAW_TEXT_COLUMNS if c in df.columns]
    return df.select(*keep)


def number_records(
    typed: DataFrame,
    order: Sequence[str] = ("source_file", "line_no"),
    name: str = "id",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``id``: the 1-based position of each record in ``order``.

    Strings compare by bytes.  Repeated lines (equal in every ``order`` key)
    take consecutive ids.  A scan-time row tag breaks those ties so that a
    line delivered many times spreads over several ranges instead of landing
    in one task.
    """
    tagged = typed.withColumn("_copy", F.monotonically_increasing_id())
    numbered = number_rows(tagged, [*order, "_copy"], name=name, prepare=prepare)
    return numbered.drop("_copy")


def record_ids(raw: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Typed, numbered records: ``id`` first, then the file position and fields."""
    typed = type_records(raw, file_col=file_col)
    numbered = number_records(typed, order=(file_col, "line_no"))
    rest = [c for c in typed.columns]
    return numbered.select("id", *rest)
