"""The victim flag of older records, given to people of the current ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.text import blank_to_null, trim_unicode

MATCHED_FIELDS = ("jdc", "parish", "age", "charge")


def _compared(field: str) -> Column:
    """A field as it is compared: texts in lower case and without white space at their ends."""
    value = F.col(field) if field == "age" else blank_to_null(F.lower(trim_unicode(field)))
    return value.alias(f"_{field}")


def with_victim_flag(people: DataFrame, records: DataFrame, victim_records: DataFrame) -> DataFrame:
    """``people`` with ``matches`` and ``victim_crime`` from the older records that say the same.

    ``records`` are the typed records that ``people`` come from and
    ``victim_records`` the older ones, typed alike.  They match if district,
    parish, age and the whole charge cell agree; missing values agree with each
    other, but a record without a charge cell matches nothing.  The flag is null
    if matching records contradict each other or none has one.  Older records
    are added up per combination first, so repeated ones don't multiply people.
    """
    compared = [_compared(c) for c in MATCHED_FIELDS]
    flag = F.col("victim_crime")
    older = victim_records.select(*compared, "victim_crime").where("_charge is not null").groupBy(*[f"_{c}" for c in MATCHED_FIELDS])
    older = older.agg(F.count(F.lit(1)).alias("matches"), F.when(F.min(flag) == F.max(flag), F.min(flag)).alias("victim_crime"))
    newer, older = records.select("id", *compared).alias("newer"), older.alias("older")
    same = [F.col(f"newer._{c}").eqNullSafe(F.col(f"older._{c}")) for c in MATCHED_FIELDS]
    found = newer.join(older, same).select("id", "matches", "victim_crime")
    return people.join(found, "id", "left").withColumn("matches", F.coalesce("matches", F.lit(0).cast("long")))
