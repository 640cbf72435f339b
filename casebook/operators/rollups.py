"""Roll charges up to sentences and sentences up to people.

"Wide" here means text pasted together, not a pivot: a sentence's charges are
joined by ``"; "`` in charge order, and a person's sentences by ``" / "`` in
label order.  Both roll-ups group by ``id``; the charge rows are hash
partitioned on ``id`` once so the two roll-ups share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.text import text_or_missing

TEXT_COLUMNS = ("charge", "state_crime_id", "charge_clean_full")


def _joined_texts(df: DataFrame, keys: Sequence[str], fields: Sequence[str], sep: str, order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: person fields, and the text columns joined in the order of ``order``.

    A group's texts are gathered and sorted once, not once for each column.  A
    window gathers them: it sorts the rows by ``keys`` once, where a grouped
    ``collect_list`` over this many small groups sorts them before and after merging.
    """
    group = Window.partitionBy(*keys)
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gathered = df.select(
        *keys,
        *fields,
        F.count(F.lit(1)).over(so_far).alias("_place"),
        F.collect_list(F.struct(*dict.fromkeys([*order, *TEXT_COLUMNS]))).over(group).alias("_texts"),
    )
    grouped = gathered.where("_place = 1").select(*keys, *fields, F.sort_array("_texts").alias("_texts"))
    joined = [F.array_join(F.col("_texts")[c], sep).alias(c) for c in TEXT_COLUMNS]
    return grouped.select(*keys, *fields, *joined)


def sentence_rollup(charges: DataFrame, person_fields: Sequence[str]) -> DataFrame:
    """One row per ``(id, sentence_id)``; texts joined by ``"; "`` in rs_flag order.

    A missing ``state_crime_id`` is written as ``NA``; repeated values are kept.
    """
    prepared = charges.repartition("id").withColumn(
        "state_crime_id", text_or_missing("state_crime_id")
    )
    return _joined_texts(prepared, ["id", "sentence_id"], person_fields, "; ", ["rs_flag"])


def people_rollup(sentences: DataFrame, person_fields: Sequence[str]) -> DataFrame:
    """One row per ``id``; sentence texts joined by ``" / "``.

    All three texts follow the order of the sentences' ``charge_clean_full``
    (bytes), ties by ``sentence_id``, so they line up sentence by sentence.
    """
    return _joined_texts(sentences, ["id"], person_fields, " / ", ["charge_clean_full", "sentence_id"])


def people_with_words(charges: DataFrame, person_fields: Sequence[str], words: Sequence[str]) -> DataFrame:
    """People whose ``charge_clean_full`` holds only those of ``words`` that their labels contain.

    Enough for reports that look for these words, and much smaller than the
    joined texts of :func:`people_rollup`: one flag a word travels per person.
    """
    found = [F.bool_or(F.col("charge_clean_full").contains(word)).alias(f"_has{i}") for i, word in enumerate(words)]
    people = charges.groupBy("id").agg(*[F.any_value(c).alias(c) for c in person_fields], *found)
    named = [F.when(F.col(f"_has{i}"), F.lit(word)) for i, word in enumerate(words)]
    return people.select("id", *person_fields, F.concat_ws(" / ", *named).alias("charge_clean_full"))
