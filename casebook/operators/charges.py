"""From a record's free-text charge cell to one row per charge.

Inside a charge cell ``,`` separates sentences and ``/`` separates the charges
of one sentence, but a piece that does not start with ``RS`` continues the
previous charge even across those separators.  All pieces of a cell belong to
one record, so splitting, cleaning and re-joining them is done with array
functions inside the record's row: no shuffle is needed until labels are
filled across people.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.text import (
    MISSING_TEXT,
    clean_piece,
    label_case,
    label_text,
    own_label,
    repair_charge_cell,
    statute_code,
)

# Ids per block when filling labels.  Filling runs per (statute, id block), so
# one very common statute is spread over many tasks; gaps that cross block
# borders are patched from a per-block summary.
DEFAULT_FILL_BLOCK = 1 << 18


def _pieces_array(charge: Column) -> Column:
    """Array of kept pieces: struct(sentence_id, piece, text), in cell order."""
    sentences = F.split(repair_charge_cell(charge), ",", -1)
    nested = F.transform(
        sentences,
        lambda s, i: F.transform(
            F.split(s, "/", -1),
            lambda p, j: F.struct(
                (i + 1).cast("long").alias("sentence_id"),
                (j + 1).cast("long").alias("piece"),
                clean_piece(p).alias("text"),
            ),
        ),
    )
    return F.filter(F.flatten(nested), lambda x: x["text"].isNotNull())


def names_a_charge(charge: Column | str) -> Column:
    """Whether any piece of a charge cell is kept, so that its record makes a person."""
    cell = F.col(charge) if isinstance(charge, str) else charge
    return F.exists(F.split(repair_charge_cell(cell), "[,/]", -1), lambda p: clean_piece(p).isNotNull())


def _segments_array(pieces: Column) -> Column:
    """Group kept pieces into charges, in one pass over the cell's pieces.

    A piece starting with ``RS`` opens a charge; the pieces up to the next
    such piece continue it, even across a comma or a slash.  ``rs_flag``
    counts the opening pieces up to and including the charge's first piece
    (0 for leading pieces before any code).  A charge's text is its pieces
    joined by ``", "`` and its ``sentence_id`` that of its first piece.
    ``pieces`` must be a column reference, so the array is built once per row.
    """
    n = F.size(pieces)
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i <= n) & F.element_at(pieces, i)["text"].startswith("RS"),
    )
    # Each start is paired with the next one beforehand: looking that up per
    # charge would search all pieces again for every charge.
    nexts = F.concat(F.slice(starts, 2, F.greatest(n, F.lit(1))), F.array(n + 1))
    runs = F.zip_with(starts, nexts, lambda a, b: F.struct(a.alias("start"), (b - a).alias("length")))

    def segment(flag: Column, start: Column, length: Column) -> Column:
        run = F.slice(pieces, start, length)
        return F.struct(
            flag.cast("long").alias("rs_flag"),
            F.element_at(pieces, start)["sentence_id"].alias("sentence_id"),
            F.array_join(F.transform(run, lambda p: p["text"]), ", ").alias("charge"),
        )

    leading = F.coalesce(F.get(starts, F.lit(0)), n + 1) - 1
    lead = F.transform(
        F.filter(F.array(leading), lambda k: k > 0), lambda k: segment(F.lit(0), F.lit(1), k)
    )
    # without a start, the only pair is half empty
    opened = F.transform(
        F.filter(runs, lambda r: r["start"].isNotNull()), lambda r, j: segment(j + 1, r["start"], r["length"])
    )
    return F.concat(lead, opened)


def _inline_rows(df: DataFrame, array_col: str, keep: Sequence[str], never_null: str) -> DataFrame:
    """One row per struct of ``array_col``; rows with an empty array vanish.

    ``inline_outer`` plus a filter on a field that is never null in a real
    element is used instead of ``inline``: for ``inline`` the optimizer adds a
    ``size(array) > 0`` filter that re-evaluates the whole array expression.
    """
    return df.select(*keep, F.inline_outer(array_col)).where(F.col(never_null).isNotNull())


def charge_pieces(records: DataFrame) -> DataFrame:
    """One row per kept piece: ``id, sentence_id, piece, text``."""
    staged = records.select("id", _pieces_array(F.col("charge")).alias("_pieces"))
    return _inline_rows(staged, "_pieces", ["id"], "text")


def charge_segments(records: DataFrame, person_fields: Sequence[str]) -> DataFrame:
    """One row per charge: ``id, rs_flag, sentence_id``, person fields, ``charge``.

    Each array stage is its own projection so later stages read it as a
    column instead of re-evaluating it inside their lambdas.
    """
    staged = records.select("id", *person_fields, _pieces_array(F.col("charge")).alias("_pieces"))
    staged = staged.select("id", *person_fields, _segments_array(F.col("_pieces")).alias("_segs"))
    return _inline_rows(staged, "_segs", ["id", *person_fields], "charge").select(
        "id", "rs_flag", "sentence_id", *person_fields, "charge"
    )


def with_parsed_charges(records: DataFrame, name: str = "_charges") -> DataFrame:
    """Add ``name``: the record's charges as an array of structs.

    Each struct holds ``rs_flag, sentence_id, charge, state_crime_id,
    charge_clean``.  Parsing is per record, so it can run before records are
    numbered; the numbering then materialises the parsed charges once for
    every later step.
    """
    cols = [F.col(c) for c in records.columns]
    staged = records.select(*cols, _pieces_array(F.col("charge")).alias("_pieces"))
    staged = staged.select(*cols, _segments_array(F.col("_pieces")).alias("_segs"))
    # Two passes: the label is cut out once, then its case is looked at several times.
    cut = F.transform(
        F.col("_segs"),
        lambda s: s.withField("state_crime_id", statute_code(s["charge"])).withField("charge_clean", label_text(s["charge"])),
    )
    coded = F.transform(cut, lambda s: s.withField("charge_clean", label_case(s["charge_clean"])))
    return staged.select(*cols, coded.alias(name))


def explode_parsed_charges(
    records: DataFrame, person_fields: Sequence[str], name: str = "_charges"
) -> DataFrame:
    """One row per parsed charge, with the record's ``id`` and person fields."""
    return _inline_rows(records, name, ["id", *person_fields], "charge")


def charge_codes(segments: DataFrame) -> DataFrame:
    """Add the statute code ``state_crime_id`` and own label ``charge_clean``."""
    return segments.withColumns(
        {"state_crime_id": statute_code("charge"), "charge_clean": own_label("charge")}
    )


def statute_group(code: Column | str = "state_crime_id") -> Column:
    """What charges share to lend each other labels: the code; charges without one form a group too."""
    return F.coalesce(F.col(code) if isinstance(code, str) else code, F.lit(""))  # codes are never empty


def end_labels(df: DataFrame, keys: Sequence[str], label: str = "charge_clean") -> DataFrame:
    """Per ``keys``: the ``first_label`` and ``last_label`` in order of ``(id, rs_flag)``, null if there is none."""
    labelled = F.when(F.col(label).isNotNull(), F.struct("id", "rs_flag", F.col(label).alias("v")))
    return df.groupBy(*keys).agg(F.min(labelled)["v"].alias("first_label"), F.max(labelled)["v"].alias("last_label"))


def labels_around(ends: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Turn end labels into ``label_before`` and ``label_after``: the nearest ones of other rows with the same keys."""
    others = (Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(*others)
    later = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(*others)
    return ends.withColumns(
        {
            "label_before": F.last("last_label", ignorenulls=True).over(earlier),
            "label_after": F.last("first_label", ignorenulls=True).over(later),
        }
    ).drop("first_label", "last_label")


def nearest_labels(
    codes: DataFrame, keys: Sequence[str], label: str = "charge_clean", block: int = DEFAULT_FILL_BLOCK
) -> DataFrame:
    """Add ``next_label`` and ``previous_label``: the nearest non-null labels with the same ``keys``.

    Charges are ordered by ``(id, rs_flag)``; a charge's own label counts as
    both.  The order is cut into ``(keys, id block)`` windows so no code's charges
    meet in one task.  Each window finds the nearest labels inside it; a
    per-window summary (first and last label) supplies the nearest labels in
    later or earlier blocks of the same keys.
    """
    df = codes.withColumn("_block", F.floor((F.col("id") - 1) / F.lit(block)).cast("long"))
    running = (Window.unboundedPreceding, Window.currentRow)
    window = Window.partitionBy(*keys, "_block")
    fwd = window.orderBy("id", "rs_flag").rowsBetween(*running)
    bwd = window.orderBy(F.col("id").desc(), F.col("rs_flag").desc()).rowsBetween(*running)
    around = labels_around(end_labels(df, [*keys, "_block"], label), keys, "_block")
    df = df.withColumns(
        {
            "_prev_in": F.last(label, ignorenulls=True).over(fwd),
            "_next_in": F.last(label, ignorenulls=True).over(bwd),
        }
    ).join(around, [*keys, "_block"], "left")
    return df.withColumns(
        {
            "next_label": F.coalesce("_next_in", "label_after"),
            "previous_label": F.coalesce("_prev_in", "label_before"),
        }
    ).drop("_block", "_prev_in", "_next_in", "label_before", "label_after")


def fill_labels(
    codes: DataFrame,
    label: str = "charge_clean",
    out: str = "charge_clean_filled",
    block: int = DEFAULT_FILL_BLOCK,
) -> DataFrame:
    """Fill missing labels from other charges with the same statute code.

    Charges of one code (null codes form one group) are ordered by
    ``(id, rs_flag)``; a null label takes the next non-null label in that
    order, else the previous one, else stays null.  Existing labels never
    change.
    """
    near = nearest_labels(codes.withColumn("_code", statute_group()), ["_code"], label, block)
    return near.withColumn(out, F.coalesce(label, "next_label", "previous_label")).drop("_code", "next_label", "previous_label")


def with_full_labels(filled: DataFrame, label: str = "charge_clean_filled") -> DataFrame:
    """Add ``charge_clean_full``, the filled label or ``NA``, and ``charge``, the code before it."""
    full = F.coalesce(F.col(label), F.lit(MISSING_TEXT))
    code = F.coalesce(F.col("state_crime_id"), F.lit(MISSING_TEXT))
    return filled.withColumns({"charge_clean_full": full, "charge": F.concat_ws(" ", code, full)})


def charge_table(
    records: DataFrame,
    person_fields: Sequence[str],
    block: int = DEFAULT_FILL_BLOCK,
    keep_own_label: bool = False,
) -> DataFrame:
    """One row per charge with its statute code and a filled label.

    ``charge_clean_full`` is the filled label or the text ``NA``; ``charge`` is
    the code (``NA`` when missing), a space, then that label.  ``records``
    may carry the charges already parsed by :func:`with_parsed_charges`.
    """
    if "_charges" in records.columns:
        codes = explode_parsed_charges(records, person_fields)
    else:
        codes = charge_codes(charge_segments(records, person_fields))
    out = with_full_labels(fill_labels(codes, block=block))
    extra = ["charge_clean"] if keep_own_label else []
    return out.select(
        "id",
        "sentence_id",
        "rs_flag",
        *person_fields,
        "charge",
        "state_crime_id",
        "charge_clean_full",
        *extra,
    )
