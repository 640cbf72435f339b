"""Column expressions for cleaning the free-text fields of conviction records.

Every function here takes and returns a ``Column`` built only from Spark's
built-in functions, so the work stays inside the JVM and whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A statute code: `RS`, optional white space, then the section text, any
# bracketed sub-parts and trailing letters or digits.  `(?U)` makes `\s`
# match all Unicode white space, as the charge text can hold tabs and
# no-break spaces.
STATUTE_PATTERN = r"RS\s*[0-9:.A-Za-z]+(?:\([A-Za-z0-9]+\))*[0-9A-Za-z]*"

# Two malformed charge cells that the clerks' exports are known to produce,
# with their repaired forms, applied in this order as literal replacements.
CHARGE_REPAIRS = (
    (
        "RS 14:27 RS 14:61.1 Attempt First Degree Robbery",
        "RS 14:27 Attempt, RS 14:61.1 First Degree Robbery",
    ),
    ("RS 14:81 (27)", "RS 14:81(27)"),
)

# Spelling repairs applied after title-casing a parish name, in this order,
# anywhere in the text.
PARISH_REPAIRS = (
    ("The", "the"),
    ("St ", "St. "),
    ("Desoto", "De Soto"),
    ("Vermillion", "Vermilion"),
)

# Every character that Unicode counts as white space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Text written in place of a missing value when values are pasted together.
MISSING_TEXT = "NA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """The empty string becomes null; every other value is kept."""
    return F.nullif(_col(c), F.lit(""))


def trim_unicode(c: Column | str) -> Column:
    """Strip Unicode white space (spaces, tabs, no-break spaces) at both ends."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def title_case(c: Column | str) -> Column:
    """Lower-case the text and capitalise the first letter of every word.

    Words split at Unicode word boundaries (``(cocaine)`` gives ``(Cocaine)``,
    ``hit-and-run`` gives ``Hit-And-Run``, ``o'neil`` gives ``O'neil``).  The
    result is returned under the default byte-order collation so later sorts
    compare bytes.
    """
    col = _col(c)
    word_boundaries = F.collate(F.initcap(F.collate(col, "UNICODE")), "UTF8_BINARY")
    # Text of only letters, digits and spaces splits into words at spaces
    # alone, and so does ASCII text where no letter or digit directly follows
    # another sign.  There the plain initcap agrees with the word-boundary rules
    # and is several times cheaper.
    plain = col.rlike(r"^[\p{L}\p{N} ]*$") | ~col.rlike("[^ -~]|[^A-Za-z0-9 ][A-Za-z0-9]")
    return F.when(plain, F.initcap(col)).otherwise(word_boundaries)


def text_or_missing(c: Column | str) -> Column:
    """A null becomes the text ``NA``, as when values are pasted into text."""
    return F.coalesce(_col(c), F.lit(MISSING_TEXT))


def parse_age(c: Column | str) -> Column:
    """Age in years from text such as ``45 years``; unparsable text gives null.

    ``Invalid date`` is null; every ``years`` is deleted, the rest trimmed, and
    kept only when it is a plain decimal number (``1 year``, ``45d`` and
    ``unknown`` give null).
    """
    raw = F.nullif(_col(c), F.lit("Invalid date"))
    stripped = trim_unicode(F.replace(raw, F.lit("years"), F.lit("")))
    return F.when(
        stripped.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), stripped.try_cast("double")
    )


def parse_date(c: Column | str) -> Column:
    """Calendar date from a leading month/day/year (four-digit year).

    Text after the date is ignored; impossible days, two-digit years and other
    layouts give null.
    """
    head = F.regexp_extract(_col(c), r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})", 1)
    return F.try_to_date(F.nullif(head, F.lit("")), "M/d/yyyy")


def repair_charge_cell(c: Column | str) -> Column:
    """Trim a charge cell and apply the known literal repairs in order."""
    out = trim_unicode(c)
    for bad, good in CHARGE_REPAIRS:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return out


def clean_piece(c: Column | str) -> Column:
    """Clean one slash-separated piece of a charge cell.

    Trim; null when empty or exactly two double quotes; otherwise delete every
    pair of adjacent double quotes (no second trim).  A piece starting with an
    ASCII digit gets ``RS `` in front.  Then a leading ``Rs``/``rs``/``rS``
    becomes ``RS`` and a leading ``RS:`` loses its colon.  Case is kept.
    """
    t = trim_unicode(c)
    t = F.when(~t.isin("", '""'), F.replace(t, F.lit('""'), F.lit("")))
    t = F.regexp_replace(t, r"^([0-9])", "RS $1")
    return F.regexp_replace(t, r"^[Rr][Ss]:?", "RS")


def statute_code(c: Column | str) -> Column:
    """The leftmost statute code in the text, or null when there is none."""
    return F.regexp_substr(_col(c), F.lit("(?U)" + STATUTE_PATTERN))


def label_text(c: Column | str) -> Column:
    """What is left of a charge without its first statute code, dashes and outer white space."""
    rest = F.regexp_replace(_col(c), "(?sU)^(.*?)" + STATUTE_PATTERN, "$1")
    return trim_unicode(F.translate(rest, "-—", ""))


def label_case(c: Column | str) -> Column:
    """A charge label in title case, null when empty; ``Ii`` becomes ``II`` (so ``iii`` ends as ``IIi``)."""
    col = _col(c)
    return F.when(col != "", F.replace(title_case(col), F.lit("Ii"), F.lit("II")))


def own_label(c: Column | str) -> Column:
    """The charge label left after removing the first statute code.

    Every ``-`` and ``—`` is deleted, the rest trimmed and title-cased; an
    empty label is null.
    """
    return label_case(label_text(c))


def parish_title(c: Column | str) -> Column:
    """First step of parish naming: title case, ``NA`` for null, `` Parish`` added."""
    return F.concat(text_or_missing(title_case(c)), F.lit(" Parish"))


def repair_parish(c: Column | str) -> Column:
    """Second step of parish naming: the ordered spelling repairs."""
    out = _col(c)
    for bad, good in PARISH_REPAIRS:
        out = F.replace(out, F.lit(bad), F.lit(good))
    return out


def normalize_parish(c: Column | str) -> Column:
    """Official-style parish name used to join the population table."""
    return repair_parish(parish_title(c))


def merge_attempt_labels(c: Column | str) -> Column:
    """``Attempt; X`` in a rolled-up label reads ``Attempted X``."""
    return F.replace(_col(c), F.lit("Attempt; "), F.lit("Attempted "))


def yes_no_flag(c: Column | str) -> Column:
    """Exactly ``Yes`` is 1 and exactly ``No`` is 0; anything else is null."""
    col = _col(c)
    return F.when(col == "Yes", F.lit(1)).when(col == "No", F.lit(0)).cast("int")
