"""Cohort questions: who has a sentence inside a filter, and who has one outside.

A cohort request filters sentences on age, years served, charge and parish.
A person is *included* when one of their sentences passes and *excluded* when
one fails, so a person can be in both sets; a sentence whose outcome is
unknown (a missing age or years and no failing part) counts for neither.

All counts come from one pass: the predicate is evaluated per sentence, each
person's outcomes are OR-ed in a group-by on ``id`` (partial aggregation keeps
the shuffle small), and the people are then counted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.numbering import number_rows

ALL = "All"

# Charge families the filter offers, with the text each one looks for in a
# sentence's labels (case-sensitive).
CHARGE_FAMILIES = (
    ("Burglary (inclusive)", "Burglary"),
    ("Rape (inclusive)", "Rape"),
    ("Robbery (inclusive)", "Robbery"),
    ("Second Degree Murder (inclusive)", "Second Degree Murder"),
)

# The family choices exactly as the filter menu lists them; the menu misspells
# the rape family, so that choice is an ordinary label and matches no family.
MENU_FAMILY_CHOICES = (
    "Burglary (inclusive)",
    "Rape (inlcusive)",
    "Robbery (inclusive)",
    "Second Degree Murder (inclusive)",
)

# Largest number of requests answered in one aggregation pass.
REQUESTS_PER_PASS = 63  # one bit per request in a signed 64-bit mask


@dataclass(frozen=True)
class CohortRequest:
    """One cohort question.  Ranges are inclusive; an inverted range is empty.

    A missing range end leaves that side open.  Leaving both ends open gives
    the filter's default range (smallest to largest known value): it admits
    every known value and, like any range, nobody whose value is unknown.
    """

    age_lo: float | None = None
    age_hi: float | None = None
    years_lo: int | None = None
    years_hi: int | None = None
    charges: tuple[str, ...] = (ALL,)
    parishes: tuple[str, ...] = (ALL,)
    as_of: dt.date | None = None
    request_id: int | None = field(default=None, compare=False)


def sentence_predicate(request: CohortRequest) -> Column:
    """Three-valued predicate of one sentence of the enriched table."""
    years = f"CAST(bround(datediff({_sql_date(request.as_of)}, conviction_date) / 365.25) AS BIGINT)"
    return F.expr(predicate_sql(request, years))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_number(value) -> str:
    return f"CAST({float(value)!r} AS DOUBLE)"


def _range_sql(x: str, lo, hi) -> str:
    """Three-valued ``lo <= x <= hi``; an open end compares as true for known x."""
    parts = [f"{x} >= {_sql_number(lo)}" if lo is not None else f"({x} IS NOT NULL OR NULL)"]
    if hi is not None:
        parts.append(f"{x} <= {_sql_number(hi)}")
    return "(" + " AND ".join(parts) + ")"


def _sql_date(as_of) -> str:
    return "current_date()" if as_of is None else f"DATE'{as_of.isoformat()}'"


def predicate_sql(request: CohortRequest, years: str) -> str:
    """The sentence predicate of ``request`` as Spark SQL over the enriched columns.

    Written as text so that answering many requests costs one parsed
    expression each rather than many client-side calls.
    """
    charges, parishes = request.charges, request.parishes
    if ALL in charges:
        charge = "true"
    else:
        parts = [
            f"coalesce(contains(charge_clean_full, {_sql_text(word)}), false)"
            for choice, word in CHARGE_FAMILIES
            if choice in charges
        ]
        if charges:
            listed = ", ".join(_sql_text(c) for c in charges)
            parts.append(f"coalesce(charge_clean_full IN ({listed}), false)")
        charge = " OR ".join(parts) if parts else "false"
    if ALL in parishes:
        parish = "true"
    elif parishes:
        parish = f"coalesce(parish IN ({', '.join(_sql_text(p) for p in parishes)}), false)"
    else:
        parish = "false"
    return (
        f"{_range_sql('age', request.age_lo, request.age_hi)}"
        f" AND {_range_sql(years, request.years_lo, request.years_hi)}"
        f" AND ({charge}) AND ({parish})"
    )


def _person_outcomes(enriched: DataFrame, requests: Sequence[CohortRequest], keys: Sequence[str]) -> DataFrame:
    """Per person (and extra keys): did any sentence pass / fail each request.

    Each sentence gets one outcome code per request (2 true, 1 false, 0
    unknown); the codes are packed into two bit masks (passes, fails) so a
    person's outcomes for every request combine in two ``bit_or``
    aggregates.  Years served are computed once per distinct ``as_of``.
    """
    as_ofs = sorted({r.as_of for r in requests}, key=lambda d: (d is None, d))
    years = {d: f"_years{i}" for i, d in enumerate(as_ofs)}
    year_exprs = [
        f"CAST(bround(datediff({_sql_date(d)}, conviction_date) / 365.25) AS BIGINT) AS {name}"
        for d, name in years.items()
    ]
    staged = enriched.selectExpr(*keys, "id", "age", "parish", "charge_clean_full", *year_exprs)
    codes = [
        f"coalesce(CAST(({predicate_sql(r, years[r.as_of])}) AS INT) + 1, 0) AS _s{i}"
        for i, r in enumerate(requests)
    ]
    staged = staged.selectExpr(*keys, "id", *codes)
    n = len(requests)
    passes = " | ".join([f"IF(_s{i} = 2, {1 << i}L, 0L)" for i in range(n)] or ["0L"])
    fails = " | ".join([f"IF(_s{i} = 1, {1 << i}L, 0L)" for i in range(n)] or ["0L"])
    masks = staged.selectExpr(*keys, "id", f"{passes} AS _pass", f"{fails} AS _fail")
    per_person = masks.groupBy(*keys, "id").agg(F.bit_or("_pass").alias("_pass"), F.bit_or("_fail").alias("_fail"))
    flags = []
    for i in range(n):
        flags.append(f"(_pass & {1 << i}L) != 0 AS _in{i}")
        flags.append(f"(_fail & {1 << i}L) != 0 AS _out{i}")
    return per_person.selectExpr(*keys, "id", *flags)


def cohort_members(enriched: DataFrame, request: CohortRequest, included: bool = True) -> DataFrame:
    """Distinct ``id`` of people with a sentence that passes (or fails) the request."""
    pred = sentence_predicate(request)
    cond = pred if included else ~pred
    return enriched.where(F.coalesce(cond, F.lit(False))).select("id").distinct()


def _pct(count: Column, total: Column) -> Column:
    return F.bround(F.try_divide(F.lit(100.0) * count, total), 1)


def cohort_counts(enriched: DataFrame, requests: Sequence[CohortRequest]) -> DataFrame:
    """One row per request: ``request_index, total, included, excluded``.

    Requests are answered together, up to ``REQUESTS_PER_PASS`` per scan.
    """
    if not requests:
        return enriched.sparkSession.createDataFrame([], "request_index long, total long, included long, excluded long")
    parts = []
    for start in range(0, len(requests), REQUESTS_PER_PASS):
        chunk = list(requests)[start : start + REQUESTS_PER_PASS]
        outcomes = _person_outcomes(enriched, chunk, [])
        sums = [F.expr("count(1)").alias("total")]
        for i in range(len(chunk)):
            sums.append(F.expr(f"count_if(_in{i})").alias(f"_in{i}"))
            sums.append(F.expr(f"count_if(_out{i})").alias(f"_out{i}"))
        row = outcomes.agg(*sums)
        structs = ", ".join(
            f"named_struct('request_index', {start + i}L, 'included', _in{i}, 'excluded', _out{i})"
            for i in range(len(chunk))
        )
        parts.append(
            row.selectExpr("total", f"explode(array({structs})) AS r").select(
                "r.request_index", "total", "r.included", "r.excluded"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cohort_summary(enriched: DataFrame, request: CohortRequest) -> DataFrame:
    """``total, included, included_pct, excluded, excluded_pct`` as percentages of all people."""
    counts = cohort_counts(enriched, [request])
    return counts.select(
        "total",
        "included",
        _pct(F.col("included"), F.col("total")).alias("included_pct"),
        "excluded",
        _pct(F.col("excluded"), F.col("total")).alias("excluded_pct"),
    )


def percent_label(count: Column, pct: Column) -> Column:
    """``count (pct%)`` with pct to one decimal and no trailing ``.0``."""
    rounded = F.bround(pct, 1).cast("string")
    shown = F.regexp_replace(rounded, r"\.0$", "")
    return F.when(pct.isNotNull(), F.concat(count.cast("string"), F.lit(" ("), shown, F.lit("%)")))


def cohort_shares(enriched: DataFrame, request: CohortRequest) -> DataFrame:
    """Two rows, ``Included`` and ``Excluded``: counts as shares of their sum."""
    counts = cohort_counts(enriched, [request])
    rows = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("Included").alias("status"), F.col("included").alias("count")),
                F.struct(F.lit("Excluded").alias("status"), F.col("excluded").alias("count")),
            )
        ).alias("r"),
        (F.col("included") + F.col("excluded")).alias("_sum"),
    ).select("r.status", "r.count", "_sum")
    pct = F.try_divide(F.lit(100.0) * F.col("count"), F.col("_sum"))
    return rows.select(
        "status",
        "count",
        pct.alias("percentage"),
        percent_label(F.col("count"), pct).alias("label"),
    )


def cohort_by_parish(enriched: DataFrame, request: CohortRequest) -> DataFrame:
    """Per parish: people with a sentence there, and how many pass or fail."""
    outcomes = _person_outcomes(enriched, [request], ["parish"])
    return outcomes.groupBy("parish").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("_in0")).alias("included"),
        F.count_if(F.col("_out0")).alias("excluded"),
    )


def filter_bounds(enriched: DataFrame) -> DataFrame:
    """Default ranges: smallest and largest known age and years served."""
    return enriched.agg(
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
        F.min("time_inc_years").alias("years_min"),
        F.max("time_inc_years").alias("years_max"),
    )


def parish_choices(enriched: DataFrame) -> DataFrame:
    """Distinct parishes in order of first appearance in ``(id, sentence_id)``."""
    # every sentence of a person has the person's parish, so a parish first
    # appears at its smallest id (a plain min keeps the aggregate hash-based)
    first = enriched.groupBy("parish").agg(F.min("id").alias("_first"))
    return number_rows(first, ["_first"]).select("parish", "position")


def charge_choices(enriched: DataFrame) -> DataFrame:
    """``All``, the family choices, then every distinct label in byte order."""
    spark = enriched.sparkSession
    fixed = spark.createDataFrame(
        [(1, 0, ALL)] + [(i + 2, 1, c) for i, c in enumerate(MENU_FAMILY_CHOICES)],
        "position long, section int, choice string",
    )
    labels = enriched.select(F.col("charge_clean_full").alias("choice")).distinct()
    offset = 1 + len(MENU_FAMILY_CHOICES)
    numbered = number_rows(labels, ["choice"], start=offset + 1).select(
        "position", F.lit(2).alias("section"), "choice"
    )
    return fixed.unionByName(numbered)


def requests_from_table(requests: DataFrame) -> list[CohortRequest]:
    """Read stored cohort requests, a table of questions that people wrote, to the Spark driver."""
    return [
        CohortRequest(
            age_lo=r["age_lo"],
            age_hi=r["age_hi"],
            years_lo=r["years_lo"],
            years_hi=r["years_hi"],
            charges=tuple(r["charge_select"] or ()),
            parishes=tuple(r["parish_select"] or ()),
            as_of=r["as_of"],
            request_id=r["request_id"],
        )
        for r in requests.toLocalIterator()
    ]


def cohort_batch(enriched: DataFrame, requests: Sequence[CohortRequest]) -> DataFrame:
    """``cohort_summary`` for every request, keyed by ``request_id``."""
    spark = enriched.sparkSession
    ids = spark.createDataFrame(
        [(i, r.request_id) for i, r in enumerate(requests)], "request_index long, request_id long"
    )
    counts = cohort_counts(enriched, requests)
    return counts.join(F.broadcast(ids), "request_index").select(
        "request_id",
        "total",
        "included",
        _pct(F.col("included"), F.col("total")).alias("included_pct"),
        "excluded",
        _pct(F.col("excluded"), F.col("total")).alias("excluded_pct"),
    )


def request_members(enriched: DataFrame, requests: DataFrame) -> DataFrame:
    """``request_id, id``: the people inside each stored request of ``requests``.

    Requests stay data: each is a row for every parish and charge it names (or
    the row ``All``), and a sentence meets those that name its parish and its
    label, or a family that the label belongs to.  Age and years served, on the
    request's own day, then decide.  One plan serves any number of requests.
    """

    def named(choices: str) -> Column:
        return F.explode(F.when(F.array_contains(choices, ALL), F.array(F.lit(ALL))).otherwise(F.array_distinct(choices)))

    ranges = ["request_id", "as_of", "age_lo", "age_hi", "years_lo", "years_hi"]
    wanted = requests.select(*ranges, "charge_select", named("parish_select").alias("_parish"))
    wanted = wanted.select(*ranges, "_parish", named("charge_select").alias("_charge"))
    label = F.col("charge_clean_full")
    families = [F.when(label.contains(word), F.lit(choice)) for choice, word in CHARGE_FAMILIES]
    facts = enriched.select("id", "age", "conviction_date", "parish", "charge_clean_full").distinct()
    keyed = facts.select("id", "age", "conviction_date", F.explode(F.array("parish", F.lit(ALL))).alias("_parish"), label)
    keyed = keyed.select("id", "age", "conviction_date", "_parish", F.explode(F.array(F.lit(ALL), label, *families)).alias("_charge"))

    def within(value: Column, lo: str, hi: str) -> Column:
        return value.isNotNull() & F.coalesce(value >= F.col(lo), F.lit(True)) & F.coalesce(value <= F.col(hi), F.lit(True))

    years = F.bround(F.datediff("as_of", "conviction_date") / F.lit(365.25)).cast("long")
    met = keyed.join(wanted, ["_parish", "_charge"])
    met = met.where(within(F.col("age"), "age_lo", "age_hi") & within(years, "years_lo", "years_hi"))
    return met.select("request_id", "id").distinct()
