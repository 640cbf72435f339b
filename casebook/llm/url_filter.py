"""URL filtering by rules, and by a character language-model ratio where no rule fits.

A rule names a host and the start of a path and fits the host's subdomains
too; the longest one that fits decides.  The URLs that rules decide train two
Markov models over characters, one of accepted and one of rejected URLs.  Each
estimates a character from the two before it and falls back to one or none
where it has seen little.  A URL without a rule is judged by the difference of
its two log-likelihoods per character against a calibrated threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.tables import read

# (host and path, verdict)
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters that the models tell apart; digits count as 0, all others as one.
SYMBOLS = LOWER + "0./-_"
SIZE = len(SYMBOLS) + 1


def parts(url: str) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null url or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    return (
        F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def matching_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        found = F.when(fits, rule).otherwise(found)
    return found


def _grams(text: Column) -> Column:
    """Number of each character with the two before it."""
    plain = F.regexp_replace(F.translate(text, UPPER, LOWER), "[0-9]", "0")
    codes = F.transform(F.filter(F.split(plain, ""), lambda c: c != ""), lambda c: F.instr(F.lit(SYMBOLS), c))
    at = lambda codes, i: F.when(i > 0, F.get(codes, i - 1)).otherwise(0)
    return F.transform(codes, lambda c, i: (at(codes, i - 1) * SIZE + at(codes, i)) * SIZE + c)


def _log_ratios(known: DataFrame) -> DataFrame:
    """One row with an array: for every gram, log-likelihood if accepted minus if rejected."""
    spark = known.sparkSession
    counts = known.select("verdict", F.explode("grams").alias("gram")).groupBy("gram").agg(
        *(F.count_if(F.col("verdict") == v).cast("double").alias(v) for v in ("allow", "block"))
    )
    grid = spark.range(SIZE**3).withColumnRenamed("id", "gram").join(counts, "gram", "left").na.fill(0.0)
    last, middle = F.col("gram") % SIZE, F.floor(F.col("gram") / SIZE) % SIZE
    grid = grid.withColumns({"last": last, "middle": middle, "context": F.floor(F.col("gram") / SIZE)})
    ratio = F.lit(0.0)
    for side, sign in (("allow", 1), ("block", -1)):
        # From no context to two characters; each level leans on the one before
        # as much as its context has had different followers.
        single = F.sum(side).over(Window.partitionBy("last"))
        pair = F.sum(side).over(Window.partitionBy("middle", "last"))
        grid = grid.withColumns({"single": single, "pair": pair})
        total = F.sum(side).over(Window.partitionBy(F.lit(0)))
        grid = grid.withColumn("p", (F.col("single") + 1) / (total + SIZE))
        middle_total, middle_kinds = (f.over(Window.partitionBy("middle")) for f in (F.sum(side), F.count_if(F.col("pair") > 0)))
        kinds = middle_kinds / SIZE + 1
        grid = grid.withColumn("p", (F.col("pair") + kinds * F.col("p")) / (middle_total + kinds))
        context_total, context_kinds = (f.over(Window.partitionBy("context")) for f in (F.sum(side), F.count_if(F.col(side) > 0)))
        grid = grid.withColumn(f"p_{side}", (F.col(side) + (context_kinds + 1) * F.col("p")) / (context_total + context_kinds + 1))
        ratio = ratio + sign * F.log(F.col(f"p_{side}"))
    return grid.select("gram", ratio.alias("ratio")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("gram", "ratio"))), lambda x: x["ratio"]).alias("ratios")
    )


def judge(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every row of ``pages(page_id, url)``.

    ``score`` is the log-likelihood difference per character; higher is likelier
    accepted.  The threshold lies halfway between the mean scores of accepted
    and rejected URLs.  A URL with neither host nor path scores 0; without URLs
    of both kinds to learn from the threshold is 0.  A score at the threshold
    is accepted.
    """
    host, path = parts("url")
    verdict = F.lit(None).cast("string")
    for rule, of in rules:
        verdict = F.when(F.col("rule") == rule, of).otherwise(verdict)
    urls = pages.select("page_id", F.col("url").cast("string")).withColumns({"host": host, "path": path})
    urls = urls.withColumn("rule", matching_rule(rules)).withColumn("verdict", verdict)
    urls = urls.withColumn("grams", _grams(F.concat("host", "path"))).drop("url")
    ratios = _log_ratios(urls.filter("verdict is not null")).scalar()
    total = F.aggregate("grams", F.lit(0.0), lambda s, g: s + F.get(F.col("ratios"), g.cast("int")))
    scored = urls.withColumn("ratios", ratios).withColumn("score", total / F.greatest(F.size("grams"), F.lit(1))).drop("ratios", "grams")
    mean = lambda v: F.avg(F.when(F.col("verdict") == v, F.col("score")))
    threshold = scored.agg(F.coalesce((mean("allow") + mean("block")) / 2, F.lit(0.0))).scalar()
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.withColumn("verdict", F.coalesce("verdict", by_model))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge(read(spark, folder, "pages"))
