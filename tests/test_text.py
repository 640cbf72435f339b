import pytest
from pyspark.sql import functions as F

from casebook.functions import text
from casebook.functions.bands import population_band


def one(spark, expr, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(expr(F.col("v")).alias("out")).first().out


@pytest.mark.parametrize(
    "raw,age",
    [("45 years", 45.0), ("45years", 45.0), ("45.5 years", 45.5), ("1 year", None), ("45d", None),
     ("unknown", None), ("Invalid date", None), ("\t 53 years ", 53.0), ("47", 47.0), (None, None)],
)
def test_parse_age(spark, raw, age):
    assert one(spark, text.parse_age, raw) == age


@pytest.mark.parametrize(
    "raw,iso",
    [("1/5/2001", "2001-01-05"), ("01/05/2001", "2001-01-05"), ("1/5/2001 0:00", "2001-01-05"),
     ("1/5/99", None), ("2/30/1999", None), ("2019-04-17", None), ("Invalid date", None)],
)
def test_parse_date(spark, raw, iso):
    got = one(spark, text.parse_date, raw)
    assert (got.isoformat() if got else None) == iso


@pytest.mark.parametrize(
    "piece,cleaned",
    [(" 14:62 x ", "RS 14:62 x"), ('""', None), ("  ", None), ('a ""b""', "a b"), ("rs:40:1", "RS40:1"),
     ("Rs 14:1", "RS 14:1"), ("2nd offense", "RS 2nd offense"), ('""""', "")],
)
def test_clean_piece(spark, piece, cleaned):
    assert one(spark, text.clean_piece, piece) == cleaned


@pytest.mark.parametrize(
    "charge,code,label",
    [("RS 14:30.1 Second Degree Murder", "RS 14:30.1", "Second Degree Murder"),
     ("R.S. 14:30 Murder", None, "R.s. 14:30 Murder"),
     ("RS 14:27 RS 14:30 Murder", "RS 14:27", "Rs 14:30 Murder"),
     ("RS 14:100 Hit-and-run", "RS 14:100", "Hitandrun"),
     ("RS 40:967(A)(1)x possession", "RS 40:967(A)(1)x", "Possession"),
     ("RS\t14:1 — o'neil (cocaine) schedule iii", "RS\t14:1", "O'neil (Cocaine) Schedule IIi"),
     ("RS 14:1", "RS 14:1", None)],
)
def test_statute_and_label(spark, charge, code, label):
    assert one(spark, text.statute_code, charge) == code
    assert one(spark, text.own_label, charge) == label


@pytest.mark.parametrize(
    "raw,name",
    [("DESOTO", "De Soto Parish"), ("st john the baptist", "St. John the Baptist Parish"),
     ("Vermillion", "Vermilion Parish"), (None, "NA Parish"), ("LaFleur", "Lafleur Parish"),
     ("thebes ridge", "thebes Ridge Parish"), ("île verte", "Île Verte Parish")],
)
def test_normalize_parish(spark, raw, name):
    assert one(spark, text.normalize_parish, raw) == name


def test_title_case_fast_path_agrees_with_word_boundaries(spark):
    values = ["ARMED ROBBERY", "schedule ii (cocaine)", "a-b c", "o'neil", "2ND offense", "a\tb", "île", ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    icu = F.collate(F.initcap(F.collate("v", "UNICODE")), "UTF8_BINARY")
    assert df.where(~text.title_case("v").eqNullSafe(icu)).count() == 0


@pytest.mark.parametrize(
    "estimate,label,order",
    [(10000, "< 10k", 1), (10001, "10k - 20k", 2), (100000, "50k - 100k", 4), (100001, "> 100k", 5), (None, None, None)],
)
def test_population_band(spark, estimate, label, order):
    df = spark.createDataFrame([(estimate,)], "e long")
    lab, odr = population_band("e")
    row = df.select(lab.alias("l"), odr.alias("o")).first()
    assert (row.l, row.o) == (label, order)


@pytest.mark.parametrize("flag,value", [("Yes", 1), ("No", 0), ("yes", None), (" Yes", None), (None, None)])
def test_yes_no_flag(spark, flag, value):
    assert one(spark, text.yes_no_flag, flag) == value
