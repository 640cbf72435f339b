"""Reading delivery files from storage (files made up for the test)."""

import os
import tempfile
from casebook.sources.files import clean_name, delivery_lines, read_csv_deliveries


def _write(folder, name, lines, newline="\n"):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(newline.join(lines) + newline)
    return path


def test_delivery_lines_number_lines_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="casebook-files-")
    big = ["JDC,Parish,Age,Charge,ConvictionDate"] + [f"{i % 40},P{i},{20 + i % 50} years,RS 1:{i} x,1/2/2003" for i in range(3000)]
    small = ["Parish,JDC,Charge,Age,Conviction  Date", "Q,1,RS 2:2,30 years,3/4/2005"]
    _write(folder, "big.csv", big)
    _write(folder, "small.csv", small, newline="\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = delivery_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {(os.path.basename(r.file_name), r.line_no): r.line for r in lines}
    want = {("big.csv", i + 1): t for i, t in enumerate(big)}
    want.update({("small.csv", i + 1): t for i, t in enumerate(small)})
    assert got == want


def test_read_csv_deliveries(spark):
    folder = tempfile.mkdtemp(prefix="casebook-files-")
    _write(folder, "a.csv", ["JDC,Parish,Age,Charge,ConvictionDate,Time Spent (Years)", ' 8 ,"a ""b""",NA,RS 1:1,1/1/2001,3'])
    row = read_csv_deliveries(spark, folder).first()
    assert row.asDict().keys() >= {"jdc", "parish", "age", "charge", "conviction_date", "source_file"}
    assert "time_spent_years" not in row.asDict()
    assert (row.jdc, row.parish, row.age) == ("8", 'a "b"', None)


def test_clean_name():
    assert [clean_name(n) for n in ["ConvictionDate", "Conviction  Date", "Time Spent (Years)", "Time Spent %"]] == [
        "conviction_date",
        "conviction_date",
        "time_spent_years",
        "time_spent_percent",
    ]
