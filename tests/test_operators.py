import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from casebook.operators.approx import approx_distinct_labels, approx_quantiles, approx_top_items
from casebook.operators.histograms import histogram
from casebook.operators.numbering import dense_rank_desc, number_rows
from casebook.operators.records import number_records


def test_number_rows_is_dense_and_ordered(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 50)) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, v long")
    out = number_rows(df, ["k", "v"], name="pos").collect()
    assert sorted(r.pos for r in out) == list(range(1, 501))
    by_pos = [(r.k, r.v) for r in sorted(out, key=lambda r: r.pos)]
    expected = sorted(rows, key=lambda t: (t[0] is not None, t[0] or "", t[1]))
    assert by_pos == expected


def test_record_ids_with_a_hot_repeated_line(spark):
    # one line delivered 300 times plus ordinary lines; copies must take
    # consecutive ids and the numbering must stay dense
    rows = [("f1", 5, "x")] * 300 + [("f0", i, "y") for i in range(2, 40)] + [("f2", 1, "z"), ("f1", 3, "w")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, v string")
    out = number_records(df).collect()
    assert sorted(r.id for r in out) == list(range(1, len(rows) + 1))
    hot = sorted(r.id for r in out if r.source_file == "f1" and r.line_no == 5)
    assert hot == list(range(hot[0], hot[0] + 300))
    first_f1 = min(r.id for r in out if r.source_file == "f1")
    assert first_f1 == 39 and [r.id for r in out if (r.source_file, r.line_no) == ("f1", 3)] == [39]


def test_dense_rank_desc(spark):
    df = spark.createDataFrame([("a", 5), ("b", 3), ("c", 5), ("d", 1), (None, 3)], "g string, n long")
    ranks = {r.g: r.rank for r in dense_rank_desc(df, "n").collect()}
    assert ranks == {"a": 1, "c": 1, "b": 2, None: 2, "d": 3}


def _brute_bins(values, bins=30):
    lo, hi = min(values), max(values)
    width = 0.1 if hi == lo else (hi - lo) / (bins - 1)
    origin = width / 2 + math.floor((lo - width / 2) / width) * width
    n = max(math.floor((hi + (1 - 1e-8) * width - origin) / width), 1)
    counts = [0] * n
    for x in values:
        counts[max(math.ceil((x - origin) / width - 1e-8) - 1, 0)] += 1
    return origin, width, counts


def test_histogram_matches_bin_rule(spark):
    rnd = random.Random(3)
    values = [float(rnd.randint(18, 90)) for _ in range(400)] + [45.5]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "age double")
    origin, width, counts = _brute_bins(values)
    out = sorted(histogram(df, "age").collect(), key=lambda r: r.bin)
    assert [r["count"] for r in out] == counts
    assert abs(out[0].bin_start - origin) < 1e-9 and abs(out[0].bin_end - origin - width) < 1e-9
    assert sum(r["count"] for r in out) == len(values)


def test_grouped_histogram_shares_edges_and_fills_gaps(spark):
    rows = [("a", 20.0), ("a", 21.0), ("b", 80.0), (None, 50.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    out = histogram(df, "x", groups=["g"]).collect()
    _, _, counts = _brute_bins([20.0, 21.0, 80.0, 50.0])
    groups = {r.g for r in out}
    assert groups == {"a", "b", None}
    assert len(out) == 3 * len(counts)
    assert sum(r["count"] for r in out) == 4


def test_single_value_histogram(spark):
    df = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    out = histogram(df, "x").collect()
    assert len(out) == 1 and out[0]["count"] == 2


def test_empty_histogram(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert histogram(df, "x").count() == 0


# Invented delivery lines (made up for the test), including broken ones.
LINES = {
    "a.csv": [
        "JDC,Parish,Age,Charge,ConvictionDate,TimeSpentYears",
        '8,BLUE HERON,66 years,"RS 1:2 x, RS 3:4 ""y""",04/14/1997,',
        '8 ," Gulf Pointe  ",NA,"NA",1/1/2000,3\r',
        '1,"PALMETTO,38 years,RS 14:130.2,11/10/2019,4',
        "1,too,few",
        "",
        '"8","Sand Ridge,55 years,"RS 14:178.1",9/3/2012,4',
        ",,,,,",
    ],
    "b.csv": [
        "Parish,JDC,Charge,Age,Conviction  Date",
        "X,1,RS 1:1,40 years,1/2/2003",
    ],
}


def _lines_df(spark):
    rows = [(f, i + 1, line) for f, lines in LINES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(11)
    values = sorted(float(rnd.randint(18, 95)) for _ in range(2000))
    df = spark.createDataFrame([(v,) for v in values], "age double")
    n = len(values)
    for row in approx_quantiles(df, "age").collect():
        lo = values.index(row.age) + 1
        hi = n - values[::-1].index(row.age)
        target = row.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_distinct_labels_near_exact_counts(spark):
    rows = [("Acadia", f"label {i % 800}") for i in range(2400)] + [("Caddo", "one"), ("Caddo", "one"), ("Sabine", None)]
    df = spark.createDataFrame(rows, "parish string, charge_clean_full string")
    got = sorted(r.labels for r in approx_distinct_labels(df).collect())
    assert got[:2] == [1, 1] and len(got) == 3
    assert abs(got[2] - 800) <= 0.05 * 800


def test_approx_top_items_bounds(spark):
    rnd = random.Random(5)
    items = [f"heavy{i}" for i in range(5) for _ in range(300 - 40 * i)]
    items += [f"tail{rnd.randint(0, 5000)}" for _ in range(6000)]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(4)
    n = len(items)
    exact = {}
    for x in items:
        exact[x] = exact.get(x, 0) + 1
    got = {r.item: r["count"] for r in approx_top_items(df, "item").collect()}
    for item, count in exact.items():
        if count >= 0.01 * n:
            assert item in got
        if count < 0.005 * n:
            assert item not in got
    for item, count in got.items():
        assert abs(count - exact[item]) <= 0.0025 * n


def test_number_rows_equals_one_sorted_window(spark):
    rnd = random.Random(9)
    rows = [(rnd.randint(0, 30), f"k{rnd.randint(0, 99)}") for _ in range(300)]
    df = spark.createDataFrame(rows, "n long, k string").distinct()
    order = [F.col("n").desc(), F.col("k")]
    window = F.row_number().over(Window.orderBy(*order))
    small = {(r.n, r.k): r.pos for r in df.withColumn("pos", window).collect()}
    ranged = {(r.n, r.k): r.pos for r in number_rows(df, order, name="pos").collect()}
    assert small == ranged
    assert sorted(small.values()) == list(range(1, len(small) + 1))


def _brute_fill(rows):
    """Reference label fill: per code (None is a code), next label else previous."""
    out = {}
    by_code = {}
    for r in rows:
        by_code.setdefault(r[2], []).append(r)
    for group in by_code.values():
        group.sort(key=lambda r: (r[0], r[1]))
        for i, (id_, flag, _code, label) in enumerate(group):
            if label is None:
                later = [g[3] for g in group[i + 1 :] if g[3] is not None]
                earlier = [g[3] for g in group[:i] if g[3] is not None]
                label = later[0] if later else (earlier[-1] if earlier else None)
            out[(id_, flag)] = label
    return out


def test_label_fill_matches_brute_force_across_blocks(spark):
    from casebook.operators.charges import fill_labels

    rnd = random.Random(21)
    rows = []
    for id_ in range(1, 120):
        for flag in range(rnd.randint(1, 3)):
            code = rnd.choice(["RS 1:1"] * 6 + ["RS 2:2", None])  # one very common code
            label = rnd.choice([None, None, f"L{rnd.randint(0, 9)}"])
            rows.append((id_, flag, code, label))
    df = spark.createDataFrame(rows, "id long, rs_flag long, state_crime_id string, charge_clean string")
    want = _brute_fill(rows)
    for block in (1, 4, 17, 1 << 18):
        got = {(r.id, r.rs_flag): r.charge_clean_filled for r in fill_labels(df, block=block).collect()}
        assert got == want, block
