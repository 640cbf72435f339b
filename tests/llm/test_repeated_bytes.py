"""Repeated byte strings in small invented texts against a plain search."""

import random
from collections import Counter

import pytest

from casebook.llm.repeated_bytes import deep_shallow_order, remove_repeats, repeated_spans

SCHEMA = "doc_id long, text string, n long, spans string, kept string"


def plain_rest(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        yield bytes(b for b, g in zip(d, gone, strict=True) if not g), len([r for r in bytes(gone).split(b"\0") if r])


def made_up_texts(rnd):
    noise = lambda n: "".join(rnd.choice("abé d語\x00") for _ in range(n))
    passages = [noise(rnd.randint(60, 200)) for _ in range(6)]
    texts = [noise(rnd.randint(0, 80)) + rnd.choice(passages)[rnd.randint(0, 40) :] + noise(rnd.randint(0, 150)) for _ in range(60)]
    texts += [rnd.choice(passages) + rnd.choice(passages)[: rnd.randint(50, 120)] for _ in range(20)]
    return [*texts, texts[3], texts[3], texts[5], None, "", "x", "a" * 1500, "ab" * 400 + "é", "abcde" * 90, noise(5000)]


def test_rest_equals_a_plain_search(spark):
    rnd = random.Random(2)
    texts = made_up_texts(rnd)
    df = spark.createDataFrame([(i if i % 9 else None, t, i, "", "") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    for length in (90, 130):
        want = Counter((i if i % 9 else None, *rest) for i, rest in enumerate(plain_rest(texts, length)))
        got = remove_repeats(df, length).collect()
        assert Counter((r.doc_id, bytes(r.kept), len(r.spans)) for r in got) == want


@pytest.mark.parametrize("group_rows", [1, 1 << 14])
def test_common_anchors_are_counted_alike(spark, group_rows):
    rnd = random.Random(4)
    texts = [(i, 0, t or "") for i, t in enumerate(made_up_texts(rnd))]
    spans = repeated_spans(spark.createDataFrame(texts, "text_a long, text_b long, text string"), 90, group_rows).collect()
    found = {r.text_a: {i for s in r.spans for i in range(s.start, s.stop + 1)} for r in spans}
    counts = Counter(t.encode()[i : i + 90] for _, _, t in texts for i in range(len(t.encode()) - 89))
    for k, _, t in texts:
        data = t.encode()
        assert found.get(k, set()) == {i for i in range(len(data) - 89) if counts[data[i : i + 90]] > 1}


def test_order_of_strings():
    rnd = random.Random(9)
    strings = [bytes(rnd.choice(b"\0ab") for _ in range(rnd.randint(0, 6))) for _ in range(200)]
    strings += [b"ab" * 40 + s for s in strings] + [b""]
    order, shared = deep_shallow_order(strings)
    got = [strings[i] for i in order]
    assert got == sorted(strings)
    for i in range(1, len(got)):
        n = shared[i]
        assert got[i - 1][:n] == got[i][:n] and (got[i - 1][n : n + 1] != got[i][n : n + 1] or n == len(got[i]) == len(got[i - 1]))


def test_empty_tables(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
