"""Phrases of small invented texts against a plain count."""

import random
import re
from collections import Counter

from casebook.llm.phrases import hash_counts, home_bitmap, mine_phrases, phrase_texts

SCHEMA = "doc_id long, lang string, text string, n long, score string"


def plain_phrases(rows, min_count, max_words, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, max_words + 1):
                counts.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    covered = {q for (lang, *w), a in found.items() for i in range(len(w)) for j in range(i + 1, len(w) + 1) if j - i < len(w) and counts[q := (lang, *w[i:j])] == a}
    rows = []
    for (lang, *w), a in found.items():
        if (lang, *w) not in covered:
            cuts = ((1000 * a * total[lang] // ((l := counts[lang, *w[:k]]) * (r := counts[lang, *w[k:]])), k, l, r) for k in range(1, len(w)))
            score, _, l, r = min(cuts)
            rows.append((lang, -score, -a, " ".join(w).encode(), l, r))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return ranked


def test_phrases_equal_a_plain_count(spark):
    rnd = random.Random(11)
    words = ["The", "the", "é", "É", "old", "oak", "tree", "x-y", "(a", "\x00", "語"]
    rows = []
    for _ in range(400):
        text = "".join(rnd.choice(words) + rnd.choice([" ", " ", "  ", "\t", " ", ", ", "\n", "."]) for _ in range(rnd.randint(0, 30)))
        rows.append((rnd.choice(["en", "fr", None]), text + rnd.choice(["", "New York city hall", "new  york\tCity hall steps"])))
    rows += [("en", None), (None, ""), ("de", "a"), ("en", "new york " * 300)]
    df = spark.createDataFrame([(i, *r, 1, "clash") for i, r in enumerate(rows)], SCHEMA).repartition(3)
    for min_count, max_words, top in ((5, 5, 1000), (20, 3, 7)):
        got = sorted(map(tuple, mine_phrases(df, min_count, max_words, top).collect()))
        want = sorted(plain_phrases(rows, min_count, max_words, top))
        assert len(want) > 10 and got == want


def test_no_phrases(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_phrases(empty).collect() == []
    assert mine_phrases(spark.createDataFrame([(1, "en", "one two", 1, "")], SCHEMA)).collect() == []


def test_a_phrase_in_many_places_is_read_as_text_about_once(spark):
    rows = [("en", f"old oak tree number{i}") for i in range(400)]
    texts = spark.createDataFrame(rows, "lang string, text string").repartition(40)
    counts = hash_counts(texts, 1, None).filter("a >= 100")
    assert [r.a for r in counts.collect()] == [400] * 3
    found = [r.phrase for r in phrase_texts(texts, [home_bitmap(counts)]).filter("words = 1").collect()]
    assert {"old", "oak", "tree"} <= set(found) and len(found) < 12
