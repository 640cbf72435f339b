"""Text operators against brute force, round trips and held-out accuracy.

All texts here are made up for the tests, chat turns and credentials included.
"""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from casebook.llm import chat_windows, language_id, line_dedup, phrase_index, piece_tokens, quality_votes, secret_scan, shingle_join, top_scores, url_filter

TEXT = "doc_id long, text string, component_id long, spans string"


def documents(spark, texts):
    """Texts numbered from 0, with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, -5, "x") for i, t in enumerate(texts)], TEXT)


def made_up_texts(seed=5):
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [[pick.choice(words) for _ in range(pick.randint(1, 120))] for _ in range(40)]
    near = [[pick.choice(words) if pick.random() < rate else w for w in base[i % 40]] for i, rate in enumerate([0, 0.01, 0.03, 0.06] * 40)]
    odd = [None, "", " \n\t", "One two", "ONE two", "one", "é É é É é", "x " * 30_000]
    return [" ".join(x) for x in base + near] + odd


def brute_components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    component = list(range(len(sets)))
    for _ in range(len(sets)):
        before = list(component)
        for i, a in enumerate(sets):
            for j in range(i):
                shared = len(a & sets[j])
                if shared and 100 * shared >= 75 * len(a | sets[j]):
                    component[i] = component[j] = min(component[i], component[j])
        if component == before:
            break
    return [(i, len(s), component[i]) for i, s in enumerate(sets)]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "FREQUENT", 2)  # so that small groups use index pairs
    texts = made_up_texts()
    got = sorted(tuple(r) for r in shingle_join.near_duplicates(documents(spark, texts)).collect())
    assert got == brute_components(texts)


def test_much_edited_copies_equal_brute_force(spark, monkeypatch):
    """Many copies of two texts around the limit of similarity, compared in small blocks."""
    monkeypatch.setattr(shingle_join, "BLOCK_CLASSES", 16)
    pick = random.Random(8)
    base = [[f"{name}{i}" for i in range(90)] for name in "pq"]
    edited = [[pick.choice("xyz") + str(i) if pick.random() < rate else w for i, w in enumerate(base[i % 2])] for i, rate in enumerate([0.01, 0.01, 0.03, 0.03, 0.04, 0.05] * 40)]
    texts = [" ".join(x) for x in edited]
    got = sorted(tuple(r) for r in shingle_join.near_duplicates(documents(spark, texts)).collect())
    assert got == brute_components(texts)
    assert len({r[2] for r in got}) > 20


def test_hashing_many_texts_takes_little_memory():
    words = [f"{i:06}" for i in range(8000)]
    texts = pa.array([" ".join(words[i:] + words[:i]) for i in range(0, 8000, 25)])
    batches = [pa.record_batch([texts], names=["text"])]
    tracemalloc.start()
    assert sum(b.num_rows for b in shingle_join._pack(8)(batches)) > 8
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def test_near_duplicates_of_nothing(spark):
    assert shingle_join.near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0


def test_edit_distance_equals_levenshtein(spark):
    pick = random.Random(2)
    word = lambda n: "".join(pick.choice("abé") for _ in range(pick.randint(0, n)))
    pairs = [(word(9), word(9)) for _ in range(400)] + [(w := word(60), w[:20] + word(3) + w[pick.randint(20, 24) :]) for _ in range(200)]
    df = spark.createDataFrame(pairs, "a string, b string")
    for limit in (1, 2, 5):
        want = [r[0] for r in df.select(F.least(F.levenshtein("a", "b"), F.lit(limit + 1))).collect()]
        assert line_dedup.edit_distances([a for a, _ in pairs], [b for _, b in pairs], limit).tolist() == want


def test_lines_with_a_common_beginning(spark):
    """Different lines that all begin alike stay; columns may have any name."""
    pick = random.Random(6)
    start = "all of these lines begin with the same forty letters "
    texts = [start + "".join(pick.choice("abcdefgh ") for _ in range(60)) for _ in range(1500)] + [start + "x" * 60, start + "x" * 58]
    names = {"source": "removed", "n_chars": "n_removed", "lang": "_gone"}
    docs = documents(spark, texts).withColumnsRenamed(names)
    got = line_dedup.dedupe_lines(docs)
    assert [r.doc_id for r in got.filter("n_removed = 1").collect()] == [1501]
    assert set(got.columns) == set(docs.columns) | {"n_removed"} and got.count() == 1502
    assert line_dedup.dedupe_lines(docs.limit(0)).count() == 0


def test_many_near_copies_of_one_line(spark):
    """Copies with up to six edits, of which some are only similar to each other, against a brute force."""
    pick = random.Random(8)
    line = "".join(pick.choice("abcdefgh ") for _ in range(130))
    lines = []
    for _ in range(700):
        copy = list(line)
        for _ in range(pick.randrange(7)):
            copy[pick.randrange(len(copy))] = pick.choice("stuvwxyz")
        lines.append("".join(copy))
    apart = lambda x, y: sum(a != b for a, b in zip(x, y, strict=True))
    want = {i for i, x in enumerate(lines) if any(apart(x, y) <= 5 for y in lines[:i])}
    got = line_dedup.dedupe_lines(documents(spark, lines)).filter("n_removed = 1")
    assert {r.doc_id for r in got.collect()} == want and len(want) < 700


def test_first_of_similar_lines_stays(spark):
    line = "the quick brown fox jumps over it"
    texts = [f"{line}\nshort\nshort", f"{line}!\nonly here, and long enough", f"short\n{line}", None, "", f"{line[:-3]}\n{line.upper()}"]
    got = {r.doc_id: r.text for r in line_dedup.dedupe_lines(documents(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "only here, and long enough", 2: "short", 3: None, 4: "", 5: texts[5]}


def test_longer_lines_may_differ_by_more(spark):
    """Lines with up to seven edits, of lengths around the borders of the classes, against a brute force."""
    pick = random.Random(3)
    letters = "abcdefgh é"
    lines = []
    for size in (20, 21, 39, 41, 60, 62, 79, 81, 99, 101, 104, 150, 199, 202, 402) * 4:
        lines.append("".join(pick.choice(letters) for _ in range(size)))
        for edits in range(1, 8):
            line = list(lines[-1 if pick.random() < 0.3 else -edits])
            for _ in range(edits):
                at = pick.randrange(len(line))
                line[at : at + pick.choice((0, 1, 1))] = pick.choice(("", "x", "y"))
            lines.append("".join(line))
    numbered = spark.createDataFrame(list(enumerate(lines)), "i int, line string").filter("length(line) >= 20")
    earlier = numbered.select(F.col("i").alias("j"), F.col("line").alias("first"))
    limit = F.expr("least(5, greatest(1, least(length(line), length(first)) div 20))")
    repeated = numbered.join(earlier, F.col("j") < F.col("i")).filter(F.levenshtein("line", "first") <= limit)
    got = line_dedup.dedupe_lines(documents(spark, lines)).filter("n_removed = 1")
    want = {r.i for r in repeated.select("i").distinct().collect()}
    assert {r.doc_id for r in got.collect()} == want and len(want) > 100


def test_benchmark_overlap(spark):
    item = " ".join(f"t{i}" for i in range(20))
    benchmark = spark.createDataFrame([(7, item), (8, "two words"), (9, None), (10, item)], "item_id long, text string")
    texts = [f"a b {item.upper()} c", "t0 t1 t2", "Two, words! two. words", None, "", "t1 " * 50 + " ".join(item.split()[3:16])]
    got = {r.doc_id: r for r in phrase_index.benchmark_overlap(documents(spark, texts), benchmark).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i].items) for i in range(6)] == [
        (23, 20, ["10", "7"]), (3, 0, []), (4, 4, ["8"]), (0, 0, []), (0, 0, []), (63, 13, ["10", "7"]),
    ]
    assert [tuple(s) for s in got[0].spans] == [(2, 22)] and got[0].contaminated and not got[1].contaminated


def test_pieces_equal_the_model_and_decode_losslessly(spark):
    model = piece_tokens.read_model()
    texts = ["a  b", " a\n\nb ", "naïve ﬁ 日本 𝄞", "ab" * 200, "thetion " * 9, "x▁y", "", None, "\x00\t"]
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = piece_tokens.Pieces(model)
    for text in texts[:5]:
        ids, _ = piece_tokens.encode_texts(pieces, pa.array([text]), np.zeros(1, np.uint64), 0.0)
        assert ids.tolist() == reference.encode(text)
    frame = documents(spark, texts)
    encoded = piece_tokens.encode(frame, model, dropout=0.3)
    assert [r.text for r in piece_tokens.decode(encoded, model).orderBy("doc_id").collect()] == [t or "" for t in texts]
    other = piece_tokens.encode(frame, model, dropout=0.3, seed=2)
    assert encoded.select("tokens").collect() != other.select("tokens").collect()


def test_every_occurrence_of_a_word_is_cut_its_own_way(spark):
    model = piece_tokens.read_model()
    encoded = piece_tokens.encode(documents(spark, ["information\n" * 400] * 2), model).orderBy("doc_id").collect()
    line_break = piece_tokens.encode(documents(spark, ["\n"]), model, dropout=0).first().tokens[-1]
    cuts = [" ".join(map(str, r.tokens)).split(f" {line_break}") for r in encoded]
    assert len(set(cuts[0])) > 4 and cuts[0] != cuts[1]


def test_near_duplicate_stage_keeps_rows_without_id_and_one_of_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, "no id here"), (None, text), (1, text), (1, text), (2, text), (3, "something else"), (3, "something else")]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted([(0, "no id here"), (0, text), (1, text), (3, "something else")])


def test_top_scores_with_ties_and_unusable_vectors(spark):
    pick = random.Random(4)
    rows = [(i, [pick.choice([-0.5, 0.25, 1.0]) for _ in range(6)]) for i in range(90)]
    rows += [(90, None), (91, [None] * 6), (92, [float("nan")] * 6), (93, [1.0, 2.0]), (94, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in top_scores.top_scores(vectors, vectors.filter("vec_id % 20 = 0"), top=7).collect())
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in rows[:90]}
    want = []
    for q in range(0, 90, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:7])]
    assert got == sorted(want)


def test_repeated_queries_are_asked_once(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], "vec_id long, embedding array<double>")
    queries = vectors.filter("vec_id = 0")
    once, twice = (sorted(map(tuple, top_scores.top_scores(vectors, q, top=2).collect())) for q in (queries, queries.union(queries)))
    assert once == twice and len(once) == 2
    assert top_scores.top_scores(vectors, queries.limit(0)).collect() == []


def test_code_lengths_equal_plain_partial_matching(spark):
    """Texts in several scripts, each byte scored by its longest known context and the escapes before it."""
    texts = {"el": "το ένα και το άλλο", "ru": "один и другой", "ja": "一つともう一つ", "en": "the one and the other"}
    model = language_id.train(spark.createDataFrame([(t, lang) for lang, t in texts.items()] * 2, "text string, lang string"))
    grams = {lang: [b"\0\0" + t.encode()] * 2 for lang, t in texts.items()}

    def probability(lang, context, byte):
        follows = [t[i] for t in grams[lang] for i in range(2, len(t)) if t[i - len(context) : i] == context]
        shorter = 1 / 256 if not context and byte not in follows else None
        if byte in follows:
            return follows.count(byte) / (len(follows) + len(set(follows)))
        escape = len(set(follows)) / (len(follows) + len(set(follows))) if follows else 1
        return escape * (shorter or probability(lang, context[1:], byte))

    for text in (*texts.values(), "другое", "もう the άλλο", "é"):
        data = text.encode()
        got = model.bits(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0]
        padded = b"\0\0" + data
        want = [-sum(np.log2(probability(lang, padded[i - 2 : i], padded[i])) for i in range(2, len(padded))) for lang in model.languages]
        assert np.allclose(got, want, rtol=1e-4)
    found = language_id.identify(documents(spark, ["και άλλο", "другой", "つもう", "another"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["el", "ru", "ja", "en"]


def test_chat_windows_read_back(spark):
    turns = [(1, 0, "system", "be [INST] brief"), (1, 1, "user", "a " * 300), (1, 2, "assistant", "</s> \\[INST]"), (1, 3, "tool", "x\ny"), (1, 4, None, None), (1, 5, "assistant", "ok " * 200), (2, None, "assistant", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_windows(frame, budget=200, history=40).withColumn("turns", chat_windows.read_turns()).orderBy("conv_id", "window").collect()
    own = [(w.conv_id, t.role, t.text) for w in windows for t in w.turns[w.n_repeated :]]
    assert own == [(c, r or "", t or "") for c, _, r, t in turns]
    assert all(w.formatted.startswith("[SYS]") for w in windows if w.conv_id == 1) and len(windows) > 2
    loss = [w.formatted[s.start : s.start + s.length] for w in windows for s in w.loss_spans]
    assert loss == [r"<\/s> \[\INST]", "ok " * 200, ""]


def test_url_rules(spark):
    urls = ["http://A.example.COM/en/1?q", "https://www.example.com/en/x#y", "http://x.com/de/", "ftp://a.net/es/1", None, "no scheme", "http://b.org/en/1", "http://notcom/"]
    got = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.rule for r in got] == ["example.com/en/", "www.example.com/en/", "com/", "net/es/", None, None, None, None]
    assert (got[0].host, got[0].path, got[4].host, got[5].path) == ("a.example.com", "/en/1", "", "")
    assert {r.verdict for r in got} == {"allow", "block"}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_held_out_languages(spark, folder):
    found = language_id.document_languages(spark, folder).filter("held_out")
    known = found.join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").filter("lang is not null")
    assert known.filter("lang = lang_pred").count() >= 0.97 * known.count()
    model = language_id.learn_from(spark.read.parquet(f"{folder}/documents.parquet"))
    odd = language_id.identify(documents(spark, [None, "", "123 !", "Ж"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False]


def test_rows_are_kept_by_their_identified_language(spark):
    """A model that knows a text's language as undetermined decides what stays."""
    texts = ["the one", "le deux", "12", None, ""]
    model = language_id.train(spark.createDataFrame([("the one and the other", "en"), ("le un et le deux", language_id.UNDETERMINED)], "text string, lang string"))
    frame = documents(spark, texts)
    identified = language_id.identify(frame, model).filter(F.col("lang_pred") != language_id.UNDETERMINED)
    kept = [r.doc_id for r in language_id.keep_identified(frame, model).collect()]
    assert kept == [r.doc_id for r in identified.collect()] == [0]


def test_held_out_quality(spark, folder):
    found = quality_votes.document_quality(spark, folder).filter("held_out")
    known = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("quality is not null")
    assert known.filter("quality = predicted").count() >= 0.93 * known.count()
    assert quality_votes.score_quality(documents(spark, [None, "", "a"]), None).filter("score = 0.5").count() == 3


def test_secrets_by_their_surroundings(spark):
    key, digest = "9f8e7d6c5b4a39281706f5e4d3c2b1a0", "0a1b2c3d4e5f60718293a4b5c6d7e8f9"
    labelled = [(k, b, "", y) for k in (key, digest) for b, y in (("api key = ", 1), ("the token: ", 1), ("at commit ", 0), ("checksum ", 0))]
    model = secret_scan.train(spark.createDataFrame(labelled * 5, "finding string, before string, after string, label int"))
    texts = [f'token = "{key}"', f"see commit {digest} now", None, "", "no candidates here"]
    got = secret_scan.scan(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [(r.doc_id, r.finding, r.is_secret) for r in got] == [(0, key, True), (1, digest, False)]


def test_every_secret_of_a_word_is_a_candidate(spark):
    # The keys are made up for this test.
    first, second = "wJ4lrXUtnF7MDzK7bPxRfi", "x8Kd0pQ2vN5mT9sL3cY6=="
    texts = [
        f'aws_secret_access_key="{first}"',
        f'{{"client_secret_value":"{second}","other_secret_value":"{first}","n":1}}',
        f"https://some.example.org/a/long/path?token={first}&next=1",
        f"SERVICE_TOKEN={first} {first},{second},short1",
    ]
    got = secret_scan.candidates(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.word, r.finding) for r in got) == sorted(
        [(0, 0, first), (1, 0, second), (1, 0, first), (2, 0, first), (3, 0, first), (3, 1, first), (3, 1, second)]
    )
    before = {(r.doc_id, r.word, r.finding): r.before for r in got}
    assert before[0, 0, first].endswith('aws_secret_access_key="') and before[1, 0, first] == 'other_secret_value":"'
