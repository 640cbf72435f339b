"""Near-duplicate lines by a segment-partition edit join.

The longer two lines are, the more edits may lie between them.  Lines are put
into classes by length.  With ``edits`` allowed, the lines of a class have
``edits + 1`` segments, the first half counted from their start and the others
from their end; so many edits leave one of them whole, moved by no more than its
own number.  Every line puts its segments into an index and probes the index
with the substrings that may match one of a line no longer than itself.  Pairs
that meet are verified with a banded, bit-parallel edit distance.

Only numbers travel until a pair has been found: a key for each segment and a
label for each line, which holds part of its hash and, modulo small powers of
two, its length and how many characters of some kinds it has.

Near copies of one line all share segments.  Where very many lines meet, each is
compared with the earliest of them first.  That settles most copies, and only
lines that are still open meet all the others.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.bitmaps import bitmap_of, may_hold
from casebook.llm.tables import read, stored
from casebook.llm.words import BYTE_VALUES, SMALL_BLOCK_BYTES, blocks, mixed, powers, utf8

MAX_EDITS = 5  # between lines of 100 characters and more
CHARS_PER_EDIT = 20
MIN_CHARS = 20  # shorter lines are headings and list items; they may repeat
# An edit changes the counts of at most two of these kinds of characters by one.
KINDS = ("aeou", "nrs", "thdl", " .,")
COUNT_BITS = 5
LENGTH_BITS = 6
LABEL_BITS = len(KINDS) * COUNT_BITS + LENGTH_BITS  # the rest of a label is hash
FEATURES = (1 << LABEL_BITS) - 1
CROWD = 64  # entries of one key from which on its lines meet the earliest of them first
# A profile counts ASCII characters in 15 groups, as digits of base 16; differences up to 7 can be read back.
GROUPS = 15
_GROUP_UNITS = np.array([1 << 4 * (c % GROUPS) if c < 128 else 0 for c in range(256)], np.uint64)
CELLS = 1 << 21  # characters that are compared at once
ENTRIES = 1 << 14  # entries of the index that are looked at together
_OTHER_VALUES = np.roll(BYTE_VALUES, 57) ^ np.uint64(0x5A5A5A5A5A5A5A5A)


class Lines:
    """The lines of at least ``min_chars`` characters in a block of texts, as arrays."""

    def __init__(self, texts: pa.Array, min_chars: int) -> None:
        self.data, offsets = utf8(texts)
        self.up, self.down = powers(len(self.data) + 1)
        self.sums = self._sums(BYTE_VALUES)
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
        first = np.flatnonzero((self.data & 0xC0) != 0x80)
        self.char_at = np.append(first, len(self.data))
        self.char = np.searchsorted(first, starts)
        self.length = np.searchsorted(first, ends) - self.char
        number = np.arange(len(offsets) - 1)
        many = 1 + np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1])
        self.text = np.repeat(number, many)
        self.position = np.arange(len(self.text)) - np.repeat(np.cumsum(many) - many, many)
        kept = np.flatnonzero(self.length >= min_chars)
        self.start, self.end = starts[kept], ends[kept]
        self.char, self.length, self.text, self.position = (x[kept] for x in (self.char, self.length, self.text, self.position))
        self.hash = self._hashes(self.sums, self.start, self.end)
        label = self.length & ((1 << LENGTH_BITS) - 1)
        for k, kind in enumerate(KINDS):
            counts = np.append(0, np.cumsum(np.isin(self.data, np.frombuffer(kind.encode(), np.uint8))))
            label |= ((counts[self.end] - counts[self.start]) & ((1 << COUNT_BITS) - 1)) << (LENGTH_BITS + COUNT_BITS * k)
        self.label = (self.hash >> np.uint64(LABEL_BITS) << np.uint64(LABEL_BITS)).view(np.int64) | label

    def _sums(self, values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[self.data] * self.up[:-1], dtype=np.uint64)])

    def _hashes(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * self.down[start])

    def other_hash(self) -> np.ndarray:
        return self._hashes(self._sums(_OTHER_VALUES), self.start, self.end)

    def profile(self) -> np.ndarray:
        sums = np.append(np.uint64(0), np.cumsum(_GROUP_UNITS[self.data], dtype=np.uint64))
        return ((sums[self.end] - sums[self.start]) & np.uint64((1 << 4 * GROUPS) - 1)).view(np.int64)

    def keys(self, lines: np.ndarray, at: np.ndarray, width: int, salt: int) -> np.ndarray:
        """Hashes of the ``width`` characters from ``at`` on in each of the lines."""
        char = self.char[lines] + at
        hashed = self._hashes(self.sums, self.char_at[char], self.char_at[char + width])
        return mixed(hashed + np.uint64(salt)).view(np.int64)


def length_classes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """``(least, end, edits)``: lengths of a class, and the edits that its lines may be apart."""
    starts = [2, 5, 10, *(CHARS_PER_EDIT * k for k in range(1, max_edits + 1))]
    while starts[-1] < 1 << 30:
        starts.append(2 * starts[-1])
    for least, end in zip(starts, [*starts[1:], 1 << 31], strict=True):
        yield least, end, min(max_edits, max(1, least // CHARS_PER_EDIT))


def segment_keys(lines: Lines, max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and labels of the lines' segments and of what may match a segment of a line no longer.

    The keys of segments are even; the same key plus one stands for what may match.
    """
    _, different = np.unique(lines.hash, return_index=True)
    length = lines.length[different]
    keys, labels = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for least, end, edits in length_classes(max_edits):
        of = different[(length >= least) & (length < end + edits)]
        width, ahead = least // (edits + 1), edits // 2 + 1
        for segment in range(edits + 1) if len(of) else ():
            number = segment if segment < ahead else segment - ahead
            begin = width * number if segment < ahead else lines.length[of] - width * (number + 1)
            for shift in range(-number, number + 1):
                at = np.broadcast_to(begin + shift, len(of))
                fits = (at >= 0) & (at + width <= lines.length[of])
                found = lines.keys(of[fits], at[fits], width, least * 64 + segment) | 1
                keys.append(found)
                labels.append(lines.label[of[fits]])
                if shift == 0:
                    own = lines.length[of[fits]] < end
                    keys.append(found[own] - 1)
                    labels.append(lines.label[of[fits][own]])
    return np.concatenate(keys), np.concatenate(labels)


def _apart(a: np.ndarray, b: np.ndarray, bits: int, shift: int) -> np.ndarray:
    """The least difference that two counts can have, of which only the low bits are known."""
    apart = np.abs((a >> shift & (1 << bits) - 1) - (b >> shift & (1 << bits) - 1))
    return np.minimum(apart, (1 << bits) - apart)


def could_be_similar(a: np.ndarray, b: np.ndarray, max_edits: int) -> np.ndarray:
    """Which pairs of different labels may belong to lines within ``max_edits``."""
    counts = sum(_apart(a, b, COUNT_BITS, LENGTH_BITS + COUNT_BITS * k) for k in range(len(KINDS)))
    return (a != b) & (_apart(a, b, LENGTH_BITS, 0) <= max_edits) & (counts <= 2 * max_edits)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``ENTRIES`` rows, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ENTRIES:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def meetings(batches: Iterator[pa.RecordBatch], max_edits: int) -> Iterator[pa.RecordBatch]:
    """``key, label, other`` from entries ``key, label`` in their order.

    Pairs of labels that meet and may be similar have no key.  A key with over
    ``CROWD`` entries makes no pairs; its entries are handed on with no other.
    """
    keys = labels = np.zeros(0, np.int64)
    crowded = None
    for batch in itertools.chain(_gathered(batches), [None]):
        if batch is not None:
            keys, labels = (np.append(x, batch.column(i).to_numpy()) for i, x in enumerate((keys, labels)))
        if not len(keys):
            continue
        fresh = np.append(True, (keys[1:] != keys[:-1]) | (labels[1:] != labels[:-1]))
        keys, labels = keys[fresh], labels[fresh]
        group = keys >> 1
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        crowd = (sizes > CROWD) | (group[starts] == crowded if crowded is not None else False)
        waits = batch is not None and not crowd[-1]  # the next batch may go on with the last key
        done = starts[-1] if waits else len(keys)
        crowded = group[-1] if crowd[-1] else None
        of = np.repeat(np.arange(len(starts)), sizes)
        many = np.flatnonzero(crowd[of])
        segments = np.flatnonzero(~crowd[of] & (keys & 1 == 0) & (np.arange(len(keys)) < done))
        probes = np.bincount(of, weights=keys & 1, minlength=len(starts)).astype(np.int64)
        first = (starts + sizes - probes)[of[segments]]
        times = probes[of[segments]]
        one = np.repeat(segments, times)
        two = np.repeat(first - np.cumsum(times) + times, times) + np.arange(len(one))
        a, b = labels[one], labels[two]
        alike = could_be_similar(a, b, max_edits)
        a, b = np.minimum(a[alike], b[alike]), np.maximum(a[alike], b[alike])
        yield pa.record_batch(
            [
                pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(keys[many])]),
                pa.array(np.append(a, labels[many])),
                pa.concat_arrays([pa.array(b), pa.nulls(len(many), pa.int64())]),
            ],
            names=["key", "label", "other"],
        )
        keys, labels = keys[done:], labels[done:]


def edit_distances(a: list[str], b: list[str], limit: int) -> np.ndarray:
    """The edit distance of each pair of texts, or ``limit + 1`` if it is larger.

    Follows only the diagonals that ``limit`` edits can reach, as bits of one
    number for each pair: ``up`` and ``down`` say where the distance rises or
    falls along the band, and a character of ``b`` updates all of them at once.
    """
    n, m = (np.array([len(t) for t in texts], np.int64) for texts in (a, b))
    result = np.full(len(a), limit + 1, np.int64)
    order = np.flatnonzero(np.abs(n - m) <= limit)
    order = order[np.argsort(m[order], kind="stable")]
    while len(order):
        longest = m[order[: max(1, CELLS // (int(m[order[0]]) + 1))]].max()
        size = max(1, CELLS // (int(longest) + 1))
        result[order[:size]] = _banded([a[i] for i in order[:size]], [b[i] for i in order[:size]], n[order[:size]], m[order[:size]], limit)
        order = order[size:]
    return np.minimum(result, limit + 1)


def _banded(a: list[str], b: list[str], n: np.ndarray, m: np.ndarray, limit: int) -> np.ndarray:
    columns = int(m.max())

    def by_place(texts: list[str], before: int, places: int, empty: int) -> np.ndarray:
        found = np.full((places, len(texts)), empty, np.int64)
        for k, text in enumerate(texts):
            found[before : before + len(text), k] = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        return found

    first = by_place(a, limit, columns + 3 * limit + 1, -1)
    second = by_place(b, 0, columns, -2)
    width = 2 * limit + 1
    full, top = (1 << width) - 1, 1 << (width - 1)
    bits = (1 << np.arange(width))[:, None]
    # above the first row, the distance rises with every place
    up, down = np.full(len(a), full ^ ((1 << limit) - 1)), np.zeros(len(a), np.int64)
    distance, mark = np.full(len(a), limit), np.full(len(a), top >> 1)
    for i in range(columns):
        same = ((first[i : i + width] == second[i]) * bits).sum(axis=0)
        zero = (((same & up) + up) ^ up | same | down) & full
        across = (down | ~(zero | up)) & full
        back = zero & up
        half = zero >> 1
        up, down = (back | ~(half | across)) & full, half & across
        diagonal = i < n - limit
        moved = np.where(diagonal, 1 - ((zero & top) != 0), ((across & mark) != 0).astype(np.int64) - ((back & mark) != 0))
        distance += moved * (i < m)
        mark = np.where(diagonal, mark, mark >> 1)
    tiny = np.flatnonzero(np.minimum(n, m) <= limit)
    for k in tiny:
        distance[k] = _plain_distance(a[k], b[k])
    return distance


def _plain_distance(a: str, b: str) -> int:
    """Edit distance of two texts of which one has only a few characters."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _scan(documents: DataFrame, schema: str, columns: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Rows that ``columns(block)`` makes from each block of ``documents(doc_id, text)``."""
    names = [c.split()[0] for c in schema.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=SMALL_BLOCK_BYTES):
            yield pa.record_batch([x if isinstance(x, pa.Array) else pa.array(x) for x in columns(block)], names=names)

    return documents.mapInArrow(rows, schema)


def _circular(a: Column, b: Column, bits: int, shift: int) -> Column:
    size = 1 << bits
    low = lambda c: F.shiftright(c, shift).bitwiseAND(F.lit(size - 1))
    apart = F.abs(low(a) - low(b))
    return F.least(apart, F.lit(size) - apart)


def _alike(a: Column, b: Column, max_edits: int) -> Column:
    """``could_be_similar`` for columns."""
    counts = sum((_circular(a, b, COUNT_BITS, LENGTH_BITS + COUNT_BITS * k) for k in range(len(KINDS))), F.lit(0))
    return (a != b) & (_circular(a, b, LENGTH_BITS, 0) <= max_edits) & (counts <= 2 * max_edits)


def _profiles_alike(a: Column, b: Column, max_edits: int) -> Column:
    """Whether lines with these profiles may be within ``max_edits``: an edit changes two counts by one at most."""
    if max_edits > 7:
        return F.lit(True)
    middle = sum(8 << 4 * k for k in range(GROUPS))
    apart = a - b + F.lit(middle + (1 << 4 * GROUPS))
    digits = (F.abs(F.shiftright(apart, 4 * k).bitwiseAND(F.lit(15)) - 8) for k in range(GROUPS))
    return sum(digits, F.lit(0)) <= 2 * max_edits


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("label", "other").alias("label"), F.greatest("label", "other").alias("other")).distinct()


def similar_lines(documents: DataFrame, first: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """``a, b`` (hashes) of each line in ``first(a, b, label, profile, place)`` that is similar to an earlier one."""
    entries = _scan(documents, "key long, label long", lambda block: segment_keys(Lines(block.column("text"), min_chars), max_edits))
    entries = entries.repartition(F.shiftright("key", 1)).sortWithinPartitions("key", "label")
    met = stored(entries.mapInArrow(lambda batches: meetings(batches, max_edits), "key long, label long, other long"), "line-meetings", texts=True)
    twice = first.groupBy("label").agg(F.count("*").alias("n")).filter("n > 1")
    pairs = _ordered(met.filter("key is null")).union(twice.select("label", F.col("label").alias("other")))

    crowd = met.filter("key is not null").select(F.shiftright("key", 1).alias("group"), (F.col("key") % 2 != 0).alias("probe"), "label")
    if crowd.isEmpty():
        return _verified(documents, first, pairs, max_edits, min_chars)
    crowd = stored(crowd.join(first, "label"), "line-crowds")
    kind = F.col("label").bitwiseAND(F.lit(FEATURES)).alias("kind")
    for by in ([F.col("group")], [F.col("group"), kind]):
        earliest = crowd.groupBy(*by).agg(F.min_by("label", "place").alias("other"))
        names = [c for c in earliest.columns if c != "other"]
        stars = crowd.select("group", "label", kind).join(earliest, names)
        pairs = pairs.union(stars.filter(_alike(F.col("label"), F.col("other"), max_edits)).select("label", "other"))
    near = stored(_verified(documents, first, _ordered(pairs), max_edits, min_chars), "settled-lines")

    crowd = crowd.join(near.withColumn("near", F.lit(True)), ["a", "b"], "left").select("group", "probe", "label", "place", "profile", F.isnull("near").alias("open"))
    probes = crowd.filter("probe").select("group", *(F.col(c).alias(f"other_{c}") for c in ("place", "profile", "open")), F.col("label").alias("other"))
    later_is_open = F.when(F.col("place") > F.col("other_place"), F.col("open")).otherwise(F.col("other_open"))
    # apart, so that the open lines are chosen before they meet the others
    segments = crowd.filter("not probe")
    rest = segments.filter("open").join(probes, "group").union(segments.filter("not open").join(probes.filter("other_open"), "group"))
    alike = _alike(F.col("label"), F.col("other"), max_edits) & _profiles_alike(F.col("profile"), F.col("other_profile"), max_edits)
    rest = stored(_ordered(rest.filter(later_is_open & alike)), "open-line-pairs")
    if rest.isEmpty():
        return near
    return near.union(_verified(documents, first, rest, max_edits, min_chars)).distinct()


def _verified(documents: DataFrame, first: DataFrame, pairs: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """``a, b`` of the later line of each of ``pairs(label, other)`` that are similar."""
    pairs = stored(pairs, "line-pairs")
    labels = pairs.select("label").union(pairs.select("other")).distinct()
    known = documents.sparkSession.sparkContext.broadcast(bitmap_of(labels, "label"))

    def texts(block: pa.RecordBatch) -> list:
        lines = Lines(block.column("text"), min_chars)
        _, different = np.unique(lines.hash, return_index=True)
        different = different[may_hold(known.value, lines.label[different].view(np.uint64))]
        raw = [lines.data[s:e].tobytes() for s, e in zip(lines.start[different], lines.end[different], strict=True)]
        return [lines.hash[different].view(np.int64), lines.other_hash()[different].view(np.int64), pa.array(raw, pa.binary()).cast(pa.string())]

    found = _scan(documents, "a long, b long, line string", texts).dropDuplicates(["a", "b"]).join(first, ["a", "b"])
    found = stored(found.select("a", "b", "label", "place", "line"), "lines", texts=True)
    others = found.select(*(F.col(c).alias(f"other_{c}") for c in ("a", "b", "place", "line")), F.col("label").alias("other"))
    both = pairs.join(found, "label").join(others, "other").filter("a != other_a or b != other_b")
    later = F.col("place") > F.col("other_place")
    both = both.select(*(F.when(later, F.col(c)).otherwise(F.col(f"other_{c}")).alias(c) for c in ("a", "b")), "line", "other_line")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, other = batch.column("line").to_pylist(), batch.column("other_line").to_pylist()
            shorter = np.array([min(len(x), len(y)) for x, y in zip(lines, other, strict=True)], np.int64)
            allowed = np.minimum(max_edits, np.maximum(1, shorter // CHARS_PER_EDIT))
            near = pa.array(edit_distances(lines, other, max_edits) <= allowed)
            yield pa.record_batch([batch.column("a").filter(near), batch.column("b").filter(near)], names=["a", "b"])

    return both.repartition("a", "b").mapInArrow(verified, "a long, b long").distinct()


def dedupe_lines(documents: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``documents`` without lines that an earlier line already says, and ``n_removed``.

    Lines are ordered by ``doc_id`` and position.  A line goes if it repeats an
    earlier one exactly or is similar to the first occurrence of an earlier
    line; the first of its kind always stays.  Similar lines are within one edit
    for every ``CHARS_PER_EDIT`` characters of the shorter one, at least one and
    at most ``max_edits``; a single character has no similar ones.  Lines of fewer
    than ``min_chars`` characters stay.  All columns are kept, and only ``text``
    changes; a column ``n_removed`` is replaced.  Null texts stay null, and rows
    without a ``doc_id`` stay as they are; rows that repeat a ``doc_id`` and its
    text stay alike.  Equal lines are told by 128-bit hashes.
    """
    texts = documents.filter("doc_id is not null").select("doc_id", "text")
    kind = texts.schema["doc_id"].dataType.simpleString()

    def lines_of(block: pa.RecordBatch) -> list:
        lines = Lines(block.column("text"), min_chars)
        hashes = (lines.hash.view(np.int64), lines.other_hash().view(np.int64))
        return [block.column("doc_id").take(pa.array(lines.text)), lines.position, *hashes, lines.label, lines.profile()]

    lines = stored(_scan(texts, f"doc_id {kind}, position long, a long, b long, label long, profile long", lines_of), "line-places", texts=True)
    place = F.struct("doc_id", "position")
    first = stored(lines.groupBy("a", "b", "label", "profile").agg(F.min(place).alias("place"), F.count("*").alias("n")), "different-lines")
    near = similar_lines(texts, first.drop("n"), max_edits, min_chars).withColumn("near", F.lit(True))
    going = first.join(near, ["a", "b"], "left").filter("n > 1 or near")
    going = going.select("a", "b", F.when(F.isnull("near"), F.col("place")).alias("kept"))
    removed = lines.join(going, ["a", "b"]).filter(F.isnull("kept") | (F.col("kept") != place))
    removed = stored(removed.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("position").alias("_gone")), "removed-lines")

    # only documents that may lose a line travel to meet their removed lines
    bitmap = documents.sparkSession.sparkContext.broadcast(bitmap_of(removed.select(F.xxhash64("_of").alias("hash")), "hash"))

    @F.pandas_udf("boolean")
    def touched(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bitmap.value, hashes.to_numpy().view(np.uint64)))

    rows = documents.select(F.struct("*").alias("_row"), F.xxhash64("doc_id").alias("_hash"))
    loses = F.col("_row.doc_id").isNotNull() & touched("_hash")
    split = F.split("_row.text", "\n", -1)
    rest = F.array_join(F.filter(split, lambda line, i: ~F.array_contains("_gone", i.cast("long"))), "\n")
    names = [c for c in documents.columns if c != "n_removed"]

    def result(found: DataFrame, text: Column, n: Column) -> DataFrame:
        return found.select(*((text if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in names), n.cast("int").alias("n_removed"))

    joined = rows.filter(loses).join(removed, F.col("_row.doc_id") == F.col("_of"), "left")
    cut = result(joined, F.when(F.isnull("_gone"), F.col("_row.text")).otherwise(rest), F.coalesce(F.size("_gone"), F.lit(0)))
    return cut.unionByName(result(rows.filter(~loses), F.col("_row.text"), F.lit(0)))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table without repeated lines."""
    return dedupe_lines(read(spark, folder, "documents"))
