"""Removal of long byte strings that occur more than once, by sorting suffixes.

Only some suffixes are sorted.  Every string of ``LENGTH`` bytes has an anchor:
the place in it whose next bytes hash lowest.  Equal strings have equal anchors,
so a string can only repeat one whose anchor starts with the same bytes.  The
strings that share an anchor lie side by side and form its context.

Contexts that occur twice as a whole repeat throughout.  Where a repeated
passage begins or ends, contexts agree in part.  Those are sorted by what follows
the anchor and by what precedes it, deep-shallow: a multikey quicksort orders the
first bytes, and blind tries order the groups that are still alike.  The common
prefixes of neighbours then tell which strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.bitmaps import bitmap_of, may_hold
from casebook.llm.tables import read, stored
from casebook.llm.words import BYTE_VALUES, blocks, mixed, powers, utf8

LENGTH = 400
ANCHOR = 64  # bytes that are hashed to choose an anchor
SHALLOW = 64  # bytes that the quicksort looks at, eight at a time
# Contexts sorted at once.  An anchor with more of them has its strings counted by Spark.
GROUP_ROWS = 1 << 14
_OTHER_VALUES = np.roll(BYTE_VALUES, 101) ^ np.uint64(0xA5A5A5A5A5A5A5A5)
_PLACE_BITS = np.uint64(31)  # a text has fewer than 2^31 bytes
ANCHORS = "text_a long, text_b long, gram long, context_a long, context_b long, first int, last int, size int, at int, n long"


def anchored_contexts(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The contexts of all anchors in texts that lie one after the other.

    ``first`` and ``last`` are the places at which the context's strings start,
    and ``at`` is the anchor's distance from the first.
    """
    gram = min(ANCHOR, length)
    width = length - gram + 1
    up, down = powers(len(data) + 1)
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[:-1], dtype=np.uint64)]) for values in (BYTE_VALUES, _OTHER_VALUES)]
    hashed = lambda s, start, end: mixed((s[end] - s[start]) * down[start])
    grams = mixed((sums[0][gram:] - sums[0][:-gram]) * down[: len(data) - gram + 1])
    order = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(order)] = order
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    starts = len(data) - length + 1
    lowest = np.minimum(ahead[:starts], behind[width - 1 : width - 1 + starts])
    change = np.zeros(len(data) + 1, np.int32)
    long = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(change, offsets[long], 1)
    np.add.at(change, offsets[long + 1] - length + 1, -1)
    inside = np.flatnonzero(np.cumsum(change)[:starts])
    place = (lowest[inside] & np.uint64((1 << 31) - 1)).astype(np.int64)
    begins = np.flatnonzero(np.diff(place, prepend=-1))
    first, last, place = inside[begins], inside[np.append(begins[1:], len(inside)) - 1], place[begins]
    a, b = (hashed(s, first, last + length) for s in sums)
    text = np.searchsorted(offsets, first, "right") - 1
    # a text that repeats itself at short intervals has equal contexts one after the other
    new = np.flatnonzero((np.diff(a, prepend=~a[:1]) != 0) | (np.diff(text, prepend=-1) != 0))
    ends = np.append(new[1:], len(first)) - 1
    return {
        "text": text[new],
        "gram": grams[place[new]],
        "context_a": a[new],
        "context_b": b[new],
        "first": first[new] - offsets[text[new]],
        "last": last[ends] - offsets[text[new]],
        "size": last[new] - first[new],
        "at": place[new] - first[new],
        "n": ends - new + 1,
    }


def _anchors(texts: DataFrame, length: int, known: np.ndarray | None = None) -> DataFrame:
    """All contexts of ``texts``; with ``known``, those whose anchor the bitmap may hold."""
    shared = texts.sparkSession.sparkContext.broadcast(known)
    names = [c.split()[0] for c in ANCHORS.split(", ")]
    kinds = {"int": np.int32, "long": np.int64}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = utf8(block.column("text"))
            if len(data) < length or not (np.diff(offsets) >= length).any():
                continue
            of = anchored_contexts(data, offsets, length)
            if shared.value is not None:
                kept = may_hold(shared.value, of["gram"])
                of = {k: v[kept] for k, v in of.items()}
            for name in ("text_a", "text_b"):
                of[name] = block.column(name).to_numpy()[of["text"]]
            yield pa.record_batch([pa.array(of[c.split()[0]].astype(kinds[c.split()[1]], copy=False)) for c in ANCHORS.split(", ")], names=names)

    return texts.mapInArrow(found, ANCHORS)


def common_prefix(a: bytes, b: bytes) -> int:
    """How many bytes two strings begin with alike."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def blind_trie_order(strings: list[bytes], members: list[int]) -> Iterator[tuple[int, int]]:
    """The members in order, each with the prefix it shares with the one before.

    Inner nodes hold only the depth at which strings part and the byte that leads
    to each child.  A new string follows these bytes down to some leaf without
    looking at what lies between; one comparison with that leaf tells where it
    belongs.
    """
    byte_at = lambda s, depth: s[depth] if depth < len(s) else -1
    root: list = [members[0]]  # a leaf lists equal strings; an inner node is (depth, children)
    for new in members[1:]:
        text, node, path = strings[new], root, []
        while isinstance(node, tuple):
            path.append(node)
            depth, children = node
            node = children.get(byte_at(text, depth)) or next(iter(children.values()))
        other = strings[node[0]]
        shared = common_prefix(text, other)
        if shared == len(text) == len(other):
            node.append(new)
            continue
        above = [n for n in path if n[0] <= shared]
        if above and above[-1][0] == shared:
            above[-1][1][byte_at(text, shared)] = [new]
            continue
        below = path[len(above)] if len(above) < len(path) else node
        joint = (shared, {byte_at(other, shared): below, byte_at(text, shared): [new]})
        if above:
            above[-1][1][byte_at(text, above[-1][0])] = joint
        else:
            root = joint
    stack: list = [(root, 0)]
    while stack:
        node, shared = stack.pop()
        if isinstance(node, tuple):
            children = [node[1][c] for c in sorted(node[1])]
            stack.extend((child, node[0]) for child in reversed(children[1:]))
            stack.append((children[0], shared))
        else:
            yield node[0], shared
            yield from ((same, len(strings[same])) for same in node[1:])


def deep_shallow_order(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings, and the length of the prefix each shares with the one before."""
    start = b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings)
    words = np.frombuffer(start, ">u8").reshape(len(strings), SHALLOW // 8).astype(np.uint64)
    order, shared = [], []
    stack = [(np.arange(len(strings)), 0)]
    while stack:
        members, depth = stack.pop()
        if len(members) > 1 and depth < words.shape[1]:
            keys = words[members, depth]
            pivot = keys[len(keys) // 2]
            parts = ((keys > pivot, depth), (keys == pivot, depth + 1), (keys < pivot, depth))
            stack.extend((members[of], d) for of, d in parts if of.any())
            continue
        for member, common in blind_trie_order(strings, members.tolist()):
            shared.append(common)
            order.append(member)
        first = len(order) - len(members)
        shared[first] = common_prefix(strings[order[first - 1]], strings[order[first]]) if first else 0
    return np.array(order), np.array(shared)


def repeated_starts(contexts: list[bytes], at: np.ndarray, size: np.ndarray, length: int) -> np.ndarray:
    """For each context, at which places (columns) a string starts that another context has too."""
    after, after_shared = deep_shallow_order([c[a:] for c, a in zip(contexts, at, strict=True)])
    before, before_shared = deep_shallow_order([c[:a][::-1] for c, a in zip(contexts, at, strict=True)])
    found = np.zeros((len(contexts), int(size.max()) + 1), bool)
    group = np.empty((2, len(contexts)), np.int64)
    for distance in range(int(at.max()) + 1):  # from the string's start to its anchor
        having = np.flatnonzero((at - size <= distance) & (distance <= at))
        group[0, after] = np.cumsum(after_shared < length - distance)
        group[1, before] = np.cumsum(before_shared < distance)
        both = group[0, having] * (len(contexts) + 1) + group[1, having]
        _, number, counts = np.unique(both, return_inverse=True, return_counts=True)
        again = having[counts[number] > 1]
        found[again, at[again] - distance] = True
    return found


def _by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted batches to tables of many rows that never part an anchor's contexts."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= GROUP_ROWS:
            table = pa.Table.from_batches(held)
            grams = table.column("gram").to_numpy()
            cut = int(np.searchsorted(grams, grams[-1]))
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _sorted_ranges(contexts: DataFrame, length: int) -> DataFrame:
    """``context_a, context_b, start, stop``: places in contexts at which repeated strings start."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_anchor(batches):
            at, size, a, b = (table.column(c).to_numpy() for c in ("at", "size", "context_a", "context_b"))
            found = repeated_starts(table.column("context").to_pylist(), at.astype(np.int64), size.astype(np.int64), length)
            edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            row, start = np.nonzero(edges == 1)
            stop = np.nonzero(edges == -1)[1] - 1
            yield pa.record_batch([pa.array(x) for x in (a[row], b[row], start.astype(np.int32), stop.astype(np.int32))], names=["context_a", "context_b", "start", "stop"])

    together = contexts.select("gram", "context_a", "context_b", "at", "size", "context").repartition("gram").sortWithinPartitions("gram")
    return together.mapInArrow(ranges, "context_a long, context_b long, start int, stop int")


def _counted_ranges(contexts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many contexts: count their strings one by one."""
    strings = contexts.select("context_a", "context_b", "context", F.explode(F.sequence(F.lit(0), "size")).alias("start"))
    string = F.substring(F.col("context"), F.col("start") + 1, F.lit(length))
    strings = strings.select("context_a", "context_b", "start", F.xxhash64(string).alias("a"), F.xxhash64(F.lit(1), string).alias("b"))
    again = strings.groupBy("a", "b").agg(F.count("*").alias("n")).filter("n > 1")
    return strings.join(again, ["a", "b"]).select("context_a", "context_b", "start", F.col("start").alias("stop"))


def repeated_spans(texts: DataFrame, length: int = LENGTH, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``text_a, text_b, spans``: what repeats in each of ``texts(text_a, text_b, text)``, as starts of strings."""
    grams = _anchors(texts, length).groupBy("gram").agg(F.sum("n").alias("n")).filter("n > 1")
    anchors = stored(_anchors(texts, length, bitmap_of(grams, "gram")), "anchors")
    place = [F.first(c).alias(c) for c in ("text_a", "text_b", "first", "at")]
    contexts = stored(anchors.groupBy("gram", "context_a", "context_b", "size").agg(F.sum("n").alias("n"), *place), "contexts")
    kinds = contexts.groupBy("gram").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    unlike = contexts.join(kinds, "gram")
    one_each = texts.groupBy("text_a", "text_b").agg(F.first("text").cast("binary").alias("text"))
    context = F.substring("text", F.col("first") + 1, F.col("size") + length).alias("context")
    partial = stored(unlike.join(one_each, ["text_a", "text_b"]).select("gram", "context_a", "context_b", "at", "size", "kinds", context), "partial-contexts")
    ranges = _sorted_ranges(partial.filter(F.col("kinds") <= group_rows), length)
    ranges = ranges.union(_counted_ranges(partial.filter(F.col("kinds") > group_rows), length))
    same = ["context_a", "context_b"]
    parts = anchors.join(ranges, same).select("text_a", "text_b", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("stop")).alias("stop"))
    whole = anchors.join(contexts.filter("n > 1").select(*same), same).select("text_a", "text_b", "first", "last")
    return parts.union(whole).distinct().groupBy("text_a", "text_b").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, kept, spans``: each text without the bytes that repeated strings cover.

    A string of ``length`` bytes repeats if it also starts anywhere else, in the
    same text or in another one, even if both overlap.  All its occurrences go,
    the first one too.  ``kept`` holds the remaining bytes, which may part a
    character; ``spans`` are the removed runs as ``start`` and ``stop`` in bytes.

    A missing text counts as empty.  Every row returns once: rows that repeat a
    text remove each other, whatever their ids, which may be missing.  Other
    columns are ignored.  Texts and contexts are told apart by 128-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"), text.alias("text"))
    spans = repeated_spans(texts.select("text_a", "text_b", "text"), length)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, sizes = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                data = text.as_buffer().to_pybytes()
                runs: list[list[int]] = []
                for start, stop in sorted((s["start"], s["stop"] + length) for s in found or ()):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(stop, runs[-1][1])
                    else:
                        runs.append([start, stop])
                borders = [0, *(x for run in runs for x in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))
                removed.append([{"start": a, "stop": b} for a, b in runs])
                sizes.append(len(data))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary())]
            columns.append(pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))))
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "kept", "spans"])

    joined = texts.join(spans, ["text_a", "text_b"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes long, kept binary, spans array<struct<start:long,stop:long>>")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the whole ``documents`` table: sizes and a digest of each text's rest."""
    found = remove_repeats(read(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.length("kept")
    return found.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
