"""Near-duplicate documents: a Jaccard join on word shingles with combination prefixes.

A document is the set of its five-word shingles; two documents link when the
shared part of their sets is at least three quarters of the union.  The join is
exact and never compares all documents:

1. Documents with equal sets are one *class*, and the join runs over classes.
2. Every shingle is dealt to one part of the hash range, packed in arrays,
   where shingles of a single class drop out; what stays is each class's list
   of shared shingles with their class counts.  A class with more than a
   quarter of unshared shingles can't link with anything and ends here.
3. A class orders its shingles from rare to frequent and indexes only a prefix.
   Rare shingles are indexed alone.  Frequent ones are split into ``g``
   subclasses by hash, the prefix is made ``g`` longer, and only *pairs*
   inside a subclass are indexed: ``g + 1`` shared frequent shingles must put
   two into one subclass, so no link is lost, while one common passage alone
   no longer makes two documents a candidate.
4. Each class is first verified against one leader that it shares many index
   entries with, and those that still meet other components against a few
   more.  Classes that this connects need no further comparison with each
   other.  Any other class that shares an entry with a larger component, and
   has enough shingles left to be similar, is verified against all of it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.components import connected_components
from casebook.llm.tables import read, stored
from casebook.llm.words import SMALL_BLOCK_BYTES, blocks, mixed, separators, utf8, word_hashes, word_spans

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# A shingle of more classes than this is indexed in pairs.
FREQUENT = 16
# Shingles that one packed batch holds in more classes than this skip the
# count, so that no part of the hash range gets all rows of a common passage.
PASSAGE_IN_BATCH = 64
# Leaders that a class not yet connected is compared with, and classes of each
# side that one task holds when the last ones are verified.
LEADERS = 8
BLOCK_CLASSES = 1024
BROADCAST_KEYS = 200_000  # of eight bytes
# One hash range is counted in so many steps, which bounds a task's memory.
COUNT_STEPS = 16
_EVERYWHERE = 2**31 - 1
_PACK_SHINGLES = 1 << 19


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text's begin."""
    data, offsets = utf8(texts)
    starts, ends, first = word_spans(data, offsets, separators("space"))
    words = word_hashes(data, starts, ends)
    n_words = np.diff(first)
    rolling = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        rolling = mixed(rolling + words[k : k + len(rolling)])
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    shingles = np.zeros(bounds[-1], np.uint64)
    for i in np.flatnonzero(counts):
        own = shingles[bounds[i] : bounds[i + 1]]
        if n_words[i] >= size:
            own[:] = rolling[first[i] : first[i] + len(own)]
            own.sort()
        else:
            own[0] = n_words[i]
            for word in words[first[i] : first[i + 1]]:
                own[:] = mixed(own + word)
    text_of = np.repeat(np.arange(len(counts)), counts)
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text_of[1:] != text_of[:-1])
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key per set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles), dtype=np.uint64)])
    return mixed((sums[bounds[1:]] - sums[bounds[:-1]]) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, limit=SMALL_BLOCK_BYTES):
        shingles, bounds = shingle_sets(block.column("text"))
        sizes = np.diff(bounds)
        keys = pa.array(set_keys(shingles, bounds), mask=sizes == 0)
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(sizes), keys], ["doc_id", "n_shingles", "set_key"])


def _short(numbers: np.ndarray) -> bytes:
    """The lower six bytes of each 64-bit number."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _long(raw: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(raw) // 6, 8), np.uint8)
    wide[:, :6] = raw.reshape(-1, 6)
    return wide.view("<u8").ravel()


def _joined(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    """The numbers in all values of a binary column, end to end."""
    return np.frombuffer(b"".join(x.as_buffer() for x in table.column(name)), dtype)


# Rows that deal out the shingles of many sets: which part of the hash range
# they belong to, each set's key, its number of shingles here, and these.
PACKED = "part long, set_keys binary, counts binary, shingles binary, everywhere binary"


def _pack(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal the shingles of many documents to ``parts`` hash ranges, one row per range.

    Shingles travel as the lower six bytes of their hash; the part adds the
    bits that tell more of them apart in larger inputs.  Part numbers from
    ``parts`` on hold shingles known to be common, those from ``2 * parts`` on
    the whole size of each set.
    """

    def row(part: int, keys: np.ndarray, owner: np.ndarray, shingles: np.ndarray, everywhere: np.ndarray) -> tuple:
        held, counts = np.unique(owner, return_counts=True)
        return part, keys[held].tobytes(), counts.astype(np.int32).tobytes(), _short(shingles), _short(everywhere)

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys = np.concatenate([set_keys(s, b) for s, b in held])
        sizes = np.concatenate([np.diff(b) for _, b in held]).astype(np.int32)
        shingles = np.concatenate([s for s, _ in held])
        held.clear()  # a batch is large, so what is no longer needed goes at once
        is_first = np.zeros(len(keys), bool)
        is_first[np.unique(keys, return_index=True)[1]] = True
        owner = np.repeat(np.arange(len(keys), dtype=np.int32), sizes)
        if not is_first.all():
            kept = is_first[owner]
            owner, shingles = owner[kept], shingles[kept]
        spread = int(keys[0]) % parts
        rows = [(2 * parts + spread, keys[is_first].tobytes(), sizes[is_first].tobytes(), b"", b"")]
        ordered = np.sort(shingles)
        common = np.unique(ordered[PASSAGE_IN_BATCH:][ordered[PASSAGE_IN_BATCH:] == ordered[:-PASSAGE_IN_BATCH]])
        del ordered
        part, common_part = (((x >> np.uint64(48)) % np.uint64(parts)).astype(np.int32) for x in (shingles, common))
        if len(common):
            found = np.isin(shingles, common)
            for p in np.unique(common_part).tolist():  # the part is needed to name the shingle
                own = found & (part == p)
                rows.append((parts + (spread + p) % parts, *row(p, keys, owner[own], shingles[own], np.array([p], np.uint64))[1:]))
            owner, shingles, part = owner[~found], shingles[~found], part[~found]
        order = np.argsort(part, kind="stable")
        owner, shingles = owner[order], shingles[order]
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        for p in range(parts):
            own, marks = slice(cuts[p], cuts[p + 1]), common[common_part == p]
            if cuts[p] < cuts[p + 1] or len(marks):
                rows.append(row(p, keys, owner[own], shingles[own], marks))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["part", "set_keys", "counts", "shingles", "everywhere"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for block in blocks(batches, limit=SMALL_BLOCK_BYTES):
            shingles, bounds = shingle_sets(block.column("text"))
            if len(shingles):
                held.append((shingles, bounds))
                n += len(shingles)
            if n >= _PACK_SHINGLES:
                yield packed(held)
                held, n = [], 0
        if n:
            yield packed(held)

    return run


def _shared_in_part(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Within one hash range, keep the shingles that several classes hold, with their class counts.

    The result is dealt out anew, by set.
    """

    def counted(keys: np.ndarray, entry: np.ndarray, shingles: np.ndarray, everywhere: np.ndarray) -> tuple:
        pair = mixed(shingles + mixed(keys.view(np.uint64))[entry])  # equal sets of other batches
        once = np.sort(np.unique(pair, return_index=True)[1])
        entry, shingles = entry[once], shingles[once]
        _, at, classes = np.unique(shingles, return_inverse=True, return_counts=True)
        classes = np.where(np.isin(shingles, everywhere), _EVERYWHERE, classes[at])
        kept = classes > 1
        return entry[kept], shingles[kept], classes[kept].astype(np.int32)

    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        keys, counts = _joined(table, "set_keys", np.int64), _joined(table, "counts", np.int32)
        if part >= 2 * parts:
            keys, at = np.unique(keys, return_index=True)
            entry, shingles, classes = np.arange(len(keys)), np.zeros(len(keys), np.uint64), -counts[at]
        else:
            shingles, marks = (_long(_joined(table, name, np.uint8)) for name in ("shingles", "everywhere"))
            entry = np.repeat(np.arange(len(keys), dtype=np.int32), counts)
            if part >= parts:
                home = np.repeat(marks, pc.binary_length(table.column("shingles")).to_numpy() // 6)
                classes = np.full(len(shingles), _EVERYWHERE, np.int32)
            else:
                home, everywhere = np.uint64(part), np.unique(marks)
                step = (shingles % np.uint64(COUNT_STEPS)).astype(np.uint8)
                found = [counted(keys, entry[step == k], shingles[step == k], everywhere) for k in range(COUNT_STEPS)]
                entry, shingles, classes = (np.concatenate(x) for x in zip(*found, strict=True))
            shingles = shingles + (home << np.uint64(48))
        target = (mixed(keys.view(np.uint64)) % np.uint64(parts)).astype(np.int32)[entry]
        order = np.lexsort((entry, target))
        target, entry, shingles, classes = target[order], entry[order], shingles[order], classes[order].astype(np.int32)
        cuts = np.searchsorted(target, np.arange(parts + 1))
        rows = []
        for p in np.unique(target).tolist():
            own = slice(cuts[p], cuts[p + 1])
            held, n = np.unique(entry[own], return_counts=True)
            rows.append((p, keys[held].tobytes(), n.astype(np.int32).tobytes(), shingles[own].tobytes(), classes[own].tobytes()))
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
        return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["part", "set_keys", "counts", "shingles", "classes"])

    return run


def index_entries(shingles: np.ndarray, classes: np.ndarray, n: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index entries of one set, given its shared shingles and in how many sets each occurs.

    The second array bounds, for each entry, how many shingles two sets can
    share if this is the first entry that they have in common.  The third says
    which entries are of the set's own size band: two sets meet in the smaller
    one's band, so one of the two must be.
    """
    missing = n - -(-percent * n // 100)  # shingles that a linked set may lack
    order = np.lexsort((shingles, classes))
    ranked, frequent = shingles[order], classes[order] > FREQUENT
    unshared = n - len(ranked)  # they come first in the order and are in no other set
    plain = missing + 1 - unshared
    if plain <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    rest = len(ranked) - np.arange(len(ranked))
    if not frequent[:plain].any():
        return ranked[:plain], rest[:plain], np.ones(plain, bool)
    band = int(math.log(n) / math.log(100 / percent) + 1e-9)  # sizes of linked sets lie in one band or two adjacent ones
    alone = np.flatnonzero(~frequent[: plain + max(1, int((100 / percent) ** band / 8))])
    entries, own_band = [ranked[alone]], [np.ones(len(alone), bool)]
    for b in (band, band - 1):
        groups = max(1, int((100 / percent) ** b / 8))
        often = ranked[: plain + groups][frequent[: plain + groups]]
        group = mixed(often) % np.uint64(groups)
        by_group = np.lexsort((often, group))
        often, group = often[by_group], group[by_group]
        for step in range(1, len(often)):
            same = group[step:] == group[:-step]
            if not same.any():
                break
            entries.append(mixed(mixed(often[:-step][same]) + often[step:][same] + np.uint64(b + 2)))
            own_band.append(np.full(len(entries[-1]), b == band))
    found = np.concatenate(entries)
    return found, np.concatenate([rest[alone], np.full(len(found) - len(alone), len(ranked))]), np.concatenate(own_band)


def _index(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Put the sets of one part together and index those that can link."""

    def run(table: pa.Table) -> pa.Table:
        keys, at = np.unique(_joined(table, "set_keys", np.int64), return_inverse=True)
        owner = np.repeat(at.astype(np.int32), _joined(table, "counts", np.int32))
        order = np.argsort(owner, kind="stable")
        shingles, classes = (_joined(table, c, kind)[order] for c, kind in (("shingles", np.uint64), ("classes", np.int32)))
        bounds = np.searchsorted(owner[order], np.arange(len(keys) + 1))
        rows = []
        for k, key in enumerate(keys.tolist()):
            own, often = shingles[bounds[k] : bounds[k + 1]], classes[bounds[k] : bounds[k + 1]]
            n = -int(often.min())  # a set's size travels as a negative count
            if (len(own) - 1) * 100 < percent * n:
                continue
            own, once = np.unique(own[often > 0], return_index=True)
            entries, rest, own_band = index_entries(own, often[often > 0][once], n, percent)
            if len(entries):
                rows.append((key, n, n - len(own), own.view(np.int64), entries.view(np.int64), rest, own_band))
        kinds = (pa.int64(), pa.int32(), pa.int32(), *[pa.list_(pa.int64())] * 3, pa.list_(pa.bool_()))
        return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["set_key", "n", "unshared", "shingles", "entries", "rest", "own_band"])

    return run


def _of_keys(sets: DataFrame, keys: DataFrame) -> DataFrame:
    """The sets that ``keys`` names.

    Up to ``BROADCAST_KEYS`` keys are sent to the sets, so that only the sets
    needed are moved; beyond that both sides are joined by key.
    """
    keys = keys.toDF("set_key").distinct()
    return sets.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, "set_key", "left_semi")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough."""
    pairs = stored(pairs, "pairs")
    sets = _of_keys(sets, pairs.select("a").union(pairs.select("b")))
    side = lambda name: sets.select(F.col("set_key").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"set_{name}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .filter(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared))
        .select("a", "b")
    )


def _leader_pairs(entries: DataFrame, leaders_per_entry: int) -> DataFrame:
    """Each class with the leaders of other components that it meets at most index entries.

    An entry is led by the class with the smallest share of unshared shingles,
    as the least edited copy is similar to most others; for several leaders
    the classes are first dealt into that many groups.
    """
    group = F.pmod(F.xxhash64("set_key"), F.lit(leaders_per_entry))
    leaders = entries.groupBy("entry", group.alias("group")).agg(
        F.min(F.struct(F.col("unshared") / F.col("n"), "set_key", "component")).alias("leader")
    )
    return (
        entries.join(leaders, "entry")
        .filter("component != leader.component")
        .groupBy(F.col("set_key").alias("a"), "group", F.col("leader.set_key").alias("leader"))
        .count()
        .groupBy("a", "group")
        .agg(F.max_by("leader", F.struct("count", "leader")).alias("b"))
        .select("a", "b")
    )


def _placed(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Adds each class's component and the number of classes in it."""
    sizes = components.groupBy("component").agg(F.count("*").alias("members"))
    known = components.join(sizes, "component").withColumnRenamed("node", "set_key")
    return rows.join(known, "set_key", "left").withColumns(
        {"component": F.coalesce("component", "set_key"), "members": F.coalesce("members", F.lit(1))}
    )


def _open_entries(entries: DataFrame, components: DataFrame) -> DataFrame:
    """The index entries at which several components still meet."""
    placed = _placed(entries, components)
    several = placed.groupBy("entry").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    return placed.join(several.select("entry"), "entry", "left_semi")


def _block_links(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Links between one block of a home's classes and one block of those that probe it.

    One link per probing class and component is enough, and none is needed
    within a component.
    """

    def run(members: pa.Table, probes: pa.Table) -> pa.Table:
        links = []
        if len(members) and len(probes):
            members = members.combine_chunks()
            keys, n, component = (members.column(c).to_numpy() for c in ("set_key", "n", "component"))
            lists = members.column("shingles").combine_chunks()
            held = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(len(keys)), np.diff(lists.offsets.to_numpy()))
            order = np.argsort(held, kind="stable")
            held, owner = held[order], owner[order]
            for key, size, own_component, shingles in zip(*(probes.column(c) for c in ("set_key", "n", "component", "shingles")), strict=True):
                own = shingles.values.to_numpy()
                low, high = np.searchsorted(held, own), np.searchsorted(held, own, side="right")
                at = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
                shared = np.bincount(owner[at], minlength=len(keys))
                linked = (100 * shared >= percent * (n + size.as_py() - shared)) & (component != own_component.as_py())
                _, first = np.unique(component[linked], return_index=True)
                links += [(key.as_py(), int(x)) for x in keys[linked][first]]
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in range(2)], names=["a", "b"])

    return run


def _homes(entries: DataFrame) -> DataFrame:
    """``(set_key, component, home)``: the largest component that each class meets at any entry."""
    largest = entries.groupBy("entry").agg(F.max(F.struct("members", "component")).alias("largest"))
    return entries.join(largest, "entry").groupBy("set_key", "component").agg(F.max("largest")["component"].alias("home"))


def _remaining_links(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar classes of different components that share an index entry.

    Much edited copies of one text meet each other at many entries without
    being similar.  They have one home, the largest component around, so a
    class probes a few homes instead of every class that it meets.  Homes and
    their probes are compared block by block, and only links make rows.
    """
    homes = stored(_homes(entries), "homes")
    place = F.struct("members", "component")
    met = entries.join(homes.select("set_key", "home"), "set_key").groupBy("entry", "home").agg(
        F.max(place).alias("largest"), F.max("rest").alias("most_rest"), F.min("n").alias("least_n"), F.bool_or("own_band").alias("home_band")
    )
    most = F.least("rest", "most_rest")  # shingles that the class can share with any other of that home
    probes = (
        entries.join(met, "entry")
        .filter((F.col("largest") > place) & (F.col("own_band") | F.col("home_band")))
        .filter(most * 100 >= (F.col("n") + F.col("least_n") - most) * percent)
        .select("home", "set_key", "component")
        .distinct()
    )
    probes = stored(probes, "probes")
    blocks_of = lambda rows, name: rows.groupBy("home").agg(F.ceil(F.count("*") / BLOCK_CLASSES).alias(name))
    grid = blocks_of(homes, "rows").join(blocks_of(probes, "columns"), "home")

    def dealt(classes: DataFrame, own: str, across: str) -> DataFrame:
        """Each class in one of its own side's blocks, once for every block of the other side."""
        placed = classes.join(grid, "home").select(
            "home", "set_key", "component", F.pmod(F.xxhash64("set_key"), own).alias(own), F.explode(F.sequence(F.lit(1).cast("long"), across)).alias(across)
        )
        placed = stored(placed.withColumn(across, F.col(across) - 1), "blocks")
        content = _of_keys(sets.select("set_key", "n", "shingles"), placed.select("set_key"))
        columns = "home", "rows", "columns", "set_key", "component", "n", "shingles"
        return placed.join(content, "set_key").select(*columns).toDF(*columns)  # named anew, as both sides come from the same sets

    return (
        dealt(homes, "rows", "columns")
        .groupBy("home", "rows", "columns")
        .cogroup(dealt(probes, "columns", "rows").groupBy("home", "rows", "columns"))
        .applyInArrow(_block_links(percent), "a long, b long")
    )


def near_duplicates(documents: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Other
    columns are ignored.  A null text counts as empty; a text without words has
    no shingles and stands alone; one of fewer than five words is a single
    shingle.  Repeated rows are rows of one class; a row with a null
    ``doc_id`` is kept and names no component.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    described = stored(texts.mapInArrow(_describe_sets, "doc_id long, n_shingles long, set_key long"), "sets", texts=True)
    packed = texts.select("text").mapInArrow(_pack(parts), PACKED)
    shared = packed.groupBy("part").applyInArrow(
        _shared_in_part(parts), "part long, set_keys binary, counts binary, shingles binary, classes binary"
    )
    sets = stored(
        shared.groupBy("part").applyInArrow(
            _index(percent), "set_key long, n int, unshared int, shingles array<long>, entries array<long>, rest array<long>, own_band array<boolean>"
        ),
        "candidates",
        texts=True,
    )
    exploded = sets.select("set_key", "n", "unshared", F.explode(F.arrays_zip("entries", "rest", "own_band")).alias("e"))
    entries = exploded.select("set_key", "n", "unshared", F.col("e.entries").alias("entry"), F.col("e.rest").alias("rest"), F.col("e.own_band").alias("own_band"))
    alone = entries.withColumn("component", F.col("set_key"))
    links = stored(_verified(_leader_pairs(alone, 1), sets, percent), "links")
    components = connected_components(links)
    still_open = stored(_open_entries(entries, components), "open-entries")
    more = _leader_pairs(still_open, LEADERS)
    links = links.union(stored(_verified(more, sets, percent), "links"))
    components = connected_components(links)
    still_open = stored(_open_entries(still_open.drop("component", "members"), components), "open-entries")
    rest = _remaining_links(still_open, sets, percent)
    components = connected_components(links.union(stored(rest, "links"))).withColumnRenamed("node", "set_key")
    classes = described.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_doc"))
    linked = classes.join(components, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = linked.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = linked.join(smallest, "component").select("set_key", "component_id")
    return described.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read(spark, folder, "documents"))
