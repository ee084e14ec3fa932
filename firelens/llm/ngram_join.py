"""Near-duplicate documents by an exact Jaccard join of their word n-gram sets, with prefix trees.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least 0.75. All sets list
their shingles in one global order, frequent ones first. Two sets can only be that similar if they share one of
their rarest shingles, the last quarter of each list; this gives the candidates. Candidate sets are stored in
prefix trees, where lists with a common beginning share its path: a set is compared with a whole tree at once,
overlaps of shared paths are counted once, and a subtree is left out when even a full match of the remaining
shingles could not reach the threshold.

Only components are asked for, not all links. So in a first round each set is compared with one other set per
shared shingle. What this joins counts as one group from then on, and the second round compares only groups that are
still apart and share a rare shingle, each set with each. This loses no link between groups, and a group of very
many near copies never has all its pairs compared.

Many texts share a few rare shingles without being near duplicates. Each set therefore has a short row of parity bits,
of which every shingle turns one. Two sets differ in at least as many shingles as bits, so most candidates are left out
before any set is fetched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firelens.llm.texts import LOWER, column, find_words, hash_shingles, hash_words, map_batches, mix, release_memory, shuffle_cleanup, small_batches, store, text_bytes
from firelens.operators.components import connected_components
from firelens.session import run_folder, ship_package, table_path

#: Words in a shingle.
SHINGLE = 5
#: Sets a and b link when 7 * overlap >= 3 * (a + b), which is a Jaccard similarity of at least 3 / 4.
OVERLAP, LENGTHS = 7, 3
#: Counters of the frequency sketch, as a power of two, each of two bytes and with this greatest value. More of them
#: only make the order better and leave fewer candidates; they never change the result.
SKETCH_BITS = 24
MOST = 65_535
_SKETCH_ROWS = 64
#: To find places where several sets meet, tasks sort places into ranges by their first ``RANGE_BITS`` bits and pass on
#: the next 32 of each. What they find is marked by the first ``MARK_BITS`` bits of a place.
RANGE_BITS, MARK_BITS = 10, 27
#: Places that a task gathers before it passes them on.
MOST_PLACES = 2_000_000
#: Sets in one prefix tree, and sets compared with it together.
TREE_SETS = 1000
#: Columns of 64 parity bits each.
PARITIES = [f"parity_{i}" for i in range(16)]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes, with A-Z in lower case; none for null or a text without words."""
    raw, offsets = text_bytes(texts)
    raw = LOWER[raw]
    words = find_words(raw, offsets)
    shingles, first = hash_shingles(hash_words(raw, words), words.first, SHINGLE)
    return [np.unique(shingles[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit number that stands for a set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


def row_keys(ids: pa.Array, sets: np.ndarray) -> np.ndarray:
    """A signed 64-bit number for each document, made of its id and its set."""
    return mix(pc.fill_null(ids, 0).to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + sets.view(np.uint64)).view(np.int64)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts of two bytes each, as a bit for each that is not zero, followed by these."""
    return np.packbits(counts > 0).tobytes() + counts[counts > 0].tobytes()


def unpack_counts(data: bytes, n: int) -> np.ndarray:
    """The ``n`` counts, a multiple of eight, that ``pack_counts`` packed."""
    counts = np.zeros(n, np.uint16)
    counts[np.unpackbits(np.frombuffer(data, np.uint8, n // 8)).astype(bool)] = np.frombuffer(data, np.uint16, offset=n // 8)
    return counts


def count_in_sketch(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], summary: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """How many hashes fall into each of a fixed number of slots, over all rows, up to ``MOST``, as ``summary`` puts it.

    Each task counts its own rows, and Spark adds the counts up; the result always has the same size. Few slots are
    filled in one task, so it passes on a bit for each slot and counts of the filled ones only, part by part. Only the
    summary, of a byte or less for each slot, comes to Spark's driver.
    """
    ship_package(rows.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.uint16)
        for batch in (part for whole in batches for part in small_batches(whole)):
            slots, counts = np.unique(_slots(hashes_of(batch)), return_counts=True)
            total[slots] = np.minimum(counts + total[slots], MOST)
        for i, part in enumerate(np.split(total, _SKETCH_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([pack_counts(part)], pa.binary())], ["part", "counts"])
        del total, part
        release_memory()

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros((1 << SKETCH_BITS) // _SKETCH_ROWS, np.int64), 0
        for batch in parts:
            part = column(batch, "part")[0].as_py()
            for counts in column(batch, "counts"):
                total = np.minimum(total + unpack_counts(counts.as_py(), len(total)), MOST)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([summary(total).tobytes()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    parts = rows.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema)
    return _collect_parts(parts, _SKETCH_ROWS, len(summary(np.zeros((1 << SKETCH_BITS) // _SKETCH_ROWS, np.int64))))


def _collect_parts(parts: DataFrame, n: int, size: int) -> np.ndarray:
    """``n`` numbered parts of ``size`` bytes in a row; a part that is missing is all zeros."""
    whole = np.zeros((n, size), np.uint8)
    with shuffle_cleanup(parts.sparkSession):
        for part, data in parts.select("*").collect():  # a new query, as an older one would keep its files
            whole[part] = np.frombuffer(data, np.uint8)
    return whole.ravel()


def _marked(spark: SparkSession, bits: np.ndarray, n_bits: int) -> Callable[[np.ndarray], np.ndarray]:
    """A test for numbers whose first ``n_bits`` bits are the place of a bit that is set."""
    sent = spark.sparkContext.broadcast(bits)

    def test(numbers: np.ndarray) -> np.ndarray:
        slots = (numbers.view(np.uint64) >> np.uint64(64 - n_bits)).astype(np.int64)
        return (sent.value[slots >> 3] >> (7 - slots % 8).astype(np.uint8) & 1).astype(bool)

    return test


def in_sketch(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test for numbers that may be in the only column of ``keys``: never wrong for one that is, rarely for others.

    It spares Spark from moving rows that a join would drop; what it sends to every task always has the same size.
    """
    bits = count_in_sketch(keys, lambda batch: batch.column(0).to_numpy().view(np.uint64), lambda counts: np.packbits(counts > 0))
    return _marked(keys.sparkSession, bits, SKETCH_BITS)


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Steps between sorted 32-bit numbers, first bytes first, then second ones and so on, as high ones are mostly zero."""
    return np.diff(numbers, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    """The numbers that ``pack_sorted`` packed."""
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel(), dtype=np.uint32)


def found_twice(rows: DataFrame, places_of: Callable[[pa.RecordBatch], np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """A test for places that ``places_of`` gives more than once over all rows: never wrong for these, rarely for others.

    Most places belong to one set only. Four bytes for each are enough to tell, so this moves far less than rows with
    whole numbers would.
    """
    ship_package(rows.sparkSession)
    ranges = 1 << RANGE_BITS
    bounds = np.arange(1, ranges, dtype=np.uint64) << np.uint64(64 - RANGE_BITS)

    def pack(gathered: list[np.ndarray]) -> pa.RecordBatch:
        places = np.concatenate(gathered)
        places.sort()
        short = (places >> np.uint64(32 - RANGE_BITS)).astype(np.uint32)
        parts = [pack_sorted(part) for part in np.split(short, np.searchsorted(places, bounds))]
        return pa.RecordBatch.from_arrays([pa.array(range(ranges), pa.int32()), pa.array(parts, pa.binary())], ["part", "places"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        for batch in (part for whole in batches for part in small_batches(whole)):
            gathered.append(places_of(batch))
            if sum(map(len, gathered)) > MOST_PLACES:
                yield pack(gathered)
                gathered = []
        if gathered:
            yield pack(gathered)
        del gathered
        release_memory()

    def mark(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, places = 0, []
        for batch in parts:
            part = column(batch, "part")[0].as_py()
            places += [unpack_sorted(data.as_py()) for data in column(batch, "places")]
        found = np.sort(np.concatenate(places))
        marks = np.zeros(1 << (MARK_BITS - RANGE_BITS), bool)
        marks[found[1:][found[1:] == found[:-1]] >> np.uint32(32 + RANGE_BITS - MARK_BITS)] = True
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(marks).tobytes()], pa.binary())], ["part", "marks"])

    parts = rows.mapInArrow(gather, "part int, places binary").groupBy("part").applyInArrow(mark, "part int, marks binary")
    return _marked(rows.sparkSession, _collect_parts(parts, ranges, 1 << (MARK_BITS - RANGE_BITS - 3)), MARK_BITS)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Bits that say of each slot whether an odd number of the set's shingles falls into it, as signed 64-bit numbers."""
    size = 64 * len(PARITIES)
    return np.packbits(np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size) & 1).view(np.int64)


def group_traits(sets: DataFrame, group: str) -> DataFrame:
    """For each group of sets, its number of sets, the length of its longest, and the parity bits that all or any of them have."""
    bits = [f(name).alias(f"{kind}_{name}") for name in PARITIES for f, kind in ((F.bit_and, "all"), (F.bit_or, "any"))]
    traits = sets.groupBy(group).agg(F.count("*").alias("size"), F.max("n_shingles").alias("longest"), *bits)
    return traits.select(group, F.struct(*traits.columns[1:]).alias("traits"))


def could_link(a: str, b: str) -> Column:
    """Whether a set of one group may link with one of the other, by the traits ``a`` and ``b`` of the groups.

    Linked sets differ in at most a seventh of their lengths together, and in at least as many shingles as parity bits.
    """
    apart = " + ".join(f"bit_count(({a}.all_{p} & ~{b}.any_{p}) | ({b}.all_{p} & ~{a}.any_{p}))" for p in PARITIES)
    return F.expr(f"{OVERLAP} * ({apart}) <= {OVERLAP - 2 * LENGTHS} * ({a}.longest + {b}.longest)")


def in_global_order(shingles: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """A set's shingles, frequent ones first; the hash decides between equally frequent ones."""
    return shingles[np.lexsort((shingles, -frequency[_slots(shingles)].astype(np.int64)))]


def rare_part(shingles: np.ndarray) -> np.ndarray:
    """The end of an ordered set in which any set that links with it has a shingle too."""
    least = -(-LENGTHS * len(shingles) // (OVERLAP - LENGTHS))  # overlap with the smallest set that could link
    return shingles[least - 1 :]


def meeting_places(shingles: np.ndarray) -> np.ndarray:
    """Numbers of which two sets share one if they link: a rare shingle together with a class of set sizes.

    Linked sets differ in size by a factor of at most 4 / 3. Classes are a little more than twice as wide and come in
    two rows, one shifted by half a class, so both sizes are in one class of either row. Sets of other sizes do not meet.
    """
    size = np.log(len(shingles)) / np.log(1.8)
    rare = rare_part(shingles)
    classes = np.array([2 * np.floor(size), 2 * np.floor(size + 0.5) + 1]).astype(np.uint64) + np.uint64(1)
    return mix(rare[None, :] + classes[:, None] * np.uint64(0x9E3779B97F4A7C15)).ravel()


class PrefixTree:
    """Ordered sets as a prefix tree in flat form: sorted lists, and how long a path each shares with the one before."""

    def __init__(self, keys: list[int], sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.keys, self.sets = [keys[i] for i in order], [sets[i] for i in order]
        self.longest = max(map(len, sets))
        self.shared = [0]
        for a, b in zip(self.sets, self.sets[1:]):
            length = min(len(a), len(b))
            differs = np.flatnonzero(a[:length] != b[:length])
            self.shared.append(int(differs[0]) if len(differs) else length)

    def links(self, shingles: np.ndarray) -> Iterator[int]:
        """The keys of all sets in the tree that link with the given one."""
        own, size = np.sort(shingles), len(shingles)
        overlap, path, pruned = np.zeros(1, np.int64), 0, None
        for key, other, shared in zip(self.keys, self.sets, self.shared):
            path = min(path, shared)  # the part of the last counted path that this set shares
            if pruned is not None and path >= pruned:
                continue
            rest = other[path:]
            at = np.minimum(np.searchsorted(own, rest), size - 1)
            overlap = np.concatenate([overlap[: path + 1], overlap[path] + np.cumsum(own[at] == rest)])
            # Below each place of the path, could a set of the best possible length still link?
            depth = np.arange(len(overlap))
            length = np.minimum(self.longest, size - overlap + depth)
            hopeless = np.flatnonzero(OVERLAP * (overlap + length - depth) < LENGTHS * (size + length))
            pruned = int(hopeless[0]) if len(hopeless) else None
            path = len(other)
            if OVERLAP * int(overlap[-1]) >= LENGTHS * (size + path):
                yield key


def compare_groups(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the sets of each group that are stored in a tree and those compared with it.

    ``groups`` has ``group``, ``set`` and ``stored``, with a bounded number of rows per group; ``sets`` has ``set``
    and ``shingles``, perhaps more than once. Spark deals out many groups to a task together.
    """
    tasks = max(64, groups.count() // 500)
    rows = groups.join(sets.dropDuplicates(["set"]), "set").withColumn("task", F.expr(f"pmod(xxhash64(group), {tasks})"))

    def compare(table: pa.Table) -> pa.Table:
        keys, groups_, stored = (table[name].to_numpy() for name in ("set", "group", "stored"))
        found: list[tuple[int, int]] = []
        order = np.argsort(groups_, kind="stable")
        for rows_ in np.split(order, np.flatnonzero(np.diff(groups_[order])) + 1):
            data = {i: np.frombuffer(table["shingles"][int(i)].as_py(), np.uint64) for i in rows_}
            inside = [i for i in rows_ if stored[i]]
            if not inside:
                continue
            tree = PrefixTree([int(keys[i]) for i in inside], [data[i] for i in inside])
            found += [(int(keys[i]), key) for i in rows_ if not stored[i] for key in tree.links(data[i])]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.select("task", "group", "set", "stored", "shingles").groupBy("task").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the lowest ``doc_id`` that links lead to, for every document.

    Copies are one set from the start. Documents without words link with nothing. Steps write their results under
    the session's checkpoint folder.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "ngram-join")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return store(rows, f"{folder}/{name}")

    def name_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(column(batch, "text"))
        keys = np.array([*map(set_key, sets)], np.int64)
        named = pa.array(keys, mask=np.array([not len(s) for s in sets]))
        parities = map(pa.array, np.array([*map(parity_bits, sets)]).T.copy())
        ids = column(batch, "doc_id")
        columns = [ids, named, pa.array(row_keys(ids, keys)), pa.array([*map(len, sets)], pa.int64()), *parities]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "set", "row", "n_shingles", *PARITIES])

    schema = ", ".join(f"{name} long" for name in ["doc_id", "set", "row", "n_shingles", *PARITIES])
    members = stored(map_batches(texts, name_sets, schema), "members")
    # Copies have one set, so from here on one document for each set is enough.
    is_first = in_sketch(members.where("set is not null").groupBy("set").agg(F.min("row").alias("row")).select("row"))
    levels = count_in_sketch(
        texts.select("text"),
        lambda batch: np.concatenate([np.zeros(0, np.uint64), *shingle_sets(column(batch, "text"))]),
        lambda counts: (15 * np.log2(counts + np.float32(1))).astype(np.uint8),  # fine steps, in a byte each
    )
    frequency = spark.sparkContext.broadcast(levels)

    def distinct_sets(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
        """The batch's sets by their keys, mostly without those that another document stands for."""
        sets = shingle_sets(column(batch, "text"))
        keys = np.array([*map(set_key, sets)], np.int64)
        return {int(keys[i]): sets[i] for i in np.flatnonzero(is_first(row_keys(column(batch, "doc_id"), keys))) if len(sets[i])}

    def places(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Where the batch's sets can meet others, and the key of the set for each such place."""
        sets = {key: meeting_places(in_global_order(s, frequency.value)) for key, s in distinct_sets(batch).items()}
        keys = np.repeat(np.array([*sets], np.int64), np.array([*map(len, sets.values())], np.int64))
        return np.concatenate([np.zeros(0, np.uint64), *sets.values()]), keys

    is_shared = found_twice(texts, lambda batch: places(batch)[0])

    def shared_places(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, keys = places(batch)
        shared = is_shared(found)
        return pa.RecordBatch.from_arrays([pa.array(found[shared].view(np.int64)), pa.array(keys[shared])], ["shingle", "set"])

    there = Window.partitionBy("shingle")
    meetings = map_batches(texts, shared_places, "shingle long, set long")
    meetings = meetings.withColumns({"first": F.min("set").over(there), "last": F.max("set").over(there)})
    meetings = stored(meetings.where("first < last").drop("last"), "meetings")

    def fetch_sets(groups: DataFrame) -> DataFrame:
        """The shingles of all sets that ``groups`` has."""
        is_wanted = in_sketch(groups.select("set"))

        def wanted_sets(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            sets = distinct_sets(batch)
            keys = np.array([*sets], np.int64)
            keys = keys[is_wanted(keys)]
            data = pa.array([in_global_order(sets[key], frequency.value).tobytes() for key in keys.tolist()], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(keys), data], ["set", "shingles"]) if len(keys) else None

        return map_batches(texts, wanted_sets, "set long, shingles binary")

    # First round: every set with the first set that shares a rare shingle, in trees of bounded size.
    met = members.join(meetings.select("set").distinct(), "set", "left_semi").dropDuplicates(["set"]).drop("doc_id", "row")
    met = stored(met, "met")
    traits = group_traits(met, "set")
    pairs = meetings.where("set <> first").select("first", "set").distinct()
    pairs = pairs.join(traits.withColumnRenamed("traits", "own"), "set").join(traits.withColumnRenamed("set", "first"), "first")
    pairs = stored(pairs.where(could_link("own", "traits")).select("first", "set"), "pairs")
    sizes = pairs.groupBy("first").agg(F.ceil(F.count("*") / TREE_SETS).alias("trees"))
    pairs = pairs.join(sizes, "first").withColumn("group", F.expr("xxhash64(first, pmod(xxhash64(set), trees))"))
    trees = pairs.select("group", "set", F.lit(True).alias("stored"))
    against = pairs.select("group", F.col("first").alias("set"), F.lit(False).alias("stored")).distinct()
    groups = stored(trees.unionAll(against), "groups-1")
    links = stored(compare_groups(groups, fetch_sets(groups)), "links-1")
    roots = stored(connected_components(links, f"{folder}/components-1"), "roots-1")

    # Second round: groups that are still apart and meet at a rare shingle, the smaller against trees of the larger.
    grouped = met.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    traits = stored(group_traits(grouped, "root"), "traits")
    grouped = stored(grouped.select("set", "root"), "grouped")
    at = stored(meetings.select("shingle", "set").join(grouped, "set").select("shingle", "root").distinct(), "places")
    # Texts that share a passage share many shingles. Of shingles at which the same groups meet, one is enough.
    names = [F.bit_xor(F.xxhash64("root", F.lit(i))).alias(f"name_{i}") for i in range(2)]
    several = at.groupBy("shingle").agg(F.count("*").alias("groups"), *names).where("groups > 1")
    several = several.groupBy("groups", "name_0", "name_1").agg(F.min("shingle").alias("shingle")).select("shingle")
    at = stored(at.join(several, "shingle").join(traits, "root"), "several")
    order = F.expr("struct(x.traits.size, x.root) < struct(y.traits.size, y.root)")
    apart = at.alias("x").join(at.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & order & could_link("x.traits", "y.traits"))
    trees = F.ceil(F.col("y.traits.size") / TREE_SETS).alias("trees")
    apart = stored(apart.select(F.col("x.root").alias("small"), F.col("y.root").alias("large"), trees).distinct(), "apart")
    asked = apart.join(grouped.withColumnRenamed("root", "small"), "small").select("large", "trees", "set").distinct()
    loads = asked.groupBy("large", "trees").agg(F.ceil(F.count("*") / TREE_SETS).alias("loads"))
    asked = asked.join(loads.drop("trees"), "large").withColumn("load", F.expr("pmod(xxhash64(set), loads)"))
    asked = asked.select(F.expr("explode(sequence(0, trees - 1))").alias("tree"), "large", "load", "set")
    held = grouped.withColumnRenamed("root", "large").join(loads, "large").withColumn("tree", F.expr("pmod(xxhash64(set), trees)"))
    held = held.select("tree", "large", F.expr("explode(sequence(0, loads - 1))").alias("load"), "set")
    group = F.xxhash64("large", "tree", "load").alias("group")
    both = held.select(group, "set", F.lit(True).alias("stored")).unionAll(asked.select(group, "set", F.lit(False).alias("stored")))
    groups = stored(both, "groups-2")
    more = stored(compare_groups(groups, fetch_sets(groups)), "links-2")
    if not more.isEmpty():
        roots = stored(connected_components(links.unionAll(more), f"{folder}/components-2"), "roots-2")

    members = members.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    lowest = members.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return members.join(lowest, "root", "left").select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all documents of the table ``documents``."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
