"""Documents that share most of their word sequences, found exactly.

A document is the set of its shingles, runs of a few words.  Two documents are
linked if their sets have a Jaccard similarity of at least a given percentage.

* Two linked sets share one of the first shingles of each, in any order that
  all sets follow.  The sets that list a shingle so are its bucket.  Shingles
  that many documents hold come last in that order, which keeps buckets small.
* Neighbours in a bucket are compared first.  That ties most groups of near
  copies together with few comparisons.
* What is left are buckets whose sets are in different groups.  There a
  signature tree finds the pairs that may still be linked.  Its nodes hold
  the combined bitmap of their sets, the range of their sizes and their
  groups.  Two trees are walked down together, and node pairs go whose sets
  can't overlap enough or are in one group already.
* Two linked sets share many of their first shingles, not just one.  This is
  counted over all buckets, and the pairs that are left are compared shingle
  by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.common import read_table, whole_text
from loglake.llm.components import connected_components
from loglake.session import checkpoint_root, session_settings

#: A shingle in this many prefixes is common; at most so many common ones, the most frequent, are told to the tasks.
COMMON, TOLD = 32, 1 << 20

#: Bits of a set's bitmap, sets of a block, children of a tree node, and node pairs compared at once.
BITS, BLOCK, CHILDREN, PAIRS_AT_ONCE = 1024, 4096, 8, 1 << 15

#: Texts and sets handed to Python at once.  A pair comes with both of its whole sets, so a number of rows would not bound them.
BYTES_AT_ONCE = 4 << 20

#: Up to this many sets, at about 50 bytes each, are broadcast to the texts that they are made from; more are joined by shuffle.
BROADCAST_SETS = 1_000_000


def distinct(values: np.ndarray) -> np.ndarray:
    """What ``np.unique`` gives, in a quarter of its time for the hashes of a text."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def shingles(text: str, length: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``length`` words, or of all words if there are fewer."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(length, len(words))
    mixed = np.full(len(words) - length + 1 if words else 0, length, np.uint64)
    for i in range(length):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return distinct(mixed)


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """One bit for each hash, several of which may share it."""
    bits = np.zeros(BITS, np.uint8)
    bits[(hashes >> np.uint64(20)) % BITS] = 1
    return np.packbits(bits)


def set_key(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes.tobytes())


def first_shingles(hashes: np.ndarray, percent: int, common: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """So many of the first shingles that sets without one in common can't be linked."""
    most = len(hashes) - (percent * len(hashes) + 99) // 100 + 1
    if not len(common) or not len(hashes):
        return hashes[:most]
    place = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    rank = np.where(common[place] == hashes, ranks[place], 0)
    return hashes[np.argsort(rank, kind="stable")[:most]]


def common_shingles(docs: DataFrame, length: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the shingles that most prefixes hold, and how common each is.

    They only decide the order of shingles, so which ones are told changes the
    work but not the result.
    """
    nothing = np.zeros(0, np.uint64)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [first_shingles(shingles(t.as_py(), length), percent, nothing, nothing) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([nothing, *found]).view(np.int64))], ["token"])

    counts = docs.select(whole_text()).mapInArrow(prefixes, "token long").groupBy("token").count().where(F.col("count") >= COMMON)
    told = counts.orderBy(F.desc("count")).limit(TOLD).toArrow()
    tokens, ranks = told["token"].to_numpy().view(np.uint64), told["count"].to_numpy()
    order = np.argsort(tokens)
    return tokens[order], ranks[order]


def shingle_sets(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``doc_id, size, key, tokens, bits`` of every row: its set's size, digest, first shingles and bitmap."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, length, percent))

    def describe(texts: pa.Array) -> pa.Array:
        found = [shingles(t.as_py(), length) for t in texts]
        firsts = [first_shingles(f, percent, *common.value) for f in found]
        offsets = pa.array(np.cumsum([0, *map(len, firsts)]), pa.int32())
        tokens = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.uint64), *firsts]).view(np.int64)))
        columns = [pa.array([len(f) for f in found], pa.int64()), pa.array([set_key(f) for f in found], pa.binary()), tokens,
                   pa.array([bitmap(f).tobytes() for f in found], pa.binary())]
        return pa.StructArray.from_arrays(columns, ["size", "key", "tokens", "bits"])

    described = F.arrow_udf(describe, "struct<size: long, key: binary, tokens: array<long>, bits: binary>")
    return docs.select("doc_id", described(whole_text()).alias("s")).select("doc_id", "s.*")


def buckets(sets: DataFrame) -> DataFrame:
    """``token, block, id, size, before, size_before`` for the sets that share a token with another one.

    At the edges of tasks single rows may be among them.  Rows are spread by token, size and id, so a token held by very many sets
    fills several tasks.  ``before`` is the set before in the same bucket, no larger
    than the row's own, and a block holds up to ``BLOCK`` neighbours.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId() << 40, 0  # row: number of the first row held
        held, opened = np.zeros((3, 0), np.int64), 0  # opened: number of the row that its bucket begins with
        for batch in batches:
            held = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
            token, size, node = held
            change = np.flatnonzero(token[1:] != token[:-1]) + 1
            begin = np.maximum.accumulate(np.bincount(change, change + row - opened, len(token)).astype(np.int64)) + opened
            numbers = np.arange(row, row + len(token))
            same = np.r_[False, token[1:] == token[:-1]]
            # A task's first and last rows may have neighbours in other tasks.
            keep = same | np.r_[same[1:], True] | (numbers == 0)
            out = slice(int(row > 0), None)
            block = part + begin + (numbers - begin) // BLOCK * BLOCK
            before = [pa.array(np.r_[0, values[:-1]], mask=~same) for values in (node, size)]
            columns = [*map(pa.array, (token, block, node, size)), *before]
            chosen = pa.RecordBatch.from_arrays(columns, ["token", "block", "id", "size", "before", "size_before"])
            yield chosen.slice(out.start).filter(pa.array(keep[out]))
            held, row, opened = held[:, -1:], int(numbers[-1]), int(begin[-1])

    spread = sets.select(F.explode("tokens").alias("token"), "size", "id").repartitionByRange("token", "size", "id")
    return spread.sortWithinPartitions("token", "size", "id").mapInArrow(
        neighbours, "token long, block long, id long, size long, before long, size_before long")


def neighbour_pairs(near: DataFrame) -> DataFrame:
    """``a, b, low, high``: neighbours of a bucket, by id, and the smaller and the larger size."""
    return near.where("before is not null").select(
        F.least("id", "before").alias("a"), F.greatest("id", "before").alias("b"), F.col("size_before").alias("low"), F.col("size").alias("high"))


def sharing_enough(pairs: DataFrame, sets: DataFrame, percent: int, closest_only: bool) -> DataFrame:
    """``a, b``: pairs that may be linked by their buckets and bitmaps, or of these only the closest one of each ``b``.

    Beyond its first shingles, the larger set holds ``percent`` of its size at
    most.  One of two sets has its first shingles before the end of the
    other's, so what they share beyond common first shingles is no more than
    that.
    """

    @F.arrow_udf("double")
    def likeness(size_a: pa.Array, bits_a: pa.Array, size_b: pa.Array, bits_b: pa.Array) -> pa.Array:
        a, b = (
            Tree(size.to_numpy(), np.full(len(bits), group), np.frombuffer(b"".join(bits.to_pylist()), np.uint64).reshape(len(bits), -1), grown=False).levels[0]
            for group, size, bits in ((0, size_a, bits_a), (1, size_b, bits_b)))
        each = np.arange(len(size_a))
        return pa.array(bit_likeness(a["bits"], b["bits"]), mask=~may_link(a, each, b, each, percent))

    beyond = F.floor((percent * F.col("high") + 99) / 100) - 1
    found = pairs.groupBy("a", "b", "low", "high").agg(F.count("*").alias("shared"))
    found = found.where((100 + percent) * (F.col("shared") + beyond) >= percent * (F.col("low") + F.col("high")))
    a, b = (sets.select(F.col("id").alias(side), F.col("size").alias(f"size_{side}"), F.col("bits").alias(f"bits_{side}")) for side in "ab")
    found = found.join(a, "a").join(b, "b").select("a", "b", likeness("size_a", "bits_a", "size_b", "bits_b").alias("likeness"))
    found = found.where("likeness is not null")
    if closest_only:
        found = found.groupBy("b").agg(F.max_by("a", F.struct("likeness", "a")).alias("a"))
    return found.select("a", "b")


class Tree:
    """Levels of nodes over some sets, leaves first: each node covers up to ``CHILDREN`` of the level below."""

    def __init__(self, size: np.ndarray, group: np.ndarray, bits: np.ndarray, grown: bool = True) -> None:
        shared = size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)  # shingles that have no bit of their own
        self.levels = [{"least": size, "most": size, "low": group, "high": group, "shared": shared, "bits": bits}]
        while grown and len(self.levels[-1]["bits"]) > CHILDREN:
            self.grow()

    def grow(self) -> None:
        below = self.levels[-1]
        starts = np.arange(0, len(below["bits"]), CHILDREN)
        by = {"least": np.minimum, "low": np.minimum, "bits": np.bitwise_or}
        self.levels.append({name: by.get(name, np.maximum).reduceat(values, starts, axis=0) for name, values in below.items()})


def may_link(a: dict[str, np.ndarray], i: np.ndarray, b: dict[str, np.ndarray], j: np.ndarray, percent: int) -> np.ndarray:
    """Whether a set below node ``i`` may be linked with one of another group below node ``j``."""
    least_a, least_b = a["least"][i], b["least"][j]
    fits = 100 * np.minimum(a["most"][i], b["most"][j]) >= percent * np.maximum(least_a, least_b)
    fits &= (a["low"][i] != b["high"][j]) | (a["high"][i] != b["low"][j])
    common_bits = np.bitwise_count(a["bits"][i] & b["bits"][j]).sum(axis=1, dtype=np.int64)
    overlap = common_bits + np.minimum(a["shared"][i], b["shared"][j])
    return fits & ((100 + percent) * overlap >= percent * (least_a + least_b))


def dual_traversal(a: Tree, b: Tree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaf pairs of two trees, or of one and itself, that may be linked."""
    while len(a.levels) < len(b.levels):
        a.grow()
    while len(b.levels) < len(a.levels):
        b.grow()
    top = len(a.levels) - 1
    i, j = (x.ravel() for x in np.indices((len(a.levels[top]["bits"]), len(b.levels[top]["bits"]))))
    waiting = [(top, i, j)]
    child = np.arange(CHILDREN)
    while waiting:
        level, i, j = waiting.pop()
        if a is b:
            i, j = i[i <= j - (level == 0)], j[i <= j - (level == 0)]
        near = may_link(a.levels[level], i, b.levels[level], j, percent)
        i, j = i[near], j[near]
        if level == 0:
            yield i, j
            continue
        i = np.repeat(i[:, None] * CHILDREN + child, CHILDREN, axis=1).ravel()
        j = np.tile(j[:, None] * CHILDREN + child, (1, CHILDREN)).ravel()
        inside = (i < len(a.levels[level - 1]["bits"])) & (j < len(b.levels[level - 1]["bits"]))
        i, j = i[inside], j[inside]
        waiting += [(level - 1, i[at : at + PAIRS_AT_ONCE], j[at : at + PAIRS_AT_ONCE]) for at in range(0, len(i), PAIRS_AT_ONCE)]


def bit_likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the bits set in either bitmap that both have."""
    both, either = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a & b, a | b))
    return both / np.maximum(either, 1)


def closest(bits: np.ndarray, i: np.ndarray, others: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Places of the pairs that are, by their bitmaps, the closest ones of their first set."""
    order = np.lexsort((-bit_likeness(bits[i], others[j]), i))
    return order[np.r_[True, i[order][1:] != i[order][:-1]][: len(order)]]


def pairs_across_groups(near: DataFrame, groups: DataFrame, sets: DataFrame, percent: int, closest_only: bool) -> DataFrame:
    """``a, b``: sets of one bucket but different groups that may be linked, or only the closest ones of each set."""
    rows = near.join(groups.select(F.col("node").alias("id"), "component"), "id", "left").select(
        "token", "block", "id", "size", "before", "size_before", F.coalesce("component", "id").alias("group"))
    # A bucket of two is a pair of neighbours, unless they lie in different blocks.
    mixed = (
        rows.groupBy("token").agg(F.count("*").alias("sets"), F.min("group").alias("low"), F.max("group").alias("high"),
                                  F.min("block").alias("first"), F.max("block").alias("last"))
        .where("low < high").select("token", F.expr("sets = 2 and first = last").alias("two"))
    )
    rows = rows.join(mixed, "token").checkpoint()
    twos, rows = neighbour_pairs(rows.where("two")), rows.where("not two").select("token", "block", "id", "size", "group")
    blocks = rows.groupBy("token", "block").agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.min("group").alias("low"), F.max("group").alias("high"))
    a, b = (blocks.select("token", *[F.col(c).alias(f"{c}_{side}") for c in blocks.columns[1:]]) for side in "ab")
    pairs = a.join(b, "token").where("block_a <= block_b and (low_a < high_b or low_b < high_a)").where(
        100 * F.least("most_a", "most_b") >= percent * F.greatest("least_a", "least_b"))
    sides = pairs.select("token", "block_a", "block_b", F.explode(F.array_distinct(F.array("block_a", "block_b"))).alias("block"))
    placed = rows.join(sides, ["token", "block"]).join(sets.select("id", "bits"), "id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            key = np.stack([held[c].to_numpy() for c in ("block_a", "block_b")])
            starts = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)])
            for start, end in zip(starts, starts[1:]):
                yield from found(held.slice(start, end - start))
            held = held.slice(starts[-1])  # the last pair of blocks may go on in the next batch
        if held is not None:
            yield from found(held)

    def found(part: pa.Table) -> Iterator[pa.RecordBatch]:
        node, size, group, block = (part[c].to_numpy() for c in ("id", "size", "group", "block"))
        bits = np.frombuffer(b"".join(part["bits"].to_pylist()), np.uint64).reshape(len(node), -1)
        cut = int(np.count_nonzero(block == block[0]))
        first = Tree(size[:cut], group[:cut], bits[:cut])
        second = Tree(size[cut:], group[cut:], bits[cut:]) if cut < len(node) else first
        for i, j in dual_traversal(first, second, percent):
            if closest_only:
                best = closest(first.levels[0]["bits"], i, second.levels[0]["bits"], j)
                i, j = i[best], j[best]
            if len(i):
                j = j + (0 if second is first else cut)
                ends = [order(values[i], values[j]) for values in (node, size) for order in (np.minimum, np.maximum)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, ends)], ["a", "b", "low", "high"])

    order = ["block_a", "block_b", "block", "size", "id"]
    dealt = placed.select(*order, "group", "bits").repartition("block_a", "block_b").sortWithinPartitions(*order)
    found_pairs = dealt.mapInArrow(search, "a long, b long, low long, high long").unionAll(twos)
    return sharing_enough(found_pairs, sets, percent, closest_only)


def similar_pairs(a: pa.Array, b: pa.Array, percent: int) -> pa.Array:
    """Whether each set of ``a`` is similar enough to the one of ``b`` beside it; sets are the bytes of their sorted hashes."""
    answers = []
    for x, y in zip(a, b):
        x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
        both = len(x) + len(y) - len(distinct(np.concatenate([x, y])))
        answers.append(100 * both >= percent * (len(x) + len(y) - both))
    return pa.array(answers, pa.bool_())


def linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, by all of their shingles."""
    pairs = pairs.checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(sets.select("id", "key", "first"), "id").checkpoint()
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_SETS else wanted
    texts = docs.select("doc_id", whole_text().alias("text")).join(wanted, F.col("doc_id").eqNullSafe(F.col("first"))).select("id", "key", "text")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [(i.as_py(), s.tobytes()) for i, k, t in zip(*part.columns) if set_key(s := shingles(t.as_py(), length)) == k.as_py()]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["id", "all"])

    whole = texts.mapInArrow(expand, "id long, all binary").dropDuplicates(["id"])

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        return similar_pairs(a, b, percent)

    a, b = (whole.select(F.col("id").alias(side), F.col("all").alias(f"all_{side}")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").where(similar("all_a", "all_b")).select("a", "b").checkpoint()


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each row; other columns are dropped.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and the
    row's own if it has none.  Words are what stands between ASCII white
    space, A to Z count as a to z.  Texts without words, null ones included,
    are linked with nothing; rows with equal sets are always linked.
    """
    checkpoint_root(docs.sparkSession)
    with session_settings(docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": f"{BYTES_AT_ONCE}b"}):
        return _classes(docs.select("doc_id", "text"), length, percent)


def _classes(docs: DataFrame, length: int, percent: int) -> DataFrame:
    rows = shingle_sets(docs, length, percent).checkpoint()
    sets = (
        rows.where("size > 0").groupBy("key").agg(F.min("doc_id").alias("first"), *[F.first(c).alias(c) for c in ("size", "tokens", "bits")])
        .withColumn("id", F.monotonically_increasing_id()).checkpoint()
    )
    near = buckets(sets).checkpoint()
    links = linked(sharing_enough(neighbour_pairs(near), sets, percent, closest_only=False), sets, docs, length, percent)
    groups = connected_components(links).checkpoint()
    for closest_only in (True, False):  # most groups grow together by their closest pairs, which spares them the rest
        more = linked(pairs_across_groups(near, groups, sets, percent, closest_only), sets, docs, length, percent)
        if not more.isEmpty():
            links = links.union(more)
            groups = connected_components(links).checkpoint()
    named = sets.join(groups, F.col("id") == F.col("node"), "left").select("key", "first", F.coalesce("component", "id").alias("group"))
    smallest = named.groupBy("group").agg(F.min("first").alias("component_id"))
    return (
        rows.join(named.join(smallest, "group").select("key", "component_id"), "key", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share at least 80 % of their runs of five words."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
