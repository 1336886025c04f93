"""Removing long byte strings that occur more than once in a corpus.

Suffixes are told apart by bucket refinement.  A position's first bucket is
its next eight bytes; the bucket of twice the length is made from its own
bucket and that of the position where it ends, and so on, each level reusing
the one before.  Bucket identifiers depend on content only, so every task
names equal strings alike and only identifiers travel.

Refining all positions to the full length would move the corpus many times
over.  Instead, windows (strings of the removed length) are settled in ranges.
Each window elects one position near its start, so equal windows elect equal
positions, and neighbours with the same choice form a range.  All windows of a
range share a string; buckets of that string settle most ranges:

* a bucket with one range: none of its windows occurs again;
* ranges with equal surroundings: all of their windows do;
* the others are divided into shorter ranges, then into single windows, and
  go through the same steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.common import read_table, whole_text
from loglake.session import checkpoint_root

#: Bytes of a window, and of the string that all windows of a range share.
WINDOW, SHARED = 200, 96

#: Positions among which a window elects one, and windows in a range when it is divided.
CHOICES, DIVIDED = WINDOW - SHARED + 1, 16

#: Bytes of text that are looked at together.
AT_ONCE = 1 << 20

#: Per range: bucket of the shared string, bucket of the surroundings, first and last window.
Ranges = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def refine(bucket: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket identifiers from those of a position and of a later one."""
    mixed = bucket * np.uint64(0x9E3779B97F4A7C15) + (later ^ later >> np.uint64(29)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def chosen(ranges: Ranges, opened: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every window of the ranges whose surroundings are in ``opened``, and the number of its range."""
    which = np.flatnonzero(np.isin(ranges[1].view(np.int64), opened))
    first, count = ranges[2][which], ranges[3][which] - ranges[2][which] + 1
    before = np.cumsum(count) - count
    return np.repeat(first - before, count) + np.arange(count.sum()), np.repeat(which, count)


def find_ranges(texts: list[bytes], opened: list[np.ndarray]) -> Iterator[list[Ranges]]:
    """Ranges of windows per slice of the joined texts, one entry per level.

    ``opened`` has the surroundings to be divided, for each level but the last.
    """
    joined, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
    for start in range(0, len(joined) - WINDOW + 1, AT_ONCE):
        data = np.frombuffer(joined, np.uint8, min(AT_ONCE + WINDOW - 1, len(joined) - start), start)
        level, length = data.astype(np.uint64), 1
        while length < 8:
            level, length = level[:-length] | level[length:] << np.uint64(8 * length), 2 * length
        levels = {}
        while length < 128:
            level, length = refine(level[:-length], level[length:]), 2 * length
            levels[length] = level
        windows = refine(level[: len(data) - WINDOW + 1], level[WINDOW - 128 :])
        # Among its choices a window elects the position with the least bucket of sixteen bytes, the first one if equal.
        rank = levels[16] & np.uint64(0xFFFFFFFF00000000) | np.arange(len(levels[16]), dtype=np.uint64)
        reach = 1
        while 2 * reach <= CHOICES:
            rank, reach = np.minimum(rank[:-reach], rank[reach:]), 2 * reach
        elected = np.minimum(rank[: len(windows)], rank[CHOICES - reach :][: len(windows)]) & np.uint64(0xFFFFFFFF)
        inside = np.ones(len(windows) + WINDOW, bool)  # windows that don't run over the end of a text
        for end in ends[(ends > start) & (ends < start + len(data))] - start:
            inside[max(0, end - WINDOW + 1) : end] = False
        window = np.flatnonzero(inside[: len(windows)])
        if not len(window):
            continue
        at = elected[window].astype(np.int64)

        def ranges(window: np.ndarray, at: np.ndarray, shared_length: int, mark: int) -> tuple[Ranges, np.ndarray]:
            begins = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (window[1:] != window[:-1] + 1)])
            first, last, at = window[begins], window[np.r_[begins[1:], len(window)] - 1], at[begins]
            half = 128 if shared_length >= 128 else 64
            shared = refine(levels[half][at], levels[half][at + shared_length - half])
            shape = (at - first + DIVIDED << 32 | last - first << 8 | mark).astype(np.uint64)
            return (shared, refine(refine(windows[first], windows[last]), shape), first, last), at

        found, at = ranges(window, at, SHARED, 1)
        slices = [found]
        if opened:
            window, which = chosen(found, opened[0])
            step = (at[which] - window) // DIVIDED
            if len(window):
                slices.append(ranges(window, at[which] - DIVIDED * step, WINDOW - DIVIDED + 1, 2)[0])
        if len(opened) > 1 and len(slices) > 1:
            window, _ = chosen(slices[1], opened[1])
            slices.append((windows[window], refine(windows[window], windows[window]), window, window))
        yield [(shared, around, first + start, last + start) for shared, around, first, last in slices]


def together(sizes: list[int]) -> Iterator[slice]:
    """Runs of texts that are looked at together."""
    begin = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > AT_ONCE:
            yield slice(begin, i)
            begin, total = i, 0
        total += size
    if sizes:
        yield slice(begin, len(sizes))


def united(lists: pd.Series) -> np.ndarray:
    """All values of a column of arrays; nulls have none."""
    return np.concatenate([np.zeros(0, np.int64), *(x for x in lists if x is not None)])


def range_table(texts: DataFrame, *opened: str) -> DataFrame:
    """``shared, around, doc`` for the ranges of ``doc, data`` on the level below the ``opened`` columns."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [unpacked(x) for x in batch["data"]]
            for part in together([len(x) for x in data]):
                ends = np.cumsum([len(x) for x in data[part]])
                docs = batch["doc"].to_numpy()[part]
                for levels in find_ranges(data[part], [united(batch[c].iloc[part]) for c in opened]):
                    if len(levels) > len(opened):
                        shared, around, first, _ = levels[-1]
                        yield pd.DataFrame({"shared": shared.view(np.int64), "around": around.view(np.int64),
                                            "doc": docs[np.searchsorted(ends, first, side="right")]})

    return texts.select("doc", "data", *opened).mapInPandas(find, "shared long, around long, doc long")


def packed(data: bytes) -> bytes:
    return zstandard.compress(data, 3)


def unpacked(data: bytes | str) -> bytes:
    """A text's bytes, from the text itself or from what was packed."""
    return data.encode() if isinstance(data, str) else zstandard.decompress(data)


def settle(ranges: DataFrame, repeated_as: str, open_as: str) -> DataFrame:
    """Per ``doc`` the surroundings whose windows all occur again, and those that must be divided."""
    buckets = (
        ranges.groupBy("shared").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
        .where("n > 1").select(F.col("shared").alias("bucket"), (F.col("low") != F.col("high")).alias("mixed"))
    )
    held = ranges.join(buckets, F.col("shared") == F.col("bucket")).select("around", "doc", "mixed").checkpoint()
    same = held.groupBy(F.col("around").alias("same")).agg(F.count("*").alias("n"), F.min("doc").alias("first"))
    # Of ranges with equal surroundings in a mixed bucket, one document's stand for all among the others.
    repeated, opened = F.col("n") > 1, F.col("mixed") & (F.col("doc") == F.col("first"))
    return (
        held.join(same, F.col("around") == F.col("same")).where(repeated | opened).groupBy(F.col("doc").alias("settled"))
        .agg(F.collect_set(F.when(repeated, F.col("around"))).alias(repeated_as),
             F.collect_set(F.when(opened, F.col("around"))).alias(open_as))
    ).checkpoint()


CUT = "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept_sha256 string"


def cuts(data: list[bytes], opened: list[np.ndarray], repeated: np.ndarray) -> Iterator[tuple]:
    """For each text: its bytes, where the removed runs start and end, and the digest of the rest."""
    joined = b"".join(data)
    change = np.zeros(len(joined) + 1, np.int32)
    for levels in find_ranges(data, opened) if len(repeated) else ():
        for _, around, first, last in levels:
            gone = np.isin(around.view(np.int64), repeated)
            np.add.at(change, first[gone], 1)
            np.add.at(change, last[gone] + WINDOW, -1)
    covered, begin = np.cumsum(change[:-1]) > 0, 0
    for text in data:
        own = np.r_[False, covered[begin : begin + len(text)], False]
        edges = np.flatnonzero(own[1:] != own[:-1])
        kept = np.frombuffer(text, np.uint8)[~own[1:-1]].tobytes() if len(edges) else text
        yield len(text), edges[::2], edges[1::2], hashlib.sha256(kept).hexdigest()
        begin += len(text)


def find_repeats(docs: DataFrame) -> DataFrame:
    """Where each text has strings of 200 bytes that also start elsewhere, in it or in another.

    Returns ``doc_id``, ``n_bytes``, the ``starts`` and ``ends`` of the runs to
    remove, in bytes, and ``kept_sha256`` of the other bytes.  Null texts
    count as empty.  Every row is a text of its own, so repeated rows are
    repeats of each other.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("data")).withColumn("doc", F.xxhash64("doc_id", F.length("data")))
    first = settle(range_table(texts.where(F.octet_length("data") >= WINDOW)), "repeated", "open")

    def cut_settled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Finished cuts; texts with open ranges keep their bytes instead."""
        for batch in batches:
            data = [x.encode() for x in batch["data"]]
            waits = np.array([x is not None and len(x) > 0 for x in batch["open"]])
            rows = []
            for part in together([len(x) for x in data]):
                done = [b"" if wait else x for x, wait in zip(data[part], waits[part])]
                rows += cuts(done, [], united(batch["repeated"].iloc[part]))
            found = pd.DataFrame(rows, columns=["n_bytes", "starts", "ends", "kept_sha256"], index=batch.index)
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield found.assign(
                doc=batch["doc"], data=[packed(x) if wait else None for x, wait in zip(data, waits)],
                repeated=batch["repeated"].where(waits, None), open=batch["open"].where(waits, None))

    stored = (
        texts.join(first, F.col("doc") == F.col("settled"), "left").select("doc_id", "doc", "data", "repeated", "open")
        .mapInPandas(cut_settled, f"{CUT}, doc long, data binary, repeated array<long>, open array<long>").checkpoint()
    )
    waiting = stored.where("data is not null").select("doc_id", "doc", "data", "repeated", "open")
    second = settle(range_table(waiting, "open"), "repeated_2", "open_2")
    waiting = waiting.join(second, F.col("doc") == F.col("settled"), "left").drop("settled")
    third = settle(range_table(waiting.where(F.size("open_2") > 0), "open", "open_2"), "repeated_3", "open_3")
    waiting = waiting.join(third, F.col("doc") == F.col("settled"), "left")

    def cut_rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = [unpacked(x) for x in batch["data"]]
            rows = []
            for part in together([len(x) for x in data]):
                own = batch.iloc[part]
                repeated = np.concatenate([united(own[c]) for c in ("repeated", "repeated_2", "repeated_3")])
                rows += cuts(data[part], [united(own["open"]), united(own["open_2"])], repeated)
            found = pd.DataFrame(rows, columns=["n_bytes", "starts", "ends", "kept_sha256"], index=batch.index)
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield found

    return stored.where("data is null").select("doc_id", "n_bytes", "starts", "ends", "kept_sha256").union(waiting.mapInPandas(cut_rest, CUT))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that the corpus holds more than once."""
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, x: total + x)
    return find_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), "kept_sha256")
