"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period: words that far apart are
equal, and no neighbouring word carries the pattern on.  Periods are handled
by octaves (1, 2 to 3, 4 to 7, ...).  For each octave a text is cut into
overlapping tiles that are solved apart from each other: at boundaries one
octave step apart, a Z-function forwards and one backwards give the fragments
that repeat from there.  Fragments are then shuffled by text and period and
stitched into runs.  A text of any length is therefore many small tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.llm.common import whole_text
from loglake.session import checkpoint_root

#: A boundary looks this many octave steps ahead and back: two whole periods and a step more.
REACH = 5

#: Boundaries of a tile, and the fewest words that they are spread over.
STEPS, WORDS = 16, 2048

#: Up to this many runs, at 24 bytes each, are broadcast to their texts; more are joined by shuffle.
BROADCAST_RUNS = 1_000_000

RUN = "struct<start: long, length: long, period: long>"


def text_key(text: Column) -> list[Column]:
    """128 bits that stand for a text, so that copies share their runs."""
    return [F.xxhash64(text).alias("key_a"), F.xxhash64(F.lit(1), text).alias("key_b")]


def numbered_words(text: str) -> np.ndarray:
    """A number for every word of a text, equal for equal words."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    words = text.encode().split()
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def repeats_within(words: np.ndarray) -> np.ndarray:
    """For every word, how many words later it comes again; a large number if never."""
    order = np.argsort(words, kind="stable")
    gaps = np.full(len(words), np.iinfo(np.int64).max)
    same = words[order[1:]] == words[order[:-1]]
    gaps[order[:-1][same]] = np.diff(order)[same]
    return gaps


def tiles(words: np.ndarray, least: int, times: int) -> Iterator[tuple[int, int, int, int]]:
    """Octave step, first word, and first and last boundary of each tile that may hold part of a run.

    In a run, every word but those of the last period comes again within a
    period.  Only where enough words in a row do so are tiles needed.
    """
    if len(words) < least:
        return
    gaps = repeats_within(words)
    step = 1
    while times * step <= len(words):
        edges = np.flatnonzero(np.diff(np.r_[False, gaps < 2 * step, False])).reshape(-1, 2)
        enough = max(least - 2 * step + 1, (times - 1) * step)
        span = max(STEPS, -(-WORDS // step)) * step
        for begin, end in edges[edges[:, 1] - edges[:, 0] >= enough].tolist():
            last = min(end + 2 * step, len(words))
            for boundary in range(begin // step * step, last + 1, span):
                yield step, max(0, boundary - REACH * step), boundary, min(boundary + span - step, last)
        step *= 2


def z_function(words: list[int], most: int) -> list[int]:
    """For each shift below ``most``, how many words from there on equal those at the start."""
    size = len(words)
    found, left, right = [0] * most, 0, 0
    for i in range(1, min(most, size)):
        same = min(right - i, found[i - left]) if i < right else 0
        if i + same >= right:
            while i + same < size and words[same] == words[i + same]:
                same += 1
            left, right = i, i + same
        found[i] = same
    return found


def fragments(words: list[int], offset: int, step: int, first: int, last: int) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of the stretches of two periods or more at the boundaries of a tile."""
    for boundary in range(first, last + 1, step):
        at = boundary - offset
        ahead, behind = words[at : at + REACH * step], words[max(0, at - REACH * step) : at][::-1]
        for side, direction in ((ahead, 1), (behind, -1)):
            if len(side) < 2 * step:
                continue
            for period, same in enumerate(z_function(side, 2 * step)[step:], step):
                if same >= period:
                    far = boundary + direction * (period + same)
                    yield period, min(boundary, far), max(boundary, far)


def stitched(parts: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Fragments of one period that share at least a period of words, put together."""
    held = None
    for period, start, end in sorted(parts):
        if held and held[0] == period and held[2] >= start + period:
            held = period, held[1], max(held[2], end)
        else:
            if held:
                yield held
            held = period, start, end
    if held:
        yield held


def find_runs(docs: DataFrame, text: str = "text", least: int = 24, times: int = 3) -> DataFrame:
    """``key_a, key_b, start, length, period`` of every run, once for each distinct text.

    A run has at least ``least`` words and ``times`` periods (three or more).
    ``start`` counts words from 0, ``period`` is the smallest one.  Words are
    what stands between ASCII white space.  Null texts and texts without words
    have no runs.
    """
    if times < 3:
        raise ValueError("runs of fewer than three periods can't be stitched")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, value in zip(*(column.to_pylist() for column in batch.columns)):
                words = numbered_words(value)
                rows = [
                    (a, b, step, offset, first, last, words[offset : last + REACH * step].tobytes())
                    for step, offset, first, last in tiles(words, least, times)
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], tile_columns)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, step, offset, first, last, words in zip(*(column.to_pylist() for column in batch.columns)):
                found = [*stitched(fragments(np.frombuffer(words, np.int32).tolist(), offset, step, first, last))]
                if found:
                    columns = [pa.array(c, pa.int64()) for c in zip(*found)]
                    same = [pa.array([key] * len(found), pa.int64()) for key in (a, b)]
                    yield pa.RecordBatch.from_arrays([*same, *columns], ["key_a", "key_b", "period", "start", "end"])

    tile_columns = ["key_a", "key_b", "step", "offset", "first", "last", "words"]
    place = tile_columns[:-1]
    cut_tiles = docs.select(*text_key(whole_text(text)), whole_text(text).alias("text")).mapInArrow(
        cut, ", ".join(f"{name} long" for name in place) + ", words binary"
    )
    once = cut_tiles.groupBy(place).agg(F.first("words").alias("words"))
    parts = once.mapInArrow(solve, "key_a long, key_b long, period long, start long, end long")

    # Fragments of one run share at least a period of words; different runs of that period share fewer.
    in_order = Window.partitionBy("key_a", "key_b", "period").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(before < F.col("start") + F.col("period"), F.lit(True))
    return (
        parts.distinct()
        .withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(in_order))
        .groupBy("key_a", "key_b", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("length", F.col("end") - F.col("start"))
        .where((F.col("length") >= least) & (F.col("length") >= times * F.col("period")))
        # A stretch also has the multiples of its period.
        .groupBy("key_a", "key_b", "start", "length").agg(F.min("period").alias("period"))
    )


def with_runs(docs: DataFrame, text: str = "text", into: str = "runs", least: int = 24, times: int = 3) -> DataFrame:
    """Add the runs of each text, by start and then period, as an array of ``start, length, period``.

    Replaces a column named ``into``; other columns and repeated rows pass
    through.  A text without runs has an empty array.
    """
    checkpoint_root(docs.sparkSession)
    found = (
        find_runs(docs, text, least, times)
        .groupBy("key_a", "key_b").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("sorted"))
        .select(F.struct("key_a", "key_b").alias("key"), F.transform("sorted", lambda r: F.struct(r.start, r.length, r.period)).cast(f"array<{RUN}>").alias("found"))
    )
    found = found.checkpoint()
    size = found.agg(F.sum(F.size("found") + 1)).first()[0] or 0
    found = F.broadcast(found) if size <= BROADCAST_RUNS else found
    docs = docs.drop(into)
    left, right = docs.select(F.struct("*").alias("row"), F.struct(*text_key(whole_text(text))).alias("key")), found
    joined = left.join(right, "key", "left")
    return joined.select("row.*", F.coalesce("found", F.array().cast(f"array<{RUN}>")).alias(into))


def collapsed(text: Column, runs: Column) -> Column:
    """The text with only the first period of each run, its words joined by single spaces."""

    @F.arrow_udf("string")
    def collapse(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([" ".join(kept_words(t.as_py() or "", r.as_py())) for t, r in zip(texts, found)], pa.string())

    return collapse(text, runs)


def kept_words(text: str, runs: list[dict[str, int]]) -> list[str]:
    words = text.encode().split()
    if runs:
        drop = np.zeros(len(words) + 1, np.int32)
        for run in runs:
            drop[run["start"] + run["period"]] += 1
            drop[run["start"] + run["length"]] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
    return [w.decode() for w in words]


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, its most repetitive one, and digests of all runs and of what is left.

    The most repetitive run has the greatest length for its period; of equal
    ones the first counts, then the one of shorter period.  Without runs its
    ``start``, ``length``, ``period`` and ``exponent_milli`` are null.
    """

    @F.arrow_udf("struct<start: long, length: long, period: long, exponent_milli: long, runs_sha256: string, collapsed_sha256: string>")
    def digest(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, runs in zip(texts, found):
            runs = runs.as_py()
            best: dict[str, int | None] = dict.fromkeys(("start", "length", "period", "exponent_milli"))
            for run in runs:
                if best["length"] is None or run["length"] * best["period"] > best["length"] * run["period"]:
                    best = run | {"exponent_milli": 1000 * run["length"] // run["period"]}
            listed = "".join(f"{r['start']},{r['length']},{r['period']}\n" for r in runs)
            left = " ".join(kept_words(text.as_py(), runs))
            rows.append(best | {"runs_sha256": sha256(listed.encode()).hexdigest(), "collapsed_sha256": sha256(left.encode()).hexdigest()})
        numbers = {name: pa.int64() for name in ("start", "length", "period", "exponent_milli")}
        return pa.array(rows, pa.struct(numbers | {"runs_sha256": pa.string(), "collapsed_sha256": pa.string()}))

    found = with_runs(docs.select("doc_id", "text"))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), digest(whole_text(), F.col("runs")).alias("d")).select("doc_id", "n_runs", "d.*")
