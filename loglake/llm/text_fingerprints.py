"""Text fingerprints from prefix polynomial hashes.

For every text an array holds the hash of each of its beginnings.  Two
entries give the hash of any span, so spans can be compared wherever they
stand, and the longest common extension of two texts is found by binary
search.  The fingerprint is the hash of the whole text and the smallest
hashes of its spans of a fixed length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.common import read_table, whole_text

#: A Mersenne prime, and two bases whose hashes together have 62 bits.
PRIME, BASES = (1 << 31) - 1, (1_000_003, 40_503_019)

#: Code points in a span, and span hashes in a fingerprint.
SPAN, KEPT = 12, 64


class Powers:
    """Powers of a base and of its inverse modulo the prime, as long as any text so far."""

    def __init__(self, base: int) -> None:
        self.steps = base, pow(base, -1, PRIME)
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def up_to(self, length: int) -> list[np.ndarray]:
        while len(self.tables[0]) < length:
            for i, (table, step) in enumerate(zip(self.tables, self.steps)):
                self.tables[i] = np.concatenate([table, table * np.uint64(pow(step, len(table), PRIME)) % np.uint64(PRIME)])
        return [table[:length] for table in self.tables]


POWERS = [Powers(base) for base in BASES]


class PrefixHashes:
    """Hashes of all beginnings of a text."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.prefixes = []
        for powers in POWERS:
            terms = codes * powers.up_to(self.length)[0] % np.uint64(PRIME)
            self.prefixes.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms) % np.uint64(PRIME)]))

    def span(self, start: np.ndarray | int, length: int) -> np.ndarray:
        """Hash of the spans of a length at some starts; equal spans have equal hashes wherever they stand."""
        parts = []
        for prefix, powers in zip(self.prefixes, POWERS):
            difference = prefix[start + length] + np.uint64(PRIME) - prefix[start]
            parts.append(difference % np.uint64(PRIME) * powers.up_to(self.length + 1)[1][start] % np.uint64(PRIME))
        return parts[0] << np.uint64(31) | parts[1]

    def all_spans(self, length: int) -> np.ndarray:
        parts = []
        for prefix, powers in zip(self.prefixes, POWERS):
            difference = prefix[length:] + np.uint64(PRIME) - prefix[: len(prefix) - length]
            parts.append(difference % np.uint64(PRIME) * powers.up_to(len(difference))[1] % np.uint64(PRIME))
        return parts[0] << np.uint64(31) | parts[1]

    def common_extension(self, other: PrefixHashes, start: int = 0, other_start: int = 0) -> int:
        """Length of the longest span that both texts have at these starts."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> tuple[int, np.ndarray]:
        """The hash of the whole text and its smallest span hashes, of the whole text if it is short."""
        spans = self.all_spans(min(SPAN, self.length)) if self.length else np.zeros(0, np.uint64)
        mixed = np.sort(spans * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32))
        smallest = mixed[np.diff(mixed, prepend=~mixed[:1]) != 0][:KEPT]  # several times faster than np.unique
        return int(self.span(0, self.length)) if self.length else 0, smallest


def shown(fingerprint: tuple[int, np.ndarray]) -> str:
    return f"{fingerprint[0]:016x}" + "".join(f"{h:08x}" for h in fingerprint[1].tolist())


def likeness(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> float:
    """Share of spans in common, from two fingerprints: 1 for equal texts, 0 for nothing in common."""
    if a[0] == b[0] and len(a[1]) == len(b[1]) and (a[1] == b[1]).all():
        return 1.0
    most = KEPT if len(a[1]) == KEPT or len(b[1]) == KEPT else 2 * KEPT
    smallest = np.union1d(a[1], b[1])[:most]
    if not len(smallest):
        return 0.0
    both = np.count_nonzero(np.isin(smallest, a[1]) & np.isin(smallest, b[1])) / len(smallest)
    return 2 * both / (1 + both)


def with_followers(docs: DataFrame) -> DataFrame:
    """``place, follower, doc_id, text``, so dealt that each document and the next one share a place.

    Places are ranges of ids.  The first document of each place is also sent
    to the place before, the very first to the last, as a follower.  The
    driver holds one id per place.
    """
    spark = docs.sparkSession
    places = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest))
    shares = [i / places for i in range(1, places)] or [0.5]
    cuts = docs.select(F.percentile_approx(key, shares, 20 * places)).first()[0]
    cuts = np.unique(np.array(cuts or [0], np.int64))

    @F.pandas_udf("int")
    def place_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), side="right"))

    placed = docs.select("doc_id", "text", key.alias("key"), place_of(key).alias("place"))
    firsts = {r["place"]: r["first"] for r in placed.groupBy("place").agg(F.min("key").alias("first")).collect()}
    used = sorted(firsts)
    before = {firsts[place]: used[i - 1] for i, place in enumerate(used)}
    starts, targets = np.array(sorted(before), np.int64), np.array([before[k] for k in sorted(before)], np.int32)

    @F.pandas_udf("int")
    def follower_of(keys: pd.Series) -> pd.Series:
        at = np.searchsorted(starts, keys.to_numpy()).clip(max=len(starts) - 1)
        return pd.Series(np.where(starts[at] == keys.to_numpy(), targets[at], -1))

    own = F.struct(F.col("place"), F.lit(False).alias("follower"))
    other = F.struct(follower_of("key").alias("place"), F.lit(True).alias("follower"))
    return (
        placed.select("doc_id", "text", "key", F.explode(F.array(own, other)).alias("seat")).where("seat.place >= 0")
        .select("seat.*", "key", "doc_id", "text").repartition(places, "place")
        .sortWithinPartitions("place", "follower", "key", "text")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its edited version and the next text, and say how alike they are.

    The edited text has its last half replaced by the beginning of the text
    with the next ``doc_id`` (nulls first, equal ids by text; the last one is
    followed by the first).  ``same_start`` is the number of code points that
    a text and the next have in common from their start.  Null texts count as
    empty; columns other than ``doc_id`` and ``text`` are dropped.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                hashes = PrefixHashes(row.text)
                here = row, hashes, hashes.fingerprint()
                if last and last[0].place == row.place and not last[0].follower:
                    found.append(report(*last, *here))
                last = here
            yield pd.DataFrame(found, columns=[c.split()[0] for c in REPORT.split(", ")]).astype({"doc_id": "Int64"})

    def report(row, hashes, fingerprint, following, next_hashes, next_fingerprint) -> tuple:
        changed = len(row.text) // 2
        edited = row.text[: len(row.text) - changed] + following.text[:changed]
        edited_fingerprint = PrefixHashes(edited).fingerprint()
        return (
            None if pd.isna(row.doc_id) else int(row.doc_id), len(row.text), hashlib.sha256(edited.encode()).hexdigest(),
            shown(fingerprint), shown(edited_fingerprint), likeness(fingerprint, edited_fingerprint),
            likeness(fingerprint, next_fingerprint), hashes.common_extension(next_hashes),
        )

    return with_followers(docs.select("doc_id", whole_text().alias("text"))).mapInPandas(compare, REPORT)


REPORT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, same_start long"
)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
