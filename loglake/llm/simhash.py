"""Near-duplicate groups by SimHash fingerprints.

Distinct fingerprints are compared exactly, tile against tile, with numpy's
exclusive-or and bit counts.  Two kinds of tile pairs are never formed:
fingerprints within the distance agree on one of a few blocks of bits, so
tiles hold one value of one block; and their numbers of set bits differ by no
more than the distance, so tiles of other bit counts are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.common import read_table, whole_text
from loglake.llm.components import connected_components
from loglake.session import checkpoint_root

#: Fingerprints of a tile that are compared with the others at once.
ROWS_AT_ONCE = 512


def text_fingerprint(text: str, shingle: int) -> int:
    """64 bits, each set if it is set in more than half of the shingles' hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle: int) -> Column:
    """Fingerprint of a text over its runs of ``shingle`` words, as a signed number."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([text_fingerprint(t.as_py() or "", shingle) for t in texts], np.uint64).view(np.int64))

    return fingerprint(text)


def tile_links(own: np.ndarray, others: np.ndarray, distance: int) -> np.ndarray:
    """Links that connect all fingerprints of a tile that are near each other, at most one for each of them."""
    nodes = np.unique(np.concatenate([own, others]))
    label, near = np.arange(len(nodes)), []
    for start in range(0, len(own), ROWS_AT_ONCE):
        part = own[start : start + ROWS_AT_ONCE]
        a, b = np.nonzero(np.bitwise_count(part[:, None] ^ nodes[None, :]) <= distance)
        near = [*near, np.stack([np.searchsorted(nodes, part[a]), b])]
        a, b = np.concatenate(near, axis=1)
        while True:  # every fingerprint takes the least label next to it
            before = label.copy()
            np.minimum.at(label, a, label[b])
            np.minimum.at(label, b, label[a])
            label = label[label]
            if (label == before).all():
                break
        near = [np.stack([np.arange(len(nodes)), label])]
    moved = label != np.arange(len(nodes))
    return np.stack([nodes[moved], nodes[label[moved]]])


def near_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints, enough to connect all within ``distance`` bits."""
    blocks = distance + 1
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    value = F.col("fingerprint")
    places = F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft(value, 64 - high), 64 - high + low).alias("bits"))
        for i, (low, high) in enumerate(zip(cuts, cuts[1:]))
    ])
    ones = F.bit_count(value).cast("int")
    # A fingerprint is at home in the tile of its own bit count and a guest in those of slightly smaller ones.
    tiles = (
        fingerprints.select(value, F.explode(places).alias("place"), ones.alias("ones"))
        .select(value, "place.*", F.explode(F.sequence(F.col("ones") - distance, F.col("ones"))).alias("tile"), "ones")
        .select("block", "bits", "tile", (F.col("ones") != F.col("tile")).alias("guest"), value)
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            key = batch[["block", "bits", "tile"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
            yield links(batch.iloc[: starts[-1]], starts)
            held = batch.iloc[starts[-1] :]  # the last tile may go on in the next batch
        if held is not None:
            yield links(held, np.array([0, len(held)]))

    def links(rows: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        values, guest = rows["fingerprint"].to_numpy().view(np.uint64), rows["guest"].to_numpy(bool)
        found = [np.zeros((2, 0), np.uint64)]
        for a, b in zip(starts, starts[1:]):
            if b - a > 1 and not guest[a]:
                home = a + int(np.count_nonzero(~guest[a:b]))
                found.append(tile_links(values[a:home], values[home:b], distance))
        return pd.DataFrame(np.concatenate(found, axis=1).view(np.int64).T, columns=["a", "b"])

    by_tile = tiles.repartition("block", "bits", "tile").sortWithinPartitions("block", "bits", "tile", "guest")
    return by_tile.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of each row, its columns apart from the id dropped.

    Texts are in one component if a chain of fingerprints leads from one to
    the other with at most ``distance`` bits changed at each step;
    ``component_id`` is the smallest ``doc_id`` in it (null if all are null).
    Texts without words, null ones included, have fingerprint zero.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", simhash(whole_text(), shingle).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    parts = connected_components(near_fingerprints(distinct.select("fingerprint"), distance))
    grouped = (
        distinct.join(parts, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    ).checkpoint()
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over runs of three words, at two differing bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, distance=2)
