"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors lie in blocks of neighbouring ids with the least and greatest value
of each component.  From these a query has an upper bound for every block.
It visits blocks from the highest bound down and stops when a bound is below
its k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.llm.common import read_table
from loglake.session import checkpoint_root

#: Vectors in a block, blocks in a stored range, queries that visit a range together.
BLOCK, BLOCKS_PER_RANGE, QUERIES = 512, 8, 1024

PACKED = "size int, ids binary, vectors binary"


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows of up to ``rows`` vectors with neighbouring ids, as bytes."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, same in batch.groupby(batch["vector"].map(len)):
                for start in range(0, len(same), rows):
                    part = same.iloc[start : start + rows]
                    yield pd.DataFrame({
                        "size": [size], "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                        "vectors": [np.stack(part["vector"]).astype(np.float64).tobytes()],
                    })

    return vectors.repartitionByRange("vec_id").sortWithinPartitions("vec_id").mapInPandas(pack, PACKED)


def visit(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors of one range for each query, ties to the smaller id."""
    starts = np.arange(0, len(ids), BLOCK)
    least, most = np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    for turn in range(len(starts)):
        block = order[:, turn]
        open_ = bounds[np.arange(len(queries)), block] >= scores[:, -1]
        if not open_.any():
            break
        for b in np.unique(block[open_]):
            own = np.flatnonzero(open_ & (block == b))
            part = slice(starts[b], starts[b] + BLOCK)
            new = queries[own] @ vectors[part].T
            new[query_ids[own, None] == ids[None, part]] = -np.inf
            all_scores = np.concatenate([scores[own], new], axis=1)
            all_ids = np.concatenate([found[own], np.broadcast_to(ids[part], new.shape)], axis=1)
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[own] = np.take_along_axis(all_scores, best, axis=1)
            found[own] = np.take_along_axis(all_ids, best, axis=1)
    row, place = np.nonzero(np.isfinite(scores))
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": found[row, place], "score": scores[row, place].astype(np.int64)})


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k greatest inner products of each query with other vectors.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers.
    Rows without an id, without a vector or with a null in it take no part; of
    rows that share an id the one with the smallest vector counts.  Vectors of
    another length than the query's are passed over.  Scores are exact below
    2**53.
    """
    def usable(rows: DataFrame) -> DataFrame:
        whole = rows.where("vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
        return whole.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    checkpoint_root(vectors.sparkSession)
    ranges = packed(usable(vectors), BLOCK * BLOCKS_PER_RANGE).checkpoint()
    groups = packed(usable(queries), QUERIES).select(
        F.col("size").alias("query_size"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")).checkpoint()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                query_ids, ids = np.frombuffer(r.query_ids, np.int64), np.frombuffer(r.ids, np.int64)
                asked, held = (np.frombuffer(x).reshape(-1, r.size) for x in (r.queries, r.vectors))
                yield visit(asked, query_ids, held, ids, k)

    # Each packed group of queries goes to every place, where it meets the ranges kept there.
    places = max(1, ranges.count())
    ranges = ranges.withColumn("place", F.pmod(F.xxhash64("ids"), F.lit(places)))
    groups = groups.withColumn("query_place", F.explode(F.sequence(F.lit(0), F.lit(places - 1))))
    pairs = ranges.join(groups, (F.col("place") == F.col("query_place")) & (F.col("size") == F.col("query_size")))
    best = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding the 20 others of greatest inner product, in steps of 1/64."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = read_table(spark, tables_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)
