"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  A document's expected copies are
its share of that target; the whole part is taken for certain.  For the rest,
documents are ranked by random odds divided by the odds of their inclusion,
and the sample is closed where the words taken meet the target, so its size
is fixed although the probabilities are unequal.

All of it is DataFrame work.  No source is ever ranked in one task: ranks are
counted in bins of aggregated words, and only the bin in which the target
falls is divided further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.llm.common import WORD_PATTERN, read_table
from loglake.session import checkpoint_root

#: Bins per level and levels of the search for the rank that closes a sample:
#: together they tell ranks apart to 36 bits.
BINS, LEVELS = 1 << 12, 3

#: Tables of up to this many sources are broadcast to the rows; larger ones are joined by shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text, null read as none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target``: the words each source should give.

    Sources in code-point order (null last) take the weights in turn.  All
    together get ``share`` times the corpus, none more than ``most`` times its
    own size; what a capped source can't take goes to the others by weight.
    One row per source is ordered in one partition.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = total.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    # Sources fill up in the order of their room per weight: the level at which the remaining ones
    # share the rest is the first that leaves the next source below its cap.
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        weighted.withColumn("room", most * F.col("source_size"))
        .withColumn("wanted", share * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("room").over(filled), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("room", F.coalesce(F.col("level") * F.col("weight"), "room")).alias("target"))
    )


def of_source(rows: DataFrame, table: DataFrame, sources: int) -> DataFrame:
    """Rows with the columns of their source's line in a table of ``sources`` lines (null matches null)."""
    names = [c for c in table.columns if c != "source"]
    table = table.select(F.col("source").alias("own_source"), *names)
    table = F.broadcast(table) if sources <= BROADCAST_SOURCES else table
    return rows.join(table, F.col("source").eqNullSafe(F.col("own_source")), "left").drop("own_source")


def copies_per_liking(points: DataFrame, targets: DataFrame, liking: Column, most: int, sources: int) -> DataFrame:
    """``source, scale``: a document's expected copies are ``scale`` times its liking, ``most`` at the highest.

    What documents at that limit can't take goes to the others of their
    source.  Each turn may bring more documents to the limit, until none is
    added and the expected words equal the target.
    """
    found = targets.select("source", "target", F.lit(0.0).alias("scale"))
    while True:
        full = F.col("scale") * liking >= most
        sums = of_source(points.drop("target"), found, sources).groupBy("source").agg(
            F.first("target").alias("target"), F.first("scale").alias("before"),
            F.sum(F.when(full, most * F.col("size")).otherwise(0)).alias("taken"),
            F.sum(F.when(full, 0.0).otherwise(F.col("size") * liking)).alias("liked"))
        scale = F.greatest("before", (F.col("target") - F.col("taken")) / F.nullif("liked", F.lit(0.0)))
        found = sums.select("source", "target", "before", scale.alias("scale")).checkpoint()
        if found.where(F.col("scale") > F.col("before") * (1 + 1e-9)).isEmpty():
            return found.select("source", "scale")


def sample_cuts(ranked: DataFrame, needed: DataFrame, sources: int) -> DataFrame:
    """``source, cut``: the rank below which each source's documents belong to its sample.

    ``ranked`` has ``source, rank, size`` with ranks from 0 to 1, ``needed``
    has ``source, words``.  Each level sums the words per bin, finds the bin
    in which the needed words are reached, and divides that one further.
    """
    found = needed.select("source", "words", F.lit(0.0).alias("cut"))
    for level in range(1, LEVELS + 1):
        width = float(BINS) ** -level
        place = F.floor((F.col("rank") - F.col("cut")) / width)
        by_bin = (
            of_source(ranked, found.select("source", "words", "cut"), sources).withColumn("bin", place).where(F.col("bin").between(0, BINS - 1))
            .groupBy("source", "words", "cut", "bin").agg(F.sum("size").alias("size"))
        )
        before = F.sum("size").over(Window.partitionBy("source").orderBy("bin")) - F.col("size")
        found = (
            by_bin.withColumn("left", F.col("words") - before).where("left >= 0")
            .groupBy("source").agg(F.max_by(F.struct("cut", "bin", "size", "left"), "bin").alias("last"))
            .select("source", F.col("last.left").alias("words"), F.col("last.size").alias("size"),
                    (F.col("last.cut") + F.col("last.bin") * width).alias("cut"))
        ).checkpoint()
    # The last bin holds hardly more than one document: take it if that ends nearer to the words needed.
    return found.select("source", (F.col("cut") + F.when(2 * F.col("words") >= F.col("size"), width).otherwise(0.0)).alias("cut"))


def sized(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add the words of each text as ``size`` and a random ``chance`` between 0 and 1.

    The chance depends on the row and the seed only; rows equal in every
    column share it, and so share one fate.
    """
    docs = docs.drop("size", "chance")
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *map(F.col, docs.columns)), 12)
    return docs.withColumns({"size": word_count(F.col("text")), "chance": (bits.cast("double") + 0.5) * 2.0**-52})


def mix_sources(
    docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: int = 2, preference: str | None = None,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` to documents from :func:`sized`.

    ``copies`` is how often the mix holds the document, 0 to ``most``, and
    ``taken`` the words that makes.  ``preference`` may name a column of
    numbers above zero to which expected copies are in proportion (any other
    value counts as zero), as far as ``most`` allows.  A null source is a source of its own.  Columns
    that have one of the added names are replaced.
    """
    added = ["source_size", "target", "copies", "taken"]
    liking = F.greatest(F.coalesce(F.col(preference).cast("double"), F.lit(0.0)), F.lit(0.0)) if preference else F.lit(1.0)
    document = F.struct(*[c for c in docs.columns if c not in added]).alias("document")
    docs, liking = docs.select("source", "size", "chance", liking.alias("liking"), document), F.col("liking")
    expected = F.least(F.lit(float(most)), F.coalesce(F.col("scale") * liking, F.lit(0.0)))
    whole, part = F.floor(expected), expected - F.floor(expected)
    order = (F.col("chance") / (1 - F.col("chance"))) / (part / (1 - part))
    rank = F.when(part > 0, order / (1 + order))

    checkpoint_root(docs.sparkSession)
    points = docs.drop("document").checkpoint()
    targets = source_targets(points, weights, share, most).checkpoint()
    sources = targets.count()
    targets = of_source(targets, copies_per_liking(points, targets, liking, most, sources), sources).checkpoint()
    points = of_source(points, targets, sources)
    needed = points.groupBy("source").agg((F.first("target") - F.sum(whole * F.col("size"))).alias("words"))
    cuts = sample_cuts(points.where("size > 0").select("source", "size", rank.alias("rank")), needed.where("words > 0"), sources)
    targets = of_source(targets, cuts, sources)

    copies = (whole + F.coalesce(rank < F.col("cut"), F.lit(False)).cast("long")).cast("int")
    mixed = of_source(docs, targets, sources).withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
    return mixed.select("document.*", *added)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes, with sources weighted 3, 1, 2 in turn.

    Longer documents are preferred, by the binary digits of their size: one of
    1,000 words is expected twice as often as one of 30.
    """
    docs = sized(read_table(spark, tables_dir, "documents"))
    checkpoint_root(spark)
    docs = docs.select("doc_id", "source", "size", "chance", F.length(F.bin("size")).alias("digits")).checkpoint()
    mixed = mix_sources(docs, weights=(3, 1, 2), preference="digits")
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")
