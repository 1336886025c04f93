"""Dropping boilerplate lines by how common they are on their site.

For each site, the pages that hold a line are divided by all pages of the
site.  Lines on two or more pages and above a given ratio (menus, notices,
licence lines) go.  Copies and near copies of a page count as one page
together, so an article that a site serves many times over doesn't make its
own sentences look like boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.common import read_table
from loglake.session import checkpoint_root

#: Up to this many lines, at about 100 bytes each, are broadcast to the pages; more are joined by shuffle.
BROADCAST_LINES = 1_000_000

#: A page is a near copy if other pages have this share of its lines by weight, its longest repeated line left aside.
COPIED_SHARE = 2 / 3

#: A line on more than this share of a site's pages is part of the site, not a sign of copying.
EVERYWHERE = 0.5

#: The low bits of a line's key hold its length, up to this many characters.
LONGEST = 0xFFFF


def line_key(line: Column) -> Column:
    """A number for a line, the same whatever white space surrounds it: 48 bits of a hash, then the length."""
    trimmed = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    return F.shiftleft(F.xxhash64(trimmed), 16).bitwiseOR(F.least(F.length(trimmed), F.lit(LONGEST)).cast("long"))


def key_length(key: Column) -> Column:
    return key.bitwiseAND(F.lit(LONGEST).cast("long"))


def key_weight(key: Column) -> Column:
    """The square of a line's length, so that a page's own sentence outweighs a menu of many short entries."""
    return key_length(key) * key_length(key)


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def near_copies(placed: DataFrame, repeated: DataFrame, sizes: DataFrame) -> DataFrame:
    """``site, lines, surplus``: pages that mostly repeat others, and the part of each that counts with its copies.

    Of n near copies each has a surplus of 1 - 1/n, which leaves one page of
    them all.  The longest repeated line is left aside, so a long notice on
    short pages doesn't make these copies of each other.  For the same reason
    lines on more than :data:`EVERYWHERE` of a site's pages don't count at all.
    ``sizes`` has the number of pages of each site.
    """
    sized = repeated.alias("r").join(sizes.alias("s"), F.col("r.site").eqNullSafe(F.col("s.site")))
    common = sized.select(
        F.col("r.site").alias("line_site"), F.col("line").alias("common"), "r.pages", (F.col("r.pages") > EVERYWHERE * F.col("s.pages")).alias("everywhere"))
    common = F.broadcast(common) if common.count() <= BROADCAST_LINES else common
    shared = (
        placed.join(common, F.col("site").eqNullSafe(F.col("line_site")) & (F.col("line") == F.col("common")))
        .groupBy("site", "page", "weight").agg(F.sort_array(F.collect_list(F.struct("pages", "line", "everywhere")), asc=False).alias("all"))
        .withColumn("shared", F.filter("all", lambda x: ~x["everywhere"]))
        .withColumn("weight", F.aggregate(F.filter("all", lambda x: x["everywhere"]), F.col("weight"), lambda left, x: left - key_weight(x["line"])))
        .withColumn("aside", F.array_max(F.transform("shared", lambda x: key_weight(x["line"]))))
        .withColumn("enough", COPIED_SHARE * (F.col("weight") - F.col("aside")) - 1e-6)
    )
    # From the most common line on, until enough of the page is seen: so many pages share that much.
    seen = F.aggregate(
        "shared", F.struct((-F.col("aside")).alias("weight"), F.lit(1).cast("long").alias("pages")),
        lambda seen, x: F.when(seen["weight"] >= F.col("enough"), seen).otherwise(
            F.struct((seen["weight"] + key_weight(x["line"])).alias("weight"), x["pages"].alias("pages"))))
    return (
        shared.withColumn("seen", seen).where((F.col("seen.weight") >= F.col("enough")) & (F.col("weight") > F.col("aside")))
        .select("site", F.col("all.line").alias("lines"), (1 - 1 / F.col("seen.pages")).alias("surplus"))
    )


def boilerplate_lines(pages: DataFrame, max_ratio: float) -> DataFrame:
    """``site, line, pages, site_pages``: line keys on more than ``max_ratio`` of a site's pages, near copies counted once."""
    distinct = (
        pages.where("text is not null")
        .select("site", F.xxhash64("text").alias("page"), F.array_distinct(F.transform(lines_of(F.col("text")), line_key)).alias("lines"))
        .groupBy("site", "page").agg(F.first("lines").alias("lines"))
        .withColumn("weight", F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + key_weight(line)))
    ).checkpoint()
    placed = distinct.select("site", "page", "weight", F.explode("lines").alias("line")).where(key_length(F.col("line")) > 0)
    repeated = placed.groupBy("site", "line").agg(F.count("*").alias("pages")).where("pages > 1").checkpoint()
    copies = near_copies(placed, repeated, distinct.groupBy("site").agg(F.count("*").alias("pages"))).checkpoint()
    # Rounded, so that the order of adding can't decide about a line.
    counted = F.round(F.sum("pages"), 6)
    totals = (
        distinct.select("site", F.lit(1.0).alias("pages")).unionAll(copies.select("site", -F.col("surplus")))
        .groupBy("site").agg(counted.alias("site_pages"))
    )
    return (
        repeated.unionAll(copies.select("site", F.explode("lines"), -F.col("surplus")))
        .groupBy("site", "line").agg(counted.alias("pages"))
        .where("pages >= 2").alias("l")
        .join(totals.alias("t"), F.col("l.site").eqNullSafe(F.col("t.site")))
        .where(F.col("pages") > max_ratio * F.col("site_pages"))
        .select("l.site", "line", "pages", "site_pages")
    )


def drop_boilerplate(docs: DataFrame, site: str, max_ratio: float = 0.02) -> DataFrame:
    """Cut lines out of ``text`` that stand on too many pages of the row's site.

    Adds ``dropped_lines`` (replacing such a column).  No row is lost: a text
    of boilerplate only becomes empty, a null text stays null, and a null site
    is a site of its own.  Blank lines stay.
    """
    docs = docs.drop("dropped_lines")
    checkpoint_root(docs.sparkSession)
    found = boilerplate_lines(docs.select(F.col(site).alias("site"), "text"), max_ratio).checkpoint()
    # A site has at most (mean lines of a page) / max_ratio such lines, so its array is small.
    by_site = found.groupBy(F.struct("site").alias("key")).agg(F.collect_list("line").alias("common"))
    by_site = F.broadcast(by_site) if found.count() <= BROADCAST_LINES else by_site
    columns = docs.columns
    # The row is packed up, so that no name of its own clashes with those used here.
    packed = docs.select(F.struct("*").alias("row"), F.struct(F.col(site).alias("site")).alias("key"), lines_of(F.col("text")).alias("lines"))
    cut = F.filter("lines", lambda line: ~F.coalesce(F.array_contains("common", line_key(line)), F.lit(False)))
    found = packed.join(by_site, "key", "left").withColumn("kept", cut).withColumn("dropped", F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)))
    text = F.when(F.col("dropped") > 0, F.array_join("kept", "\n")).otherwise(F.col("row.text")).alias("text")
    return found.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in columns], F.col("dropped").alias("dropped_lines"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that are common in its source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, site="source").select("doc_id", "source", "dropped_lines", "text")
