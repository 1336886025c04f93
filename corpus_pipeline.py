"""From raw documents to the token sequences of a training mix.

Stages run in order, each over all that the one before kept: texts without a
language go, boilerplate lines are cut out, one document of each group of near
duplicates stays, sources are mixed by weight, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.common import read_table, tokenizer_file
from loglake.llm.language_id import UNDETERMINED, identify_language, learn_prototypes
from loglake.llm.line_dedup import drop_boilerplate
from loglake.llm.simhash import near_duplicates
from loglake.llm.source_mix import mix_sources, sized
from loglake.llm.subword_codec import encode_texts
from loglake.session import work_dir

#: Documents that are handed to Python at once.  They may be long, and a task holds several such batches.
DOCUMENTS_AT_ONCE = 500

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def small_batches(spark: SparkSession) -> None:
    """Set how many rows the session hands to Python at once; it holds when a stage's result is written, too."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_AT_ONCE)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without any letter; give documents without a language label the identified one.

    Texts stay unlabelled if no document has a label to learn from.
    """
    small_batches(spark)
    found = identify_language(docs, learn_prototypes(docs)).withColumn("lang_pred", F.nullif("lang_pred", F.lit(UNDETERMINED)))
    return found.where(F.coalesce("text", F.lit("")).rlike(r"\p{L}")).withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that are common in a document's source; ``n_chars`` follows the text."""
    return drop_boilerplate(docs, site="source").withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of smallest id, in each group of near duplicates.

    Documents without an id come last.  The other columns decide between
    documents of one id, so ids may repeat or be missing.
    """
    small_batches(spark)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"), "lang", "source", "n_chars")
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle=3, distance=2)
    first = groups.where(F.col("doc_id") == F.col("component_id")).groupBy(F.col("doc_id").alias("kept")).agg(F.count("*").alias("rows")).checkpoint()
    found = docs.join(first, row == F.col("kept"))
    once = found.where("rows = 1").select(COLUMNS)
    if first.where("rows > 1").isEmpty():
        return once
    return once.unionAll(found.where("rows > 1").select(COLUMNS).distinct())


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that their sources reach the weights of the mix."""
    mixed = mix_sources(sized(docs.select(COLUMNS)), weights=(3, 1, 2))
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document."""
    small_batches(spark)
    pieces = encode_texts(docs, tokenizer_file(spark, "piece_bpe_32k.model"))
    return pieces.select("doc_id", "lang", "source", F.col("pieces.ids").alias("ids"), F.size("pieces.ids").alias("n_tokens"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", cut_boilerplate),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is a Parquet table in the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
