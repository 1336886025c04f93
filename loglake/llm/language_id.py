"""Language identification with hyperdimensional profiles.

Every letter has a random vector of ones and minus ones.  The letters of an
n-gram are rotated by their place and multiplied into the n-gram's vector;
a text's profile is the sum over its n-grams, a language's prototype the sum
of its documents' normalised profiles.  A text gets the language whose
prototype has the greatest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.common import read_table, whole_text

#: Length of the vectors, and letters in an n-gram.
DIMENSIONS, GRAM = 1024, 3

#: Texts and n-grams whose vectors are in memory at once.
TEXTS_AT_ONCE, GRAMS_AT_ONCE = 256, 4096

UNDETERMINED = "und"

Prototypes = tuple[list[str], np.ndarray]


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(maxsize=1 << 13)
def letter_vector(code: int) -> np.ndarray:
    return (2 * np.random.default_rng(code).integers(0, 2, DIMENSIONS) - 1).astype(np.int8)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, packed into numbers of 21 bits a letter, and their counts.

    Anything but letters is a gap.  N-grams with a gap inside are left out, so
    words count with their edges, wherever they stand.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.where(letter_table()[codes], codes, 0)
    codes = np.concatenate([[0], codes, [0] * (GRAM - 1)])
    windows = np.lib.stride_tricks.sliding_window_view(codes, GRAM)
    inside = (windows[:, 1:-1] != 0).all(axis=1)
    packed = sum(codes[i : len(codes) - GRAM + 1 + i] << 21 * (GRAM - 1 - i) for i in range(GRAM))
    return np.unique(packed[inside], return_counts=True)


def gram_vectors(packed: np.ndarray) -> np.ndarray:
    """One row per n-gram: the product of its letters' vectors, each rotated by its place."""
    bound = np.ones((len(packed), DIMENSIONS), np.int8)
    for place in range(GRAM):
        letters, which = np.unique(packed >> 21 * (GRAM - 1 - place) & 0x1FFFFF, return_inverse=True)
        bound *= np.stack([np.roll(letter_vector(int(c)), place) for c in letters])[which]
    return bound.astype(np.float32)


def profiles(texts: list[str]) -> np.ndarray:
    """Unit profile of each text; zeros for a text without letters."""
    counted = [grams(t) for t in texts]
    row = np.repeat(np.arange(len(texts)), [len(g) for g, _ in counted])
    distinct, column = np.unique(np.concatenate([g for g, _ in counted]), return_inverse=True)
    counts = np.concatenate([c for _, c in counted]).astype(np.float32)
    order = np.argsort(column, kind="stable")
    row, column, counts = row[order], column[order], counts[order]
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(distinct), GRAMS_AT_ONCE):
        part = distinct[start : start + GRAMS_AT_ONCE]
        own = slice(*np.searchsorted(column, [start, start + len(part)]))
        table = np.zeros((len(texts), len(part)), np.float32)
        table[row[own], column[own] - start] = counts[own]
        total += table @ gram_vectors(part)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def in_parts(texts: list[str]) -> Iterator[np.ndarray]:
    return (profiles(texts[i : i + TEXTS_AT_ONCE]) for i in range(0, len(texts), TEXTS_AT_ONCE))


def learn_prototypes(docs: DataFrame, per_language: int = 5000) -> Prototypes:
    """Languages and their unit prototypes, from the ``text`` and non-null ``lang`` of ``docs``.

    Copies of a text count once.  Languages with more than about
    ``per_language`` distinct texts are learned from a sample of that many,
    drawn by a hash of the text.  The driver holds one count and one vector
    per language.
    """
    docs = docs.where("lang is not null").select("lang", whole_text().alias("text"))
    distinct = docs.select("lang", F.xxhash64("text")).distinct()
    share = {r["lang"]: min(1.0, per_language / r["count"]) for r in distinct.groupBy("lang").count().collect()}
    if not share:
        return [], np.zeros((0, DIMENSIONS), np.float32)
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    drawn = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000).distinct()

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                sums[lang] = sums.get(lang, 0) + sum(part.sum(axis=0, dtype=np.float64) for part in in_parts(list(texts)))
        if sums:
            yield pd.DataFrame({"lang": list(sums), "bundle": [v.tolist() for v in sums.values()]})

    summed = (
        drawn.mapInPandas(bundle, "lang string, bundle array<double>")
        .select("lang", F.posexplode("bundle")).groupBy("lang", "pos").agg(F.sum("col").alias("value")).collect()
    )
    languages = sorted({r["lang"] for r in summed})
    prototypes = np.zeros((len(languages), DIMENSIONS))
    for r in summed:
        prototypes[languages.index(r["lang"]), r["pos"]] = r["value"]
    return languages, (prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True).clip(1e-9)).astype(np.float32)


def language(text: Column, prototypes: Prototypes) -> Column:
    """A struct of ``lang`` and ``score``, the cosine with that language's prototype (0 to 1)."""
    languages, vectors = prototypes

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found, scores = [], []
        for part in in_parts([t or "" for t in texts.to_pylist()]):
            likeness = part @ vectors.T if languages else np.zeros((len(part), 1))
            known = part.any(axis=1) & bool(languages)
            found += [languages[best] if sure else UNDETERMINED for best, sure in zip(likeness.argmax(axis=1), known)]
            scores.append(np.where(known, likeness.max(axis=1), 0).clip(0, 1).astype(np.float64))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], ["lang", "score"])

    return predict(text)


def identify_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add ``lang_pred`` and ``score``, replacing columns of these names.

    A null text and one without letters are undetermined (``und``, score 0),
    as is every text when no language was learned.  Of equally near languages the
    first by name counts.
    """
    packed = docs.drop("lang_pred", "score").select(F.struct("*").alias("row"), language(whole_text(), prototypes).alias("found"))
    return packed.select("row.*", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def held_out() -> Column:
    """The quarter of documents that no language is learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    prototypes = learn_prototypes(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), prototypes)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
