"""Token counts of a byte-level BPE vocabulary, without producing tokens.

A text is cut into words by the vocabulary's split pattern.  In each word the
adjacent pair of lowest rank is merged again and again; a heap holds the
pairs and a linked list the symbols that are left.  The count is the number
of bytes less the number of merges, so no token is ever looked up.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.common import Remembered, read_table, tokenizer_file, whole_text

#: The split pattern of byte-level vocabularies: contractions, then runs of
#: letters, digits or other signs with one space before them, then white space.
SPACE = r"\t-\r\x20\x85\xA0  -     　"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

#: Counts that a worker remembers, by word and by run between two spaces.
REMEMBERED_WORDS, REMEMBERED_CHUNKS = 1 << 20, 1 << 19

#: A space inside or at the end of a run of white space: no cut is allowed before it.
INNER_SPACE = rf"[{SPACE}] (?:[{SPACE}]|\Z)"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable bytes stand for themselves; the others take the letters from
    256 upwards in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeCounter:
    """Counts the tokens of texts under one vocabulary."""

    def __init__(self, vocabulary: bytes) -> None:
        spec = json.loads(vocabulary)
        letters = byte_letters()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        #: A symbol is a byte, or 256 and the rank of the merge that made it; a pair of symbols is one number.
        symbols = {bytes([b]): b for b in range(256)}
        self.ranks: dict[int, int] = {}
        for rank, pair in enumerate(pairs):
            left, right = (bytes(letters[c] for c in part) for part in pair)
            self.ranks[symbols[left] << 32 | symbols[right]] = rank
            symbols.setdefault(left + right, 256 + rank)
        self.split = regex.compile(SPLIT_PATTERN)
        self.inner_space = re.compile(INNER_SPACE)
        special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.words = Remembered(lambda word: self.merged_length(word.encode()), REMEMBERED_WORDS)
        self.chunks = Remembered(lambda chunk: self.count_words(" " + chunk), REMEMBERED_CHUNKS)

    def merged_length(self, word: bytes) -> int:
        """Symbols left when no adjacent pair of ``word`` has a rank."""
        rank_of, end, push, pop = self.ranks.get, len(word), heapq.heappush, heapq.heappop
        symbols, after, before = list(word), list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [rank << 32 | i for i in range(end - 1) if (rank := rank_of(word[i] << 32 | word[i + 1])) is not None]
        heapq.heapify(heap)
        left = end
        while heap:
            entry = pop(heap)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j >= end or symbols[i] < 0 or rank_of(symbols[i] << 32 | symbols[j]) != rank:
                continue  # one of the two has been merged since
            merged = symbols[i] = 256 + rank
            symbols[j] = -1
            left -= 1
            after[i] = following = after[j]
            if following < end:
                before[following] = i
                if (rank := rank_of(merged << 32 | symbols[following])) is not None:
                    push(heap, rank << 32 | i)
            if (previous := before[i]) >= 0 and (rank := rank_of(symbols[previous] << 32 | merged)) is not None:
                push(heap, rank << 32 | previous)
        return left

    def count_words(self, text: str) -> int:
        return sum(self.words[m[0]] for m in self.split.finditer(text))

    def count_plain(self, text: str) -> int:
        """Tokens of a text without special tokens.

        No word holds a space after its first character, so a text may be cut
        before any space that has something else than white space on one side.
        """
        if self.inner_space.search(text):
            return self.count_words(text)
        first, *chunks = text.split(" ")
        return self.count_words(first) + sum(map(self.chunks.__getitem__, chunks))

    def count(self, text: str) -> int:
        """Tokens of a text; a special token written in it counts as one."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(map(self.count_plain, parts))


@lru_cache(maxsize=2)
def merge_counter(vocabulary: bytes) -> MergeCounter:
    return MergeCounter(vocabulary)


def token_count(text: Column, vocabulary: Broadcast) -> Column:
    """Number of tokens of a text column under a broadcast ``tokenizers`` JSON vocabulary."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = merge_counter(vocabulary.value)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: Broadcast, limit: int, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to each row.

    A null or empty text has no bytes and no tokens.  Repeated rows are each
    counted.  Columns of these names that the input already has are replaced;
    all others pass through.
    """
    return docs.withColumns({
        "n_bytes": F.octet_length(whole_text(text)).cast("long"),
        "n_tokens": token_count(whole_text(text), vocabulary),
    }).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file(spark, "byte_bpe_50k.json"), limit=512)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
