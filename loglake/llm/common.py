"""What the text operators share: table readers and tokenizer files."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


#: The longest word whose result is remembered.
REMEMBERED_LENGTH = 64


class Remembered(dict):
    """Results by word, worked out by ``find`` and kept up to a bound; long words are not kept."""

    def __init__(self, find: Callable[[str], Any], most: int) -> None:
        super().__init__()
        self.find, self.most = find, most

    def __missing__(self, key: str) -> Any:
        found = self.find(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= self.most:
                self.clear()
            self[key] = found
        return found


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text of a row, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def tokenizer_file(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """A vocabulary file as broadcast bytes, so executors need no path of their own.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR`` of the
    driver.  Such files hold a few megabytes, whatever the size of the corpus.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())
