"""Listing the objects of a lake as a DataFrame.

The listing has the columns of a lake listing table (object_key, size_bytes,
modified_at), so every report over a listing runs on a live lake and on a
stored listing alike.  It uses the ``binaryFile`` source with only the path,
length and modification time selected, so no file content is read.  Like all
Spark file listings it leaves out files and folders whose names start with
'_' or '.', and empty files.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loglake.schema import LISTING_SCHEMA, Zones
from loglake.sources.landing import escape_glob

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:")


def _root_in_listing(root: str) -> str:
    """The form in which a root appears inside the paths a listing returns."""
    if root.startswith("file://"):
        return root[len("file://"):].rstrip("/")
    if root.startswith("file:"):
        return root[len("file:"):].rstrip("/")
    if _SCHEME.match(root):
        return root.rstrip("/")
    return os.path.abspath(root).rstrip("/")


def list_objects(
    spark: SparkSession,
    zones: Zones,
    prefix: str,
    recursive: bool = True,
    name_pattern: str | None = None,
) -> DataFrame:
    """Every visible file below ``prefix``; empty when the folder is missing.

    ``recursive`` descends into subfolders; ``name_pattern`` keeps only file
    names matching that glob (such as ``*.csv``).
    """
    root = _root_in_listing(zones.root)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if name_pattern:
        reader = reader.option("pathGlobFilter", name_pattern)
    try:
        files = reader.load(escape_glob(zones.path(prefix))).select("path", "length", "modificationTime")
        files.schema  # resolve the path now, so a missing folder is reported here
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], LISTING_SCHEMA)
        raise
    key_start = F.instr(F.col("path"), root + "/") + F.lit(len(root) + 1)
    return files.select(
        F.substr(F.col("path"), key_start).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
