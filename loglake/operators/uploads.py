"""Planning uploads into the landing zone: keys and collisions.

Every requested local file lands at ``raw/logs/<base>_<stamp><ext>``, the
stamp being the request instant in UTC.  Files with one base name and one
stamp would overwrite each other, so such keys are found before landing and
reported instead of silently losing data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.keys import landing_key


def landing_keys(requests: DataFrame) -> DataFrame:
    """Each requested file with its landing key."""
    return requests.select("request_id", "source_path", landing_key("source_path", "requested_at").alias("key"))


def with_collisions(requests: DataFrame) -> DataFrame:
    """Requested files with their key and how many requested files share that key.

    The counts are a grouped aggregate joined back on the key, so a key that
    many files share is split by adaptive skew handling rather than held by
    one window partition.
    """
    keyed = requests.withColumn("key", landing_key("source_path", "requested_at"))
    sharing = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("sharing"))
    return keyed.join(sharing, "key")


def landing_key_collisions(requests: DataFrame) -> DataFrame:
    """Keys that two or more requested files share: the rows and calls sharing each."""
    return (
        requests.withColumn("key", landing_key("source_path", "requested_at"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("sources"), F.countDistinct("request_id").alias("requests"))
        .where(F.col("sources") >= 2)
    )


def upload_batch_summary(requests: DataFrame) -> DataFrame:
    """Per upload call: files, bytes, and how many collide on their landing key."""
    return (
        with_collisions(requests)
        .groupBy("request_id")
        .agg(
            F.min("requested_at").alias("requested_at"),
            F.count(F.lit(1)).alias("sources"),
            F.sum("size_bytes").alias("bytes"),
            F.count_if(F.col("sharing") >= 2).alias("colliding"),
        )
        .withColumn("landable", F.col("sources") - F.col("colliding"))
    )


# Reference SQL (DuckDB) over the view upload_requests.
LANDING_KEYS_SQL = r"""
SELECT request_id, source_path,
  'raw/logs/' ||
  CASE WHEN regexp_matches(name, '^(.*[^.].*)(\.[^.]*)$') THEN regexp_extract(name, '^(.*[^.].*)(\.[^.]*)$', 1) ELSE name END ||
  '_' || strftime(requested_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') ||
  CASE WHEN regexp_matches(name, '^(.*[^.].*)(\.[^.]*)$') THEN regexp_extract(name, '^(.*[^.].*)(\.[^.]*)$', 2) ELSE '' END
  AS key
FROM (SELECT *, regexp_extract(source_path, '[^/]*$') AS name FROM upload_requests)
"""

LANDING_KEY_COLLISIONS_SQL = f"""
SELECT key, count(*) AS sources, count(DISTINCT request_id) AS requests
FROM ({LANDING_KEYS_SQL}) GROUP BY key HAVING count(*) >= 2
"""

UPLOAD_BATCH_SUMMARY_SQL = f"""
WITH keyed AS ({LANDING_KEYS_SQL}),
shared AS (SELECT key, count(*) AS n FROM keyed GROUP BY key)
SELECT u.request_id, min(u.requested_at) AT TIME ZONE 'UTC' AS requested_at, count(*) AS sources,
       sum(u.size_bytes) AS bytes, count(*) FILTER (WHERE s.n >= 2) AS colliding,
       count(*) - count(*) FILTER (WHERE s.n >= 2) AS landable
FROM upload_requests u JOIN keyed k USING (request_id, source_path) JOIN shared s USING (key)
GROUP BY u.request_id
"""
