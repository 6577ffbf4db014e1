"""Parameters the packaged jobs derive from the tables themselves.

The packaged jobs run without user input, so they pick their request from
the data: the destination is the upload holding the most index rows (ties by
smallest id) that the upload listing knows, and the requesting user is that
upload's main author, who may therefore write to it. Choosing the busiest
upload also makes the jobs exercise the largest author's entries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A fixed point in time for reproducible snapshots (UTC).
SNAPSHOT_TIME = "2022-01-01 00:00:00"

# A later point in time, for changes between two snapshots (UTC).
LATER_SNAPSHOT_TIME = "2024-01-01 00:00:00"

# A cursor between entry ids, for keyset paging; it need not be an entry id.
DEMO_CURSOR = "V"

# Criteria through an array of strings and on a boolean.
DEMO_CRITERIA = {"results.material.elements": "O", "published": True}


@dataclass(frozen=True)
class Target:
    upload_id: str
    user_id: str


def busiest_upload(index: DataFrame, uploads: DataFrame) -> Target:
    """The upload with the most index rows and its main author (one small row)."""
    counts = index.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n"))
    owners = uploads.select("upload_id", "main_author").distinct()
    row = (
        counts.join(owners, "upload_id")
        .orderBy(F.col("n").desc(), F.col("upload_id"), F.col("main_author"))
        .select("upload_id", "main_author")
        .first()
    )
    if row is None:
        raise ValueError("no upload of the index is listed in uploads")
    return Target(row["upload_id"], row["main_author"])


# The same choice in SQL, as a CTE named `target` (upload_id, user_id).
BUSIEST_UPLOAD_SQL = """
target AS (
  SELECT c.upload_id, o.main_author AS user_id
  FROM (SELECT upload_id, count(*) AS n FROM entry_index GROUP BY upload_id) c
  JOIN (SELECT DISTINCT upload_id, main_author FROM uploads) o ON o.upload_id = c.upload_id
  ORDER BY c.n DESC, c.upload_id, o.main_author
  LIMIT 1
)"""
