"""Names of published export bundles.

An export is published as ``export_entries_<start time>`` (a directory) or
the same name plus ``.zip``, the start time being ISO-8601 UTC with every
``:`` replaced by ``-``. When the upload already holds the name, the bundle
takes ``base(1)``, ``base(2)``, ... (the smallest free counter, before
``.zip``). Requests of one upload claim names in submission order, so a name
claimed earlier is taken for later requests.

Counters are assigned for all requests at once. For one (upload, base name,
kind) group let the taken counters be t_1 < t_2 < ...; the number of free
counters below t_j is g_j = t_j - (j - 1), and the i-th request (from 0) gets
counter i + #{j : g_j <= i}. That count is a running sum over the taken and
requested rows sorted together: a streaming window per group, linear in its
size, and no request is ever paired with every existing file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUNDLE_PREFIX = "export_entries_"
ERROR_BUNDLE_BASE = "export_entries_error"

# A counter suffix as the publisher writes it: "(k)" with k >= 1, no leading zeros.
_COUNTER = r"(?:\(([1-9][0-9]*)\))?"


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 UTC text of a timestamp, fraction left out when it is zero.

    Matches Python's ``datetime.isoformat()`` for aware UTC datetimes:
    ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``.
    """
    # Counted from the epoch in a type without time zone, so the session's zone plays no part.
    since = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    text = (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=since)).cast("string")
    frac = F.when(F.length(text) > 19, F.rpad(F.substring(text, 20, 7), 7, "0")).otherwise(F.lit(""))
    return F.concat(F.translate(F.substring(text, 1, 19), " ", "T"), frac, F.lit("+00:00"))


def bundle_base(submitted_at: Column) -> Column:
    return F.concat(F.lit(BUNDLE_PREFIX), F.regexp_replace(iso_utc_text(submitted_at), ":", "-"))


def existing_names(upload_files: DataFrame) -> DataFrame:
    """(upload_id, kind, base, counter) for every name an upload already holds.

    A zip name is taken by a path equal to it; a directory name by a path
    equal to it or starting with it followed by ``/``.
    """
    files = upload_files.select("upload_id", "path").dropDuplicates()
    zips = files.where(~F.col("path").contains("/")).select(
        "upload_id",
        F.lit("zip").alias("kind"),
        F.regexp_extract("path", rf"^(.*?){_COUNTER}\.zip$", 1).alias("base"),
        F.regexp_extract("path", rf"^(.*?){_COUNTER}\.zip$", 2).alias("__k"),
        F.col("path").rlike(r"\.zip$").alias("__ok"),
    )
    top = F.split(F.col("path"), "/").getItem(0)
    dirs = files.select(
        "upload_id",
        F.lit("dir").alias("kind"),
        F.regexp_extract(top, rf"^(.*?){_COUNTER}$", 1).alias("base"),
        F.regexp_extract(top, rf"^(.*?){_COUNTER}$", 2).alias("__k"),
        F.lit(True).alias("__ok"),
    )
    both = zips.unionByName(dirs).where(F.col("__ok") & (F.col("base") != ""))
    return both.select(
        "upload_id",
        "kind",
        "base",
        F.when(F.col("__k") == "", F.lit(0)).otherwise(F.col("__k").try_cast("bigint")).alias("counter"),
    ).where("counter is not null").distinct()  # a number beyond 64 bits never is the smallest free one


def claim_names(claims: DataFrame, upload_files: DataFrame) -> DataFrame:
    """Assign each claim the smallest free name in its upload, in claim order.

    ``claims`` has ``request_id``, ``upload_id``, ``base``, ``zipped`` and
    ``submitted_at``. Returns ``request_id`` and ``bundle_name``.
    """
    group = ["upload_id", "base", "kind"]
    req = claims.select(
        "request_id",
        "upload_id",
        "base",
        F.when(F.col("zipped"), "zip").otherwise("dir").alias("kind"),
        "submitted_at",
    )
    req = req.withColumn(
        "__i",
        F.row_number().over(Window.partitionBy(*group).orderBy("submitted_at", "request_id")) - 1,
    )
    wanted = req.select(*group).distinct()
    taken = existing_names(upload_files).join(wanted, group, "left_semi")
    taken = taken.withColumn(
        "__g", F.col("counter") - (F.row_number().over(Window.partitionBy(*group).orderBy("counter")) - 1)
    )
    events = req.select(
        *group, F.col("__i").alias("__key"), F.lit(0).alias("__taken"), "request_id"
    ).unionByName(
        taken.select(*group, F.col("__g").alias("__key"), F.lit(1).alias("__taken"), F.lit(None).cast("bigint").alias("request_id"))
    )
    running = F.sum("__taken").over(
        Window.partitionBy(*group)
        .orderBy(F.col("__key"), F.col("__taken").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = events.withColumn("__before", running).where(F.col("__taken") == 0)
    counter = F.col("__key") + F.col("__before")
    name = F.concat(
        F.col("base"),
        F.when(counter == 0, F.lit("")).otherwise(F.concat(F.lit("("), counter.cast("string"), F.lit(")"))),
        F.when(F.col("kind") == "zip", F.lit(".zip")).otherwise(F.lit("")),
    )
    return counted.select("request_id", name.alias("bundle_name"))


_STAMP = r"^export_entries_(\d{4}-\d{2}-\d{2})T(\d{2})-(\d{2})-(\d{2})(\.\d{1,6})?\+00-00(\([1-9][0-9]*\))?(\.zip)?$"


def prior_export_bundles(upload_files: DataFrame) -> DataFrame:
    """Export bundles already published in each upload.

    A bundle is a top-level name starting with ``export_entries_``: ``X.zip``
    with no ``/`` (zipped), or ``X`` / ``X/...`` where ``X`` does not end in
    ``.zip`` (a directory). Exact copies of file rows count once.
    """
    files = upload_files.select("upload_id", "path", "size_bytes").dropDuplicates()
    top = F.split(F.col("path"), "/").getItem(0)
    is_zip = ~F.col("path").contains("/") & F.col("path").endswith(".zip")
    named = files.select(
        "upload_id",
        "path",
        "size_bytes",
        F.when(is_zip, F.col("path")).otherwise(top).alias("bundle_name"),
        is_zip.alias("zipped"),
    ).where(
        F.col("bundle_name").startswith(BUNDLE_PREFIX)
        & (F.col("zipped") | ~F.col("bundle_name").endswith(".zip"))
    )
    agg = named.groupBy("upload_id", "bundle_name", "zipped").agg(
        F.count_distinct("path").alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
    )
    stamp = F.concat(
        F.regexp_extract("bundle_name", _STAMP, 1),
        F.lit(" "),
        F.regexp_extract("bundle_name", _STAMP, 2),
        F.lit(":"),
        F.regexp_extract("bundle_name", _STAMP, 3),
        F.lit(":"),
        F.regexp_extract("bundle_name", _STAMP, 4),
        F.regexp_extract("bundle_name", _STAMP, 5),
        F.lit("+00:00"),
    )
    start = F.when(F.col("bundle_name").rlike(_STAMP), F.expr("try_cast(__stamp AS timestamp)"))
    return agg.withColumn("__stamp", stamp).select(
        "upload_id",
        "bundle_name",
        "zipped",
        F.col("bundle_name").startswith(ERROR_BUNDLE_BASE).alias("is_error"),
        start.alias("start_time"),
        F.col("files").cast("bigint").alias("files"),
        F.col("total_bytes").cast("bigint").alias("total_bytes"),
    )


def upload_export_usage(uploads: DataFrame, upload_files: DataFrame) -> DataFrame:
    """Per upload: bundles already published, their kinds, size and time span.

    Every listed upload appears, with zero bundles when it has none, so the
    result sizes storage and shows which uploads see failing exports.
    """
    prior = prior_export_bundles(upload_files)
    per_upload = prior.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("bundles"),
        F.count_if(F.col("zipped")).alias("zipped_bundles"),
        F.count_if(F.col("is_error")).alias("error_bundles"),
        F.sum("total_bytes").alias("bundle_bytes"),
        F.min("start_time").alias("first_export"),
        F.max("start_time").alias("last_export"),
    )
    listed = uploads.select("upload_id").distinct()
    zero = F.lit(0).cast("bigint")
    return listed.join(per_upload, "upload_id", "left").select(
        "upload_id",
        F.coalesce("bundles", zero).alias("bundles"),
        F.coalesce("zipped_bundles", zero).alias("zipped_bundles"),
        F.coalesce("error_bundles", zero).alias("error_bundles"),
        F.col("bundle_bytes").cast("bigint").alias("bundle_bytes"),
        "first_export",
        "last_export",
    )
