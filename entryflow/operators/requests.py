"""Validate submitted export requests and check their destination uploads.

Requests arrive unvalidated. Nulls take the export defaults (scope
``visible``, pages of 1000, Parquet, zipped, no include or exclude); the first
failing check names the reason a request is set aside:

``missing_user``, ``bad_owner``, ``bad_page_size``, ``bad_file_type``,
``bad_query`` (the cleaned query is not a JSON object), ``unknown_path`` (a
criteria key names no leaf of the index).

Cleaning strips white space, then ``'``, then ``"`` from both ends, and the
query then has every ``'`` replaced by ``"``; include and exclude items are
cleaned the same way and never split on commas. JSON is parsed with Python's
``json`` rules (bare ``NaN`` accepted, trailing text rejected) in an
Arrow-batched helper; everything else is Spark columns.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entryflow.operators.access import SCOPES
from entryflow.plans.settings import OUTPUT_FILE_TYPES
from entryflow.session import ship_package

DEFAULT_OWNER = "visible"
DEFAULT_PAGE_SIZE = 1000
DEFAULT_FILE_TYPE = "parquet"
DEFAULT_ZIP = True

# Characters Python's str.strip() removes by default.
_WS = r"\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Reasons that still publish an error bundle when the user may write to the upload.
QUERY_FAILURES = ("bad_query", "unknown_path")


def clean_text(col: Column) -> Column:
    """Strip white space, then single quotes, then double quotes, from both ends."""
    c = F.regexp_replace(col, rf"^[{_WS}]+|[{_WS}]+\z", "")
    c = F.regexp_replace(c, r"^'+|'+\z", "")
    return F.regexp_replace(c, r'^"+|"+\z', "")


def clean_items(col: Column) -> Column:
    return F.transform(F.coalesce(col, F.array().cast("array<string>")), clean_text)


_PARSED = T.StructType(
    [
        T.StructField("criteria", T.StringType()),
        T.StructField("is_object", T.BooleanType()),
        T.StructField("unknown", T.BooleanType()),
    ]
)


def _parse_criteria_factory(leaves: frozenset[str]):
    @F.pandas_udf(_PARSED)
    def parse_criteria(texts: pd.Series) -> pd.DataFrame:
        crit, is_obj, unknown = [], [], []
        for t in texts:
            obj = None
            if t is not None:
                try:
                    obj = json.loads(t)
                except ValueError:
                    obj = None
            if isinstance(obj, dict):
                crit.append(json.dumps(obj))
                is_obj.append(True)
                unknown.append(any(k not in leaves for k in obj))
            else:
                crit.append(None)
                is_obj.append(False)
                unknown.append(False)
        return pd.DataFrame({"criteria": crit, "is_object": is_obj, "unknown": unknown})

    return parse_criteria


def validate_export_requests(requests: DataFrame, leaf_paths: set[str]) -> DataFrame:
    """One row per request: normalised settings, ``valid`` and the first failing reason."""
    ship_package(requests.sparkSession)
    parse = _parse_criteria_factory(frozenset(leaf_paths))
    owner = F.coalesce(F.col("owner"), F.lit(DEFAULT_OWNER))
    page_size = F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE_SIZE).cast("bigint"))
    file_type = F.coalesce(F.col("output_file_type"), F.lit(DEFAULT_FILE_TYPE))
    cleaned_query = F.replace(clean_text(F.col("query")), F.lit("'"), F.lit('"'))
    staged = requests.select(
        "request_id",
        F.col("user_id"),
        owner.alias("owner"),
        page_size.alias("page_size"),
        file_type.alias("output_file_type"),
        F.coalesce(F.col("zip_output"), F.lit(DEFAULT_ZIP)).alias("zip_output"),
        clean_items(F.col("required_include")).alias("include"),
        clean_items(F.col("required_exclude")).alias("exclude"),
        parse(cleaned_query).alias("__q"),
    )
    reason = (
        F.when(F.col("user_id").isNull(), "missing_user")
        .when(~F.col("owner").isin(*SCOPES), "bad_owner")
        .when(F.col("page_size") <= 0, "bad_page_size")
        .when(~F.col("output_file_type").isin(*OUTPUT_FILE_TYPES), "bad_file_type")
        .when(~F.col("__q.is_object"), "bad_query")
        .when(F.col("__q.unknown"), "unknown_path")
    )
    return staged.select(
        "request_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        "owner",
        "page_size",
        F.col("__q.criteria").alias("criteria"),
        "include",
        "exclude",
        "output_file_type",
        "zip_output",
        F.when(F.col("output_file_type") == "csv", F.lit("parquet"))
        .otherwise(F.col("output_file_type"))
        .alias("batch_file_type"),
    )


def may_write(user: Column) -> Column:
    """Whether a user may write to an upload: its main author and its coauthors may."""
    return F.coalesce((user == F.col("main_author")) | F.array_contains("coauthors", user), F.lit(False))


def check_upload_access(requests: DataFrame, validated: DataFrame, uploads: DataFrame) -> DataFrame:
    """Whether each request's destination upload exists and its user may write to it.

    Covers requests that are valid or failed only on their query. Upload
    copies count once. Writers are the main author and the coauthors.
    """
    eligible = validated.where(F.col("reason").isNull() | F.col("reason").isin(*QUERY_FAILURES)).select(
        "request_id"
    )
    req = requests.select("request_id", "upload_id", "user_id").join(eligible, "request_id", "left_semi")
    ups = uploads.select(
        F.col("upload_id").alias("__uid"), "main_author", "coauthors"
    ).dropDuplicates(["__uid"])
    joined = req.join(ups, req["upload_id"] == ups["__uid"], "left")
    found = F.col("__uid").isNotNull()
    allowed = found & may_write(F.col("user_id"))
    return joined.select(
        "request_id",
        found.alias("upload_found"),
        allowed.alias("may_write"),
        F.when(~found, "unknown_upload").when(~allowed, "not_writer").alias("reason"),
    )


def request_status(validated: DataFrame, access: DataFrame) -> DataFrame:
    """rejected, denied, failed or exported, per request."""
    joined = validated.select("request_id", F.col("reason").alias("__vr")).join(
        access.select("request_id", F.col("may_write")), "request_id", "left"
    )
    status = (
        F.when(F.col("__vr").isNotNull() & ~F.col("__vr").isin(*QUERY_FAILURES), "rejected")
        .when(~F.coalesce(F.col("may_write"), F.lit(False)), "denied")
        .when(F.col("__vr").isNotNull(), "failed")
        .otherwise("exported")
    )
    return joined.select("request_id", status.alias("status"))
