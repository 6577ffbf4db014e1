"""Export jobs: batches, merges, bundles and the full export of the standard request.

Every job publishes into a fresh folder standing for the destination upload
(under the session's shared folder), takes the names the upload listing
already holds into account, and returns what it wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.functions.columns import leaf_view, stringify_nested
from entryflow.functions.paths import quote_name
from entryflow.operators import paging
from entryflow.operators.projection import flatten_entries
from entryflow.plans import export as ex
from entryflow.plans.entry_jobs import current_table, selected_table, standard_request
from entryflow.plans.settings import ExportSettings
from entryflow.session import new_work_dir
from entryflow.sinks import files as sink
from entryflow.sinks import zip_bundle
from entryflow.sources.batches import scan_parquet_batches
from entryflow.sources.tables import read_table


def _upload_dir(spark: SparkSession, upload_id: str) -> str:
    return ex.prepare_upload(spark, new_work_dir(spark, "uploads"), upload_id)


def _destination(spark: SparkSession, tables_dir: str, settings: ExportSettings) -> str:
    """The destination upload, if it is listed and the user may write to it."""
    uploads = read_table(spark, tables_dir, "uploads")
    return ex.open_upload(spark, uploads, new_work_dir(spark, "uploads"), settings.upload_id, settings.user_id)


def publish_standard(
    spark: SparkSession, tables_dir: str, upload_dir: str | None = None, num_files: int = 1, entries: DataFrame | None = None,
    **overrides,
) -> ex.Bundle:
    """Publish the standard request (with ``overrides``) into its upload; ``entries`` are current ones, if not all."""
    settings = standard_request(spark, tables_dir, **overrides)
    target = upload_dir or _destination(spark, tables_dir, settings)
    return ex.publish_export(
        spark,
        current_table(spark, tables_dir) if entries is None else entries,
        settings,
        target,
        upload_files=read_table(spark, tables_dir, "upload_files"),
        num_files=num_files,
        current=True,
    )


def _flat_back(spark: SparkSession, bundle: ex.Bundle) -> DataFrame:
    return leaf_view(ex.read_bundle_rows(spark, bundle))


def _csv_back(spark: SparkSession, bundle: ex.Bundle) -> DataFrame:
    rows = ex.read_bundle_rows(spark, bundle)
    return rows.select(*[F.col(quote_name(c)).alias(c.replace(".", "_")) for c in rows.columns])


# -- full exports ---------------------------------------------------------------


def export_parquet_zip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard export as one zip with data.parquet and metadata.json, read back."""
    return _flat_back(spark, publish_standard(spark, tables_dir, zip_output=True))


def export_parquet_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard export published as a directory, read back."""
    return _flat_back(spark, publish_standard(spark, tables_dir, zip_output=False))


def export_csv_bundle_job(spark: SparkSession, tables_dir: str, zip_output: bool = True) -> DataFrame:
    """The standard export as CSV (nested values as JSON text), read back."""
    bundle = publish_standard(spark, tables_dir, output_file_type="csv", zip_output=zip_output)
    return _csv_back(spark, bundle)


def export_json_bundle_job(spark: SparkSession, tables_dir: str, zip_output: bool = True) -> DataFrame:
    """The standard export as one JSON array of nested entries, read back."""
    bundle = publish_standard(spark, tables_dir, output_file_type="json", zip_output=zip_output)
    return _flat_back(spark, bundle)


def export_full_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything the user may see, uncapped and unprojected, as ordered Parquet shards."""
    shards = max(2, spark.sparkContext.defaultParallelism)
    bundle = publish_standard(
        spark,
        tables_dir,
        num_files=shards,
        criteria={},
        include=(),
        exclude=(),
        max_entries=None,
        zip_output=False,
    )
    return _flat_back(spark, bundle)


def publish_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the standard export as a directory; the manifest and rows read back."""
    bundle = publish_standard(spark, tables_dir, zip_output=False)
    data = ex.read_bundle_manifest(spark, bundle)["data"]
    rows = ex.read_bundle_rows(spark, bundle).count()
    return spark.createDataFrame(
        [(bundle.name, data["num_entries_exported"], data["num_entries_available"], data["reached_max_entries_limit"], rows)],
        "bundle_name string, num_entries_exported bigint, num_entries_available bigint, "
        "reached_max_entries_limit boolean, data_rows bigint",
    )


def manifest_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard export's metadata.json, read back as one row."""
    bundle = publish_standard(spark, tables_dir, zip_output=False)
    path = os.path.join(bundle.path, "metadata.json")
    raw = spark.read.option("multiLine", "true").json(path)
    return raw.select(
        "note",
        F.col("data.num_entries_exported").cast("bigint").alias("num_entries_exported"),
        F.col("data.num_entries_available").cast("bigint").alias("num_entries_available"),
        F.col("data.reached_max_entries_limit").alias("reached_max_entries_limit"),
        F.col("data.search_start_time").alias("search_start_time"),
        F.col("data.search_end_time").alias("search_end_time"),
        F.to_json("data.user_input").alias("user_input"),
        F.col("data.error_info").cast("string").alias("error_info"),
        F.to_json("schema").alias("schema"),
    )


def write_zip_bundle_job(spark: SparkSession, tables_dir: str, num_files: int = 1) -> DataFrame:
    """Archives of the standard export: one row per member with its data rows."""
    bundle = publish_standard(spark, tables_dir, zip_output=True, num_files=num_files)
    out = new_work_dir(spark, "unzipped")
    data_files = zip_bundle.extract_members(spark, bundle.archives, "data.parquet", out)
    counted = []
    for archive, path in zip(bundle.archives, data_files):
        counted.append((os.path.basename(archive), "data.parquet", spark.read.parquet(path).count()))
        counted.append((os.path.basename(archive), "metadata.json", None))
    return spark.createDataFrame(counted, "archive string, member string, rows bigint")


def verify_export_bundle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the standard export in all three formats, then check each bundle."""
    settings = standard_request(spark, tables_dir)
    upload_dir = _destination(spark, tables_dir, settings)
    selected, out = selected_table(spark, tables_dir, settings), []
    for fmt in ("parquet", "csv", "json"):
        bundle = publish_standard(spark, tables_dir, upload_dir=upload_dir, entries=selected, output_file_type=fmt, zip_output=True)
        out.append(verify_bundle(spark, bundle))
    return spark.createDataFrame(
        out,
        "bundle_name string, format string, zipped boolean, data_rows bigint, manifest_exported bigint, consistent boolean",
    )


def verify_bundle(spark: SparkSession, bundle: ex.Bundle) -> tuple:
    """(name, format, zipped, data rows, manifest count, consistent) of a published bundle."""
    manifest = ex.read_bundle_manifest(spark, bundle)
    rows = ex.read_bundle_rows(spark, bundle).count()
    exported = manifest["data"]["num_entries_exported"]
    has_keys = all(k in manifest for k in ("note", "data", "schema"))
    return (bundle.name, bundle.fmt, bundle.zipped, rows, exported, rows == exported and has_keys)


# -- page batches and merges ----------------------------------------------------


def _standard_pages(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ExportSettings]:
    settings = standard_request(spark, tables_dir)
    rows, _ = ex.export_rows(read_table(spark, tables_dir, "entry_index"), settings)
    pages = rows.withColumn("page", paging.page_number(F.col("rank"), settings.page_size))
    return pages, settings


def write_parquet_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page of the standard export as its own Parquet file, read back with its page."""
    pages, _ = _standard_pages(spark, tables_dir)
    out = new_work_dir(spark, "parquet_batches")
    flat = flatten_entries(pages.drop("rank"))
    sink.write_parquet_batches(flat, out)
    return leaf_view(sink.read_parquet_batches(spark, out, flat.schema))


def write_json_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page of the standard export as one JSON array file, parsed back."""
    pages, _ = _standard_pages(spark, tables_dir)
    out = new_work_dir(spark, "json_batches")
    sink.write_json_batches(pages, out)
    nested = pages.drop("rank", "page").schema
    back = sink.read_json_batches(spark, out)
    parsed = back.select("page", "position", F.from_json("text", nested).alias("r"))
    return leaf_view(parsed.select("page", "position", *[F.col("r").getField(f.name).alias(f.name) for f in nested.fields]))


def write_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard export's rows written straight to CSV and read back."""
    settings = standard_request(spark, tables_dir)
    rows, _ = ex.export_rows(current_table(spark, tables_dir), settings, current=True, need_rank=False)
    flat = flatten_entries(rows.drop("rank"))
    out = new_work_dir(spark, "csv")
    path = sink.write_dataset(flat, "csv", out, num_files=max(2, spark.sparkContext.defaultParallelism))
    schema = stringify_nested(flat).schema
    back = sink.read_csv(spark, path, schema)
    return back.select(*[F.col(quote_name(c)).alias(c.replace(".", "_")) for c in back.columns])


def _batches_of_standard(spark: SparkSession, tables_dir: str) -> list[str]:
    pages, _ = _standard_pages(spark, tables_dir)
    out = new_work_dir(spark, "parquet_batches")
    sink.write_parquet_batches(flatten_entries(pages.drop("rank")), out)
    return sink.batch_files(spark, out)


def merge_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard export's page files compacted into one data.parquet, read back."""
    files = _batches_of_standard(spark, tables_dir)
    path = sink.merge_parquet(spark, files, new_work_dir(spark, "merged"))
    return leaf_view(spark.read.parquet(path))


def merge_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard export's page files converted into one data.csv, read back."""
    files = _batches_of_standard(spark, tables_dir)
    schema = stringify_nested(scan_parquet_batches(spark, files)).schema
    path = sink.merge_csv(spark, files, new_work_dir(spark, "merged"))
    back = sink.read_csv(spark, path, schema)
    return back.select(*[F.col(quote_name(c)).alias(c.replace(".", "_")) for c in back.columns])
