"""Writers for export data: page batches and merged datasets.

Page batches are written one file per page (``page=<n>`` partitions), rows
in key order; merged datasets are one file (``data.<ext>``) or ordered
shards. Nested values are flattened for Parquet and CSV and kept whole for
JSON. Codecs: snappy with dictionaries for batches (fast to write and
read), zstd level 3 with dictionaries for merged Parquet (smaller at rest).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entryflow.functions.columns import JSON_TEXT_OPTIONS, stringify_nested
from entryflow.functions.paths import quote_name
from entryflow.schema import ENTRY_KEY
from entryflow.session import new_work_dir
from entryflow.sinks import fs, json_array

BATCH_PARQUET_OPTIONS = {"compression": "snappy", "parquet.enable.dictionary": "true"}
MERGED_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "3",
    "parquet.enable.dictionary": "true",
}
# CSV that keeps text exactly: quotes doubled, outer spaces kept, header in every file.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}
# Reading back: an unquoted empty field is null and a quoted one ("") the empty
# string; the null marker is a text that never occurs, so "" is not mistaken for it.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}


def set_aside(rows: DataFrame, label: str) -> DataFrame:
    """Write rows that a job refuses to a table ``quarantine-<label>-*`` in the shared folder; returns it."""
    path = new_work_dir(rows.sparkSession, f"quarantine-{label}")
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _order(df: DataFrame, key: str) -> list:
    return [F.col(quote_name(key))]


def write_parquet_batches(pages: DataFrame, out_dir: str, key: str = ENTRY_KEY) -> str:
    """One snappy Parquet file per page under ``out_dir/page=<n>``, rows in key order.

    A page holds at most the page size, so one task per page is bounded;
    pages are written in parallel and an empty page writes nothing.
    """
    (
        pages.repartition("page")
        .sortWithinPartitions("page", *_order(pages, key))
        .write.mode("errorifexists")
        .options(**BATCH_PARQUET_OPTIONS)
        .partitionBy("page")
        .parquet(out_dir)
    )
    return out_dir


def read_parquet_batches(spark: SparkSession, out_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """Page files read back, the page number taken from each file's folder.

    ``schema`` (of the written pages) is needed where there may be no page at all.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(out_dir)
    return df.select(F.col("page").cast("bigint").alias("page"), *[F.col(quote_name(c)) for c in df.columns if c != "page"])


def batch_files(spark: SparkSession, out_dir: str) -> list[str]:
    """The data files of a batch folder, one per page, ordered by page number."""
    pages = sorted(fs.list_dirs(spark, out_dir), key=lambda p: int(p.rsplit("page=", 1)[1]))
    return [f for d in pages for f in fs.list_files(spark, d)]


def json_text_of_row(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col(quote_name(c)) for c in df.columns if c not in exclude]
    return F.to_json(F.struct(*cols), JSON_TEXT_OPTIONS)


def write_json_batches(pages: DataFrame, out_dir: str, order_col: str = "rank") -> str:
    """One JSON array file per page under ``out_dir/page=<n>``; entries stay nested."""
    text = pages.select("page", order_col, json_text_of_row(pages, ("page", order_col)).alias("text"))
    json_array.write_arrays_by_group(text, "page", order_col, "text", out_dir)
    return out_dir


def read_json_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every page file parsed back: page from the folder, 1-based position, element text."""
    if not fs.list_dirs(spark, out_dir):
        return spark.createDataFrame([], "page long, position long, text string")
    whole = spark.read.text(out_dir, wholetext=True)
    return whole.select(
        F.col("page").cast("bigint").alias("page"),
        F.posexplode(F.from_json("value", "ARRAY<STRING>")).alias("__p", "text"),
    ).select("page", (F.col("__p") + 1).cast("bigint").alias("position"), "text")


def _single_file(
    df: DataFrame, writer_fmt: str, options: dict, out_dir: str, file_name: str, sort_cols, small_input: bool = False
) -> str:
    staging = os.path.join(out_dir, "_staging_" + file_name)
    target = os.path.join(out_dir, file_name)
    # A small input (bounded by the cap) is read by the writing task itself;
    # otherwise many tasks scan and filter and one task sorts and writes.
    gathered = df.coalesce(1) if small_input else df.repartition(1)
    (
        gathered
        .sortWithinPartitions(*sort_cols)
        .write.mode("errorifexists")
        .options(**options)
        .format(writer_fmt)
        .save(staging)
    )
    parts = fs.list_files(df.sparkSession, staging)
    if len(parts) != 1:
        raise RuntimeError(f"expected one data file in {staging}, found {len(parts)}")
    fs.rename(df.sparkSession, parts[0], target)
    fs.delete_own(df.sparkSession, staging)
    return target


def write_dataset(
    df: DataFrame,
    fmt: str,
    out_dir: str,
    num_files: int = 1,
    key: str = ENTRY_KEY,
    order_col: str | None = None,
    known_rows: int | None = None,
    small_input: bool = False,
) -> str:
    """Write a merged dataset as ``out_dir/data.<fmt>``.

    ``num_files=1`` gives one file, written by one task (an export's size is
    bounded by its cap). More files give ordered shards in a folder named
    ``data.<fmt>``: range partitions by key, so shard i holds keys below
    shard i+1's. CSV gets nested columns as JSON text; JSON stays nested and
    each file is one array.
    """
    if fmt == "parquet":
        data = df.drop(order_col) if order_col else df
        if num_files == 1:
            return _single_file(
                data, "parquet", MERGED_PARQUET_OPTIONS, out_dir, "data.parquet", _order(data, key), small_input
            )
        target = os.path.join(out_dir, "data.parquet")
        data.repartitionByRange(num_files, *_order(data, key)).sortWithinPartitions(*_order(data, key)).write.mode(
            "errorifexists"
        ).options(**MERGED_PARQUET_OPTIONS).parquet(target)
        return target
    if fmt == "csv":
        data = stringify_nested(df.drop(order_col) if order_col else df)
        if num_files == 1:
            return _single_file(data, "csv", CSV_WRITE_OPTIONS, out_dir, "data.csv", _order(data, key), small_input)
        target = os.path.join(out_dir, "data.csv")
        data.repartitionByRange(num_files, *_order(data, key)).sortWithinPartitions(*_order(data, key)).write.mode(
            "errorifexists"
        ).options(**CSV_WRITE_OPTIONS).csv(target)
        return target
    if fmt == "json":
        oc = order_col or key
        text = df.select(F.col(quote_name(oc)).alias("__o"), json_text_of_row(df, (order_col,) if order_col else ()).alias("text"))
        if num_files == 1:
            return json_array.write_single_array(text, "__o", "text", out_dir, "data.json", known_rows, small_input)
        target = os.path.join(out_dir, "data.json")
        json_array.write_sharded_arrays(text, "__o", "text", target, num_files)
        return target
    raise ValueError(f"unsupported output format {fmt!r}")


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def merge_parquet(spark: SparkSession, batch_paths: list[str], out_dir: str, num_files: int = 1, key: str = ENTRY_KEY) -> str:
    """Compact Parquet page files into one dataset with the same rows, in key order."""
    if not batch_paths:
        raise ValueError("no page files to merge")
    from entryflow.sources.batches import scan_parquet_batches

    return write_dataset(scan_parquet_batches(spark, batch_paths), "parquet", out_dir, num_files, key)


def merge_csv(
    spark: SparkSession,
    batch_paths: list[str],
    out_dir: str,
    num_files: int = 1,
    key: str = ENTRY_KEY,
    uniform: bool = False,
) -> str:
    """Convert Parquet page files into CSV with nested columns as JSON text.

    ``uniform`` says all files were written with one schema (pages staged by
    this engine), so their footers need not be compared first.
    """
    if not batch_paths:
        raise ValueError("no page files to merge")
    from entryflow.sources.batches import scan_parquet_batches

    pages = spark.read.parquet(*batch_paths) if uniform else scan_parquet_batches(spark, batch_paths)
    return write_dataset(pages, "csv", out_dir, num_files, key)
