"""Write rows of JSON text as JSON arrays.

Spark writes JSON Lines; an array needs framing. Each element's line is
prefixed with ``[`` (the first element) or ``,`` (the others), and the last
element is followed by ``]``, so the lines of one file, in order, form
exactly one array. The first and last positions come from a small aggregate,
one row per array.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entryflow.functions.paths import quote_name
from entryflow.session import ship_package
from entryflow.sinks import fs
from entryflow.sinks.clients import Files


def _framed(df: DataFrame, order_col: str, text_col: str, group_col: str) -> DataFrame:
    bounds = df.groupBy(group_col).agg(F.min(order_col).alias("__lo"), F.max(order_col).alias("__hi"))
    o = F.col(quote_name(order_col))
    line = F.concat(
        F.when(o == F.col("__lo"), F.lit("[")).otherwise(F.lit(",")),
        F.col(quote_name(text_col)),
        F.when(o == F.col("__hi"), F.lit("]")).otherwise(F.lit("")),
    )
    return df.join(bounds, group_col).select(group_col, o.alias(order_col), line.alias("value"))


def write_single_array(
    df: DataFrame,
    order_col: str,
    text_col: str,
    out_dir: str,
    file_name: str,
    known_rows: int | None = None,
    small_input: bool = False,
) -> str:
    """Write all rows as one JSON array file ``out_dir/file_name``; returns its path.

    One task writes the file, so this is meant for one export's data, whose
    size the export cap bounds; sharded output uses ``write_sharded_arrays``.
    With ``known_rows`` the framing needs no extra pass: in the single sorted
    partition a row's position is its ``monotonically_increasing_id``.
    """
    staging = os.path.join(out_dir, "_staging_" + file_name)
    target = os.path.join(out_dir, file_name)
    rows = known_rows if known_rows is not None else df.select(order_col).count()
    if rows == 0:
        fs.write_text(df.sparkSession, target, "[]\n")
        return target
    picked = df.select(order_col, text_col)
    ordered = (picked.coalesce(1) if small_input else picked.repartition(1)).sortWithinPartitions(order_col)
    pos = F.monotonically_increasing_id()
    line = F.concat(
        F.when(pos == 0, F.lit("[")).otherwise(F.lit(",")),
        F.col(quote_name(text_col)),
        F.when(pos == rows - 1, F.lit("]")).otherwise(F.lit("")),
    )
    ordered.select(line.alias("value")).write.mode("errorifexists").text(staging)
    parts = fs.list_files(df.sparkSession, staging)
    fs.rename(df.sparkSession, parts[0], target)
    fs.delete_own(df.sparkSession, staging)
    return target


def one_task_per_group(df: DataFrame, group_col: str) -> DataFrame:
    """The rows dealt out so that no group is in two tasks.

    They are dealt by a digest of the group: Spark leaves out a repartition by a
    column that a join above used, and may then read that join's shuffle in
    other portions, with one group in several tasks.
    """
    return df.repartition(F.xxhash64(group_col))


def write_arrays_by_group(
    df: DataFrame, group_col: str, order_col: str, text_col: str, out_dir: str, file_name: str | None = None,
    groups: DataFrame | None = None,
) -> None:
    """One JSON array file per group, ``out_dir/<group_col>=<value>/part-*``.

    Rows of a group are written by one task in ``order_col`` order; the
    number of groups written in parallel is unbounded. With ``file_name``
    each group's file is renamed to it (one metadata operation per group).
    Of the ``groups`` given, those without rows get an empty array.
    """
    framed = _framed(df.select(group_col, order_col, text_col), order_col, text_col, group_col)
    if groups is not None:
        bare = groups.select(group_col).distinct().join(df.select(group_col).distinct(), group_col, "left_anti")
        framed = framed.unionByName(bare.select(
            group_col, F.lit(None).cast(df.schema[order_col].dataType).alias(order_col), F.lit("[]").alias("value")
        ))
    (
        one_task_per_group(framed, group_col)
        .sortWithinPartitions(group_col, order_col)
        .select(group_col, "value")
        .write.mode("errorifexists")
        .partitionBy(group_col)
        .text(out_dir)
    )
    if file_name:
        name_group_files(df.sparkSession, out_dir, file_name)


def _renamer(file_name: str, files: Files):
    def rename(batches):
        for pdf in batches:
            for folder in pdf["folder"]:
                names = files.names(folder)
                parts = [n for n in names if not n.startswith((".", "_"))]
                if parts == [file_name]:
                    continue
                if len(parts) != 1:
                    raise RuntimeError(f"expected one file in {folder}, found {len(parts)}")
                files.move(f"{folder}/{parts[0]}", f"{folder}/{file_name}")
                for side in names:
                    if side.startswith(".") and side.endswith(".crc"):
                        files.delete(f"{folder}/{side}")
            yield pdf[["folder"]]

    return rename


def name_group_files(spark: SparkSession, out_dir: str, file_name: str) -> None:
    """Rename the single data file of every group folder to ``file_name``.

    The renames run in the executors, many folders per task, so the cost does
    not grow with the number of groups on the driver. A replayed task finds
    the file already renamed and leaves it.
    """
    folders = fs.list_dirs(spark, out_dir)
    if not folders:
        return
    ship_package(spark)
    listing = spark.createDataFrame([(f,) for f in folders], "folder string")
    listing = listing.repartition(max(1, min(len(folders), spark.sparkContext.defaultParallelism * 2)))
    listing.mapInPandas(_renamer(file_name, Files()), "folder string").collect()


def _shard_framer():
    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lines of one shard; each waits until the next one shows that it is not the last."""
        mark, held = "[", None
        for batch in batches:
            lines = [] if held is None else [held]
            for text in batch.column(0).to_pylist():
                lines.append(mark + text)
                mark = ","
            if lines:
                held = lines.pop()
                yield pa.record_batch([pa.array(lines, pa.string())], names=["value"])
        yield pa.record_batch([pa.array(["[]" if held is None else held + "]"])], names=["value"])

    return frame


def write_sharded_arrays(df: DataFrame, order_col: str, text_col: str, out_dir: str, shards: int) -> list[str]:
    """Range-partition rows into ordered shards, each file one JSON array.

    Returns the shard files in key order. Every shard is framed and written by
    the task that sorted it, so the output size per task is about 1/shards of
    the data; a shard without rows is an empty array.
    """
    ship_package(df.sparkSession)
    ranged = df.select(order_col, text_col).repartitionByRange(shards, order_col).sortWithinPartitions(order_col)
    ranged.select(text_col).mapInArrow(_shard_framer(), "value string").write.mode("errorifexists").text(out_dir)
    files = fs.list_files(df.sparkSession, out_dir)
    # Spark skips the framing of a result that it finds empty and leaves one file without a byte.
    if len(files) == 1 and fs.file_size(df.sparkSession, files[0]) == 0:
        fs.write_text(df.sparkSession, files[0], "[]\n", overwrite=True)
    return files


def read_array_file(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON array files back as (position, text) per element, 1-based."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.from_json("value", "ARRAY<STRING>")).alias("__p", "text")).select(
        (F.col("__p") + 1).alias("position"), "text"
    )
