"""Read Parquet files written separately, whose schemas drift, as one table.

Spark's ``mergeSchema`` adds missing columns but fails on conflicting types
(integer in one file, string in another). Here the file footers are read in
parallel by the executors (a few kilobytes per file, never the data) into a
table of files and schemas. Files of one schema are read together with Spark's
Parquet reader, and these tables are combined with ``union_batches`` under one
widened schema. The plan therefore grows with the number of different schemas,
not files, and files that all have one schema are read without looking any up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entryflow.operators.union import union_batches
from entryflow.session import ensure_checkpoint_dir, ship_package
from entryflow.sinks.clients import Files

_FOOTER = T.StructType([T.StructField("path", T.StringType()), T.StructField("schema", T.StringType())])


def file_schemas(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The Parquet schema of each file, as text (path, schema); footers are read by the executors, once."""
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    files = Files()

    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            schemas = []
            for path in pdf["path"]:
                with files.read(path) as file:
                    schemas.append(str(pq.read_schema(file)))
            yield pd.DataFrame({"path": pdf["path"], "schema": schemas})

    listing = spark.createDataFrame([(p,) for p in paths], "path string")
    spread = listing.repartition(max(1, min(len(paths), spark.sparkContext.defaultParallelism * 4)))
    return spread.mapInPandas(read_footers, _FOOTER).checkpoint()


def scan_parquet_batches(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All rows of the files as one table whose schema is the union of theirs.

    Missing fields are null; conflicting types widen as in ``union_batches``.
    An empty list of files is an error.
    """
    if not paths:
        raise ValueError("no page files to read")
    footers = file_schemas(spark, paths)
    different = [row["schema"] for row in footers.select("schema").distinct().orderBy("schema").collect()]
    if len(different) == 1:
        return union_batches([spark.read.parquet(*paths)])
    # Spark's reader takes the files of a table by name, so each group's names come back, one group at a time.
    groups = (footers.where(F.col("schema") == schema).select("path").orderBy("path") for schema in different)
    return union_batches([spark.read.parquet(*[row["path"] for row in group.toLocalIterator()]) for group in groups])
