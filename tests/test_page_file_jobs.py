"""Page-file jobs against their SQL statements."""

from __future__ import annotations

import os

import pytest
from entryflow.plans import page_file_sql as sql


def test_groups_are_dealt_to_tasks_again_after_a_join_on_them(spark):
    from entryflow.sinks.json_array import one_task_per_group

    runs = spark.range(40).withColumnRenamed("id", "run")
    joined = runs.hint("merge").join(runs, "run")
    plan = one_task_per_group(joined, "run")._jdf.queryExecution().toString()
    assert "REPARTITION_BY_COL" in plan
    assert "REPARTITION_BY_COL" not in joined.repartition("run")._jdf.queryExecution().toString()
