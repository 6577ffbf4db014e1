"""Runs of requests that fail, on tables that the tests build. All users and uploads are made up."""

from __future__ import annotations

import os

import pytest

from entryflow.plans import export as ex
from entryflow.schema import TABLE_DDL, compact_ddl
from entryflow.session import new_work_dir


def table(spark, name, rows):
    ddl = compact_ddl(TABLE_DDL[name])
    names = spark.createDataFrame([], ddl).columns
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], ddl)


def test_export_into_a_foreign_or_unknown_upload_is_refused_first(spark):
    uploads = table(spark, "uploads", [{"upload_id": "up", "main_author": "ann", "coauthors": ["bo"], "reviewers": ["cy"]}] * 2)
    root = new_work_dir(spark, "uploads")
    for upload, user in (("up", "cy"), ("up", None), ("other", "ann")):
        with pytest.raises(ex.UploadRefused):
            ex.open_upload(spark, uploads, root, upload, user)
    assert not os.path.exists(root.removeprefix("file:"))
    assert ex.open_upload(spark, uploads, root, "up", "bo") == os.path.join(root, "up") and os.path.isdir(os.path.join(root.removeprefix("file:"), "up"))
