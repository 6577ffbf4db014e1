"""The export: matches → cap → fields → data file(s) → manifest → published bundle.

``publish_export`` (also available as ``export_entries``) runs one export
request end to end: ``prepare_export`` selects, counts and writes the data
and the manifest text, ``finish_exports`` publishes. Rows never pass through
the driver: executors scan, reduce to the current entries, filter, rank and
write; the driver handles only counts, names and the manifest.

Publishing never overwrites. A directory bundle is assembled in a hidden
staging folder inside the upload, the manifest is written last, and the
folder is then renamed to the first free name. A zipped bundle is written by
the executors under temporary names and linked to its final name. On
failure an error bundle holding only the manifest (with the error text) is
published and the error is raised.
"""

from __future__ import annotations

import json
import os
import traceback
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entryflow.functions.columns import stringify_nested
from entryflow.functions.paths import quote_name
from entryflow.operators import paging, snapshot
from entryflow.operators.bundles import BUNDLE_PREFIX, ERROR_BUNDLE_BASE
from entryflow.operators.projection import flatten_entries
from entryflow.operators.requests import may_write
from entryflow.plans.manifest import ManifestData, manifest, utc_now_iso
from entryflow.plans.settings import (
    OUTPUT_FILE_TYPES,
    ExportSettings,
    export_matches,
    flat_output_columns,
    match_predicate,
    output_columns,
)
from entryflow.schema import ENTRY_KEY
from entryflow.session import new_work_dir
from entryflow.sinks import files as sink
from entryflow.sinks import fs, json_array, zip_bundle


class ExportFailed(RuntimeError):
    """The export failed; ``bundle`` is the published error bundle, if any."""

    def __init__(self, message: str, bundle: "Bundle | None" = None):
        super().__init__(message)
        self.bundle = bundle


@dataclass
class Bundle:
    name: str
    path: str
    zipped: bool
    fmt: str
    manifest: dict
    archives: list[str] = field(default_factory=list)
    data_path: str | None = None

    @property
    def data(self) -> dict:
        return self.manifest["data"]


def base_name(start_iso: str) -> str:
    """``export_entries_`` plus the start time with every ``:`` as ``-``."""
    return BUNDLE_PREFIX + start_iso.replace(":", "-")


def iso_utc(ts: datetime) -> str:
    return ts.astimezone(timezone.utc).isoformat()


# Zip names and directory names that an upload's listing holds.
TakenNames = tuple[set[str], set[str]]


def taken_by_upload(upload_files: DataFrame, upload_ids: list[str], prefix: str = BUNDLE_PREFIX) -> dict[str, TakenNames]:
    """The names starting with ``prefix`` that each of the uploads lists.

    Only export bundles reach the driver, one row each, never data files.
    """
    top = F.split("path", "/")[0].alias("name")
    listed = upload_files.where(F.col("upload_id").isin(upload_ids) & F.col("path").startswith(prefix))
    taken: dict[str, TakenNames] = {upload: (set(), set()) for upload in upload_ids}
    for row in listed.select("upload_id", top, F.contains("path", F.lit("/")).alias("inside")).distinct().collect():
        if not row["inside"]:
            taken[row["upload_id"]][0].add(row["name"])
        taken[row["upload_id"]][1].add(row["name"])
    return taken


def taken_names(upload_files: DataFrame | None, upload_id: str) -> TakenNames:
    """The export bundles that one upload lists already."""
    return taken_by_upload(upload_files, [upload_id])[upload_id] if upload_files is not None else (set(), set())


def candidate_names(base: str, zipped: bool):
    k = 0
    while True:
        stem = base if k == 0 else f"{base}({k})"
        yield stem + (".zip" if zipped else "")
        k += 1


def part_name(name: str, part: int) -> str:
    """The archive that holds one data file of a zipped bundle with several."""
    return f"{name.removesuffix('.zip')}.part-{part:05d}.zip"


@contextmanager
def held_name(
    spark: SparkSession, upload_dir: str, base: str, zipped: bool, taken: tuple[set[str], set[str]], fixed: str | None
) -> Iterator[str]:
    """The name to publish under: ``fixed``, or the first free one, held against other exports meanwhile.

    A hidden marker file holds the name. A name is free if neither a bundle nor
    the first part of one has it.
    """
    if fixed:
        yield fixed
        return
    listed = taken[0] if zipped else taken[1]
    for name in candidate_names(base, zipped):
        marker = os.path.join(upload_dir, f".{name}.held")
        if not fs.create_new(spark, marker):
            continue
        try:
            used = [name, part_name(name, 0)] if zipped else [name]
            if not any(u in listed or fs.exists(spark, os.path.join(upload_dir, u)) for u in used):
                yield name
                return
        finally:
            fs.delete_own(spark, marker)


def _publish_dir(spark: SparkSession, staging: str, upload_dir: str, base: str, taken, fixed: str | None) -> str:
    """Rename the staged folder to the first free name; never onto an existing one."""
    with held_name(spark, upload_dir, base, False, taken, fixed) as name:
        fs.rename(spark, staging, os.path.join(upload_dir, name))
    return name


def export_rows(
    index: DataFrame,
    settings: ExportSettings,
    current: bool = False,
    need_rank: bool = True,
    known_total: int | None = None,
    flat: bool = False,
    capped_input: bool = False,
) -> tuple[DataFrame, int]:
    """The capped export rows (nested) and the number of matches.

    ``current`` says ``index`` already holds one current row per entry (a
    snapshot table), so no reduction to the latest row is needed. The
    matches are counted first with a narrow aggregation; the distributed
    rank (a range shuffle and a checkpoint) is built only when the cap cuts
    the result or ``need_rank`` asks for page numbers. Without it the rows
    carry no ``rank`` column and writers order them by key. ``flat`` asks
    for the kept leaves as dotted-name columns (read from a snapshot).

    Of a change log, the keys of the matches are found first. If the cap cuts
    them, only the rows of entries up to there are reduced to the latest ones.
    """
    predicate = match_predicate(index, settings)
    if current:
        cols = flat_output_columns(index, settings) if flat else output_columns(index, settings)
        matches = index.where(predicate).select(F.col(quote_name(ENTRY_KEY)), *cols)
        total = known_total if known_total is not None else index.where(predicate).count()
    else:
        keys = snapshot.read_snapshot(
            index.sparkSession,
            snapshot.write_snapshot(paging.latest_matching_keys(index, predicate), new_work_dir(index.sparkSession, "matching_keys")),
        )
        total = known_total if known_total is not None else keys.count()
    # ``capped_input``: the rows given are already the first matches up to the cap.
    cut = settings.max_entries is not None and total > settings.max_entries and not capped_input
    if not current:
        matches = export_matches(paging.first_by_key(index, settings.max_entries, matches=keys) if cut else index, settings)
    elif cut:
        matches = paging.first_by_key(matches, settings.max_entries)
    if not (cut or need_rank):
        return matches, total
    ranked = paging.rank_by_key(matches)
    return ranked.capped(settings.max_entries), total


# Rows per staging file when CSV is staged as Parquet before conversion.
STAGE_ROWS = 100_000


def _write_data(
    spark: SparkSession,
    rows: DataFrame,
    settings: ExportSettings,
    out_dir: str,
    num_files: int,
    total: int,
    staged: bool = False,
) -> tuple[str, T.StructType]:
    """Write the data member(s) into ``out_dir``; returns the path and the row schema.

    ``staged`` says the rows come from a staged Parquet table, capped and
    small: single files are then written without a shuffle, and CSV needs no
    second Parquet stage.
    """
    fmt = settings.output_file_type
    ranked = "rank" in rows.columns
    if fmt == "parquet":
        flat = flatten_entries(rows.drop("rank"))
        return sink.write_dataset(flat, "parquet", out_dir, num_files, small_input=staged), flat.schema
    if fmt == "csv":
        # CSV is staged as Parquet batches of whole pages, then converted to
        # text in one pass. Exact pages need the rank; without a cap
        # cutting the result, range partitions of page size serve as batches.
        text_schema = stringify_nested(flatten_entries(rows.drop("rank"))).schema
        if total == 0 or staged:
            # Staged rows are already a Parquet stage of the export.
            flat = flatten_entries(rows.drop("rank"))
            return sink.write_dataset(flat, "csv", out_dir, num_files, small_input=staged), text_schema
        batches = os.path.join(out_dir, "_pages")
        # Staging files hold whole pages, at least STAGE_ROWS rows each, so a
        # tiny page size does not turn into thousands of tiny files.
        pages_per_file = max(1, -(-STAGE_ROWS // settings.page_size))
        if ranked:
            page = paging.page_number(F.col("rank"), settings.page_size)
            pages = flatten_entries(rows).withColumn("page", F.floor((page - 1) / pages_per_file).cast("bigint") + 1)
            sink.write_parquet_batches(pages.drop("rank"), batches)
            files = sink.batch_files(spark, batches)
        else:
            chunks = max(1, -(-total // (settings.page_size * pages_per_file)))
            flat = flatten_entries(rows)
            key = F.col(quote_name(ENTRY_KEY))
            flat.repartitionByRange(chunks, key).sortWithinPartitions(key).write.mode("errorifexists").options(
                **sink.BATCH_PARQUET_OPTIONS
            ).parquet(batches)
            files = fs.list_files(spark, batches)
        path = sink.merge_csv(spark, files, out_dir, num_files, uniform=True)
        fs.delete_own(spark, batches)
        return path, text_schema
    if fmt == "json":
        order = "rank" if ranked else None
        path = sink.write_dataset(rows, "json", out_dir, num_files, order_col=order, known_rows=total, small_input=staged)
        return path, rows.drop("rank").schema
    raise ValueError(f"unsupported output format {fmt!r}")


@dataclass
class PreparedExport:
    """An export whose data and manifest are written but not yet published."""

    settings: ExportSettings
    upload_dir: str
    base: str
    bundle_name: str | None
    taken: tuple
    work: str
    data_path: str
    shard_files: list[str]
    manifest_text: str
    known: ManifestData


def prepare_export(
    spark: SparkSession,
    index: DataFrame,
    settings: ExportSettings,
    upload_dir: str,
    upload_files: DataFrame | None = None,
    start_time: datetime | None = None,
    num_files: int = 1,
    bundle_name: str | None = None,
    current: bool = False,
    known_total: int | None = None,
    capped_input: bool = False,
    taken: TakenNames | None = None,
) -> PreparedExport | Bundle:
    """Select, count and write an export's data and manifest, unpublished.

    Returns the already published bundle when ``bundle_name`` exists (an
    earlier attempt finished it). On failure an error bundle is published
    and ``ExportFailed`` is raised.
    """
    if not fs.exists(spark, upload_dir):
        raise ExportFailed(f"destination upload folder {upload_dir} does not exist")
    start_iso = iso_utc(start_time) if start_time else utc_now_iso()
    if bundle_name and fs.exists(spark, os.path.join(upload_dir, bundle_name)):
        return _already_published(spark, upload_dir, bundle_name, settings.output_file_type)
    if taken is None:
        taken = taken_names(upload_files, settings.upload_id) if settings.upload_id else (set(), set())
    known = ManifestData(user_input=settings.user_input(), search_start_time=start_iso)
    try:
        if settings.output_file_type not in OUTPUT_FILE_TYPES:
            raise ValueError(f"unsupported output format {settings.output_file_type!r}")
        paging.check_positive("page_size", settings.page_size)
        paging.check_positive("max_entries", settings.max_entries, allow_none=True)
        flat = current and settings.output_file_type in ("parquet", "csv")
        rows, available = export_rows(
            index, settings, current, need_rank=False, known_total=known_total, flat=flat, capped_input=capped_input
        )
        summary = paging.export_summary(available, settings.max_entries)
        known.num_entries_available = available
        data = ManifestData(
            num_entries_exported=summary["num_entries_exported"],
            num_entries_available=available,
            reached_max_entries_limit=summary["reached_max_entries_limit"],
            search_start_time=start_iso,
            search_end_time=utc_now_iso(),
            user_input=settings.user_input(),
        )
        # Zipped data is written in the shared folder and packed later; a
        # directory bundle is assembled in a hidden folder inside the upload.
        if settings.zip_output:
            work = new_work_dir(spark, "export_data")
        else:
            work = os.path.join(upload_dir, f".staging-{uuid.uuid4().hex}")
        data_path, schema = _write_data(
            spark, rows, settings, work, num_files, summary["num_entries_exported"], staged=capped_input
        )
        text = json.dumps(manifest(data, json.loads(schema.json())), indent=4)
        shards = [data_path] if num_files == 1 or not settings.zip_output else fs.list_files(spark, data_path)
        return PreparedExport(settings, upload_dir, base_name(start_iso), bundle_name, taken, work, data_path, shards, text, known)
    except ExportFailed:
        raise
    except Exception as exc:
        known.error_info = traceback.format_exc()
        bundle = publish_error_bundle(spark, upload_dir, settings, known, taken)
        raise ExportFailed(f"export failed: {exc}", bundle) from exc


def finish_exports(spark: SparkSession, prepared: list[PreparedExport]) -> list[Bundle]:
    """Publish prepared exports: every zip archive in one parallel job, then directories.

    Directory bundles get their manifest last and are renamed into place;
    zipped bundles are packed by the executors and linked into place.
    """
    bundles: list[Bundle | None] = [None] * len(prepared)
    packing = []
    with ExitStack() as names:
        for i, p in enumerate(prepared):
            ext = p.settings.output_file_type
            if not p.settings.zip_output:
                continue
            name = names.enter_context(held_name(spark, p.upload_dir, p.base, True, p.taken, p.bundle_name))
            parts = range(len(p.shard_files))
            archives = [os.path.join(p.upload_dir, part_name(name, k) if len(parts) > 1 else name) for k in parts]
            packing.extend((f, a, p.manifest_text, f"data.{ext}") for f, a in zip(p.shard_files, archives))
            bundles[i] = Bundle(name, os.path.join(p.upload_dir, name), True, ext, json.loads(p.manifest_text), archives=archives)
        if packing:
            zip_bundle.write_archives(spark, packing)
    for i, p in enumerate(prepared):
        if p.settings.zip_output:
            fs.delete_own(spark, p.work)
            continue
        fs.write_text(spark, os.path.join(p.work, "metadata.json"), p.manifest_text)
        fs.drop_checksums(spark, p.work)
        name = _publish_dir(spark, p.work, p.upload_dir, p.base, p.taken, p.bundle_name)
        final = os.path.join(p.upload_dir, name)
        bundles[i] = Bundle(
            name, final, False, p.settings.output_file_type, json.loads(p.manifest_text),
            data_path=os.path.join(final, os.path.basename(p.data_path)),
        )
    return bundles


def publish_export(
    spark: SparkSession,
    index: DataFrame,
    settings: ExportSettings,
    upload_dir: str,
    upload_files: DataFrame | None = None,
    start_time: datetime | None = None,
    num_files: int = 1,
    bundle_name: str | None = None,
    current: bool = False,
    known_total: int | None = None,
    capped_input: bool = False,
    taken: TakenNames | None = None,
) -> Bundle:
    """Run one export and publish it into ``upload_dir`` (see module doc).

    ``bundle_name`` fixes the published name (claimed in advance); otherwise
    the first free name is taken. ``current`` marks ``index`` as a snapshot.
    ``taken`` holds the names that the upload lists, if they are known already.
    """
    prepared = prepare_export(
        spark, index, settings, upload_dir, upload_files, start_time, num_files, bundle_name, current,
        known_total, capped_input, taken,
    )
    if isinstance(prepared, Bundle):
        return prepared
    try:
        return finish_exports(spark, [prepared])[0]
    except Exception as exc:
        prepared.known.error_info = traceback.format_exc()
        bundle = publish_error_bundle(spark, upload_dir, settings, prepared.known, prepared.taken)
        raise ExportFailed(f"export failed: {exc}", bundle) from exc


def _already_published(spark: SparkSession, upload_dir: str, name: str, fmt: str) -> Bundle:
    """A claimed bundle an earlier attempt of the same run already published."""
    path = os.path.join(upload_dir, name)
    if name.endswith(".zip"):
        text = zip_bundle.read_member(path, "metadata.json").decode("utf-8")
        return Bundle(name, path, True, fmt, json.loads(text), archives=[path])
    text = fs.read_text(spark, os.path.join(path, "metadata.json"))
    return Bundle(name, path, False, fmt, json.loads(text), data_path=os.path.join(path, f"data.{fmt}"))


def publish_manifest(spark: SparkSession, text: str, upload_dir: str, name: str) -> None:
    """Publish a directory that holds only a manifest; it appears at once."""
    staging = os.path.join(upload_dir, f".staging-{uuid.uuid4().hex}")
    fs.mkdirs(spark, staging)
    fs.write_text(spark, os.path.join(staging, "metadata.json"), text)
    fs.rename(spark, staging, os.path.join(upload_dir, name))


def publish_error_bundle(
    spark: SparkSession,
    upload_dir: str,
    settings: ExportSettings,
    data: ManifestData,
    taken=(set(), set()),
    bundle_name: str | None = None,
) -> Bundle:
    """Publish a bundle holding only the manifest, with the error text."""
    text = json.dumps(manifest(data), indent=4)
    if settings.zip_output:
        with held_name(spark, upload_dir, ERROR_BUNDLE_BASE, True, taken, bundle_name) as name:
            archive = os.path.join(upload_dir, name)
            zip_bundle.write_archives(spark, [(None, archive, text, "data")])
        return Bundle(name, archive, True, settings.output_file_type, json.loads(text), archives=[archive])
    with held_name(spark, upload_dir, ERROR_BUNDLE_BASE, False, taken, bundle_name) as name:
        publish_manifest(spark, text, upload_dir, name)
    return Bundle(name, os.path.join(upload_dir, name), False, settings.output_file_type, json.loads(text))


def read_bundle_manifest(spark: SparkSession, bundle: Bundle) -> dict:
    if bundle.zipped:
        return json.loads(zip_bundle.read_member(bundle.archives[0], "metadata.json").decode("utf-8"))
    return json.loads(fs.read_text(spark, os.path.join(bundle.path, "metadata.json")))


def read_bundle_rows(spark: SparkSession, bundle: Bundle) -> DataFrame:
    """The bundle's data read back with its recorded row schema (dotted names kept)."""
    schema = T.StructType.fromJson(bundle.manifest["row_schema"])
    if bundle.zipped:
        out = new_work_dir(spark, "unzipped")
        paths = zip_bundle.extract_members(spark, bundle.archives, f"data.{bundle.fmt}", out)
    else:
        paths = [bundle.data_path]
    if bundle.fmt == "parquet":
        return spark.read.schema(schema).parquet(*paths)
    if bundle.fmt == "csv":
        return sink.read_csv(spark, paths, schema)
    texts = json_array.read_array_file(spark, paths)
    return texts.select(F.from_json("text", schema).alias("r")).select(
        *[F.col("r").getField(f.name).alias(f.name) for f in schema.fields]
    )


class UploadRefused(PermissionError):
    """The destination upload is unknown, or the user may not write to it."""


def open_upload(spark: SparkSession, uploads: DataFrame, uploads_root: str, upload_id: str, user_id: str) -> str:
    """The folder of an upload that the user may write to; refused before anything is created or written."""
    listed = uploads.where(F.col("upload_id") == F.lit(upload_id)).select(may_write(F.lit(user_id).cast("string")).alias("allowed"))
    row = listed.agg(F.count(F.lit(1)).alias("n"), F.max("allowed").alias("allowed")).first()
    if not row["n"]:
        raise UploadRefused(f"there is no upload {upload_id!r}")
    if not row["allowed"]:
        raise UploadRefused(f"user {user_id!r} may not write to upload {upload_id!r}")
    return prepare_upload(spark, uploads_root, upload_id)


def prepare_upload(spark: SparkSession, uploads_root: str, upload_id: str) -> str:
    """The folder standing for an upload's raw files; created on first use."""
    path = os.path.join(uploads_root, upload_id)
    fs.mkdirs(spark, path)
    return path


# The whole export action under its usual name: scope, criteria, fields, cap,
# data, manifest and bundle, or an error bundle and an exception.
export_entries = publish_export
