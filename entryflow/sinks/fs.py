"""File-system helpers over Hadoop's FileSystem API, so paths may be local or remote."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly in ``folder`` (hidden and marker files skipped), sorted by name."""
    fs, p = _fs_and_path(spark, folder)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            out.append(status.getPath().toString())
    return sorted(out)


def file_size(spark: SparkSession, path: str) -> int:
    fs, p = _fs_and_path(spark, path)
    return fs.getFileStatus(p).getLen()


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs_and_path(spark, folder)
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move one file or folder; fails rather than overwrite."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file; false if there is one already."""
    fs, p = _fs_and_path(spark, path)
    try:
        return bool(fs.createNewFile(p))
    except Py4JJavaError as error:
        # Another caller was faster, and may have removed its file by now.
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName() or fs.exists(p):
            return False
        raise


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str, overwrite: bool = False) -> None:
    """Write a small text file (a manifest) from the driver."""
    fs, p = _fs_and_path(spark, path)
    fs.setWriteChecksum(False)
    out = fs.create(p, overwrite)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def drop_checksums(spark: SparkSession, folder: str) -> None:
    """Remove the hidden ``.crc`` side files a local file system wrote into a
    folder this run created, so a published bundle holds only its members."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and name.startswith(".") and name.endswith(".crc"):
            fs.delete(status.getPath(), False)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging output)."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def local_path(path: str) -> str:
    """A plain file-system path for a ``file:`` URI or a bare path."""
    return path[len("file:") :] if path.startswith("file:") else path


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of the files under ``path``: names, sizes, modification times."""
    import hashlib

    fs, p = _fs_and_path(spark, path)
    parts = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        parts.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode("utf-8")).hexdigest()[:20]
