"""Small file-system helpers that work on any Hadoop-compatible store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of a folder (none when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and not s.getPath().getName().startswith(("_", ".")))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file (replacing it), e.g. a table's layout record."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file's content, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file in one step: readers see the old text or the new one."""
    fs, p = _fs(spark, path)
    written = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, written, text)
    jvm = spark.sparkContext._jvm
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(jvm.org.apache.hadoop.fs.Path(written), p, options)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a working folder that this run has made and no longer needs."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def move_own(spark: SparkSession, path: str, target: str) -> None:
    """Move a folder that this run has made to a place that is free. It stays where it is
    if the place is in another file system."""
    (fs, p), (other, t) = _fs(spark, path), _fs(spark, target)
    if fs.getUri().equals(other.getUri()):
        fs.rename(p, t)
