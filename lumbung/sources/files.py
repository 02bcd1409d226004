"""Small file-system operations through Hadoop's FileSystem, so they work on any store Spark reads.

Only metadata work happens here (list, exists, read or create a small file, rename, delete a folder this
library wrote itself). Table data is always read and written by Spark.
"""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def folder_state(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the entries directly below ``path``; changes when a file does."""
    fs, p = _fs(spark, path)
    found = [(s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p)]
    return repr(sorted(found))


def read_text(spark: SparkSession, path: str) -> str:
    """A small file as text."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_whole(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file; False when it already exists.

    The file appears with all its text, and of several writers only one gets True.
    """
    passing = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, p = _fs(spark, passing)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
    try:
        return _move_new(spark, passing, path)
    finally:
        fs.delete(p, False)


def _move_new(spark: SparkSession, src: str, dst: str) -> bool:
    """Give a file its name unless that is taken, in one step."""
    jvm, (fs, s), (_, d) = spark.sparkContext._jvm, _fs(spark, src), _fs(spark, dst)
    if fs.getUri().getScheme() == "file":
        # Renaming would replace a local file; linking does not.
        try:
            os.link(s.toUri().getPath(), d.toUri().getPath())
        except FileExistsError:
            return False
        return True
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(s, d, options)
    except Py4JJavaError as failed:
        if "FileAlreadyExists" in failed.java_exception.getClass().getName():
            return False
        raise
    return True


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    return bool(fs.rename(s, d))


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move file ``src`` to ``dst``, overwriting the content of an existing ``dst``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sfs, s = _fs(spark, src)
    dfs, d = _fs(spark, dst)
    jvm.org.apache.hadoop.fs.FileUtil.copy(sfs, s, dfs, d, True, True, conf)


def delete_own(spark: SparkSession, path: str) -> bool:
    """Recursively delete a folder that the calling code created in the same run."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))


def single_csv_part(spark: SparkSession, folder: str) -> str | None:
    """Path of the one CSV part file Spark wrote into ``folder``."""
    parts = sorted(n for n in list_names(spark, folder) if n.startswith("part-") and n.endswith(".csv"))
    return f"{folder}/{parts[0]}" if parts else None
