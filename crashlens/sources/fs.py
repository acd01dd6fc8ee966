"""Small file-system helpers over the Hadoop FileSystem API.

Spark paths may be local, HDFS or object-store URIs, so file operations go
through the JVM's Hadoop ``FileSystem`` rather than Python's ``os`` module.
Only markers, renames and listings are done here; data moves through Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether a path, or any path that fits a glob pattern, exists."""
    fs, p = _fs_and_path(spark, pattern)
    return bool(fs.globStatus(p))


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a small text file in place of the previous one
    (see :func:`replace_file`)."""
    staged = f"{path}-{uuid.uuid4().hex}"
    write_text(spark, staged, text)
    replace_file(spark, staged, path)


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Rename the file ``src`` over ``dst`` in a single step, so readers find
    the old or the new file.  HDFS does this atomically; other file systems
    remove the old file right before."""
    fs, source = _fs_and_path(spark, src)
    _, target = _fs_and_path(spark, dst)
    sc = spark.sparkContext
    options = sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = sc._jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    context.rename(source, target, options)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst``; atomic on HDFS and local file systems."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def delete_own(spark: SparkSession, path: str) -> None:
    """Recursively remove ``path``.  Callers use this only for folders they
    created themselves during the same run (staging areas)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker), replacing any previous one."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))
