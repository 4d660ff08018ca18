"""Session settings and file-system helpers shared by the jobs.

Paths go through Hadoop's FileSystem API of the running session, never
through the local ``os`` module, so the same code works on HDFS, object
stores and local disks.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import lru_cache
from operator import attrgetter

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def require_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, as the stored instants are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


@lru_cache(maxsize=16)
def _java_class(jvm, name: str):
    """A Java class by its full name, looked up once: every part of the name is a call to the JVM."""
    return attrgetter(name)(jvm)


def _path(spark: SparkSession, path: str):
    return _java_class(_jvm(spark), "org.apache.hadoop.fs.Path")(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    return bool(_fs(spark, path).exists(_path(spark, path)))


def make_dirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively. Only call it on paths this run created."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    fs = _fs(spark, src)
    parent = _path(spark, dst).getParent()
    if parent is not None:
        fs.mkdirs(parent)
    return bool(fs.rename(_path(spark, src), _path(spark, dst)))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file holding ``text``."""
    out = _fs(spark, path).create(_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        bounded = _java_class(_jvm(spark), "org.apache.commons.io.input.BoundedInputStream")(stream, count)
        return bytes(_java_class(_jvm(spark), "org.apache.commons.io.IOUtils").toByteArray(bounded))
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str, limit: int = 1 << 16) -> str | None:
    """First line of a file (up to ``limit`` bytes, without its newline); None if empty."""
    few = min(limit, 1 << 10)
    data = _first_bytes(spark, path, few)
    if len(data) == few and b"\n" not in data:
        data = _first_bytes(spark, path, limit)
    if not data:
        return None
    return data.split(b"\n", 1)[0].decode("utf-8", errors="replace")


def list_files(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """(path, size, modification millis) of every file below ``root``."""
    fs = _fs(spark, root)
    p = _path(spark, root)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return out


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, creating the folder it goes to."""
    fs, to = _fs(spark, target), _path(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(_path(spark, source), to):
        raise OSError(f"could not move {source} to {target}")


def list_dirs(spark: SparkSession, root: str) -> list[str]:
    """Names of the direct sub-directories of ``root``."""
    fs = _fs(spark, root)
    p = _path(spark, root)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (with its scheme)."""
    fs = _fs(spark, path)
    return str(fs.makeQualified(_path(spark, path)).toString())


def shared_scratch(spark: SparkSession) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``. Only when the session
    names none and everything runs in one process is a local temporary folder
    created and set as the checkpoint folder; on a cluster, whose executors do
    not share one, that is an error.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="activity-lake-")
        spark.conf.set(CHECKPOINT_CONF, base)
        spark.sparkContext.setCheckpointDir(base)
    path = f"{base.rstrip('/')}/lake-{uuid.uuid4().hex[:12]}"
    make_dirs(spark, path)
    return path
