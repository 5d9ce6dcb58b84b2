"""Staging and scratch folders, and clean-up of folders this library made itself.

A table write stages its new version in a fresh folder next to the target,
so that publishing is a move within one filesystem. Other scratch space lives
under the session's checkpoint directory (``spark.checkpoint.dir``), the
shared folder every executor of a cluster can reach; a machine-local
temporary folder would not survive a lost executor. Only folders created by
these helpers in the same run are ever removed.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Files read at the same time; each takes a few short requests.
FILE_READERS = 32


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this application.

    Where none is set, as in a session on one machine, a new temporary folder becomes it.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as written to a new scratch folder, which goes when the application ends.

    For results that several later steps read: they are computed once, and a lost
    executor costs no more than the step that reads them.
    """
    spark = df.sparkSession
    folder = new_scratch_dir(spark, purpose)
    df.write.parquet(folder)
    fs, hadoop_path = _filesystem(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def folders_side_by_side(spark: SparkSession, files: int = 64) -> Iterator[None]:
    """Let each task of a partitioned write keep up to ``files`` files open at a time.

    Otherwise a task first sorts all its lines by folder, which needs memory for all of
    them, or disk where they do not fit. Only a task with more folders sorts the rest.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, files)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def staging_beside(path: str) -> str:
    """A fresh folder next to ``path``, on the same filesystem, hidden from readers of its parent."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_staging-{name}-{uuid.uuid4().hex}"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def first_lines(spark: SparkSession, file_uris: Iterable[str]) -> Iterator[bytes]:
    """The first line of each file given as Spark lists it, without its line break."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    # Each name is looked up once: a lookup takes longer than to open a file.
    Path, URI = jvm.org.apache.hadoop.fs.Path, jvm.java.net.URI
    BufferedReader, InputStreamReader = jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader

    def first_line(file_uri: str) -> bytes:
        path = Path(URI(file_uri))
        # One character per byte, so that the caller decides on the encoding.
        reader = BufferedReader(InputStreamReader(path.getFileSystem(conf).open(path), "ISO-8859-1"))
        try:
            return (reader.readLine() or "").encode("latin-1")
        finally:
            reader.close()

    with ThreadPoolExecutor(FILE_READERS) as readers:
        yield from readers.map(first_line, file_uris)


def file_bytes(spark: SparkSession, file_uris: Iterable[str]) -> int:
    """Size together of files given as Spark lists them."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)) for uri in file_uris]
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)


def escaped(path: str) -> str:
    """``path`` with the characters of path patterns escaped, to name this one file."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def literal_path(spark: SparkSession, file_uri: str) -> str:
    """The escaped path of a file given as Spark lists it."""
    jvm = spark.sparkContext._jvm
    return escaped(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file_uri)).toString())


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    fs, hadoop_path = _filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that appears whole or not at all; False if ``path`` exists already."""
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    fs, draft_path = _filesystem(spark, draft)
    _, final_path = _filesystem(spark, path)
    stream = fs.create(draft_path, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.exists(final_path) and fs.rename(draft_path, final_path):
        return True
    fs.delete(draft_path, False)
    return False


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path``."""
    fs, hadoop_path = _filesystem(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this library created earlier in the same run.

    Only ever called with paths returned by :func:`new_scratch_dir` or
    :func:`staging_beside`.
    """
    fs, hadoop_path = _filesystem(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its filesystem, so that two spellings of a folder compare equal."""
    fs, hadoop_path = _filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give folder ``source`` the new path ``target``, on the same filesystem."""
    fs, source_path = _filesystem(spark, source)
    _, target_path = _filesystem(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise RuntimeError(f"could not move {source} to {target}")


def move_children(spark: SparkSession, source: str, target: str) -> None:
    """Move everything in folder ``source`` into ``target``, on the same filesystem."""
    fs, source_path = _filesystem(spark, source)
    _, target_path = _filesystem(spark, target)
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs.mkdirs(target_path)
    for child in [status.getPath() for status in fs.listStatus(source_path)]:
        if not fs.rename(child, Path(target_path, child.getName())):
            raise RuntimeError(f"could not move {child.toString()} into {target}")
