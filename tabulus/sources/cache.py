"""A saved extract that is built once and reused on later runs."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulus.functions.columns import ref

RUN_PREFIX = "run-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a writer committed ``path`` (Spark writes ``_SUCCESS`` last).

    Spark's file committer writes parts under a temporary folder and writes
    the marker only after every task has committed, so a run stopped half-way
    leaves no marker and is never taken as a finished extract.
    """
    jvm, hpath, fs = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


def latest_complete(spark: SparkSession, path: str) -> str | None:
    """The newest committed build below ``path``, or None."""
    jvm, hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    builds = []
    for status in fs.listStatus(hpath):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith(RUN_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                builds.append(p.toString())
    return sorted(builds)[-1] if builds else None


def source_files(spark: SparkSession, *paths: str) -> list[tuple[str, int, int]]:
    """``(path, size, time changed)`` of the data files below ``paths``, sorted."""
    found = []
    for path in paths:
        _, hpath, fs = _fs(spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            if not status.getPath().getName().startswith(("_", ".")):
                found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def source_version(spark: SparkSession, *paths: str) -> str:
    """A short digest of the data files below ``paths``: names, sizes and times.

    It changes when files are added, removed or rewritten.  Extracts saved under
    a path that holds it are reused only while their source stays as it was.
    """
    return hashlib.sha1(repr(source_files(spark, *paths)).encode()).hexdigest()[:16]


def _new_run() -> str:
    # Zero-padded nanoseconds keep later builds sorting after earlier ones.
    return f"{RUN_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def extended_summary(spark: SparkSession, path: str, source: str, summarise: Callable[[list[str]], DataFrame]) -> DataFrame:
    """Saved summaries that together cover every data file of ``source`` once.

    Only files that no saved summary covers are given to ``summarise``, whose
    result is saved below ``path`` beside the earlier ones.  A summary that
    covers a file since removed or rewritten no longer counts, and its other
    files are read again.  The list of a summary's files is saved first, and
    an unfinished summary is ignored, so a stopped run loses or repeats nothing.
    """
    files = {f"{name}|{size}|{changed}": name for name, size, changed in source_files(spark, source)}
    listed, saved = f"{path}/files", f"{path}/summaries"
    _, hpath, fs = _fs(spark, listed)
    runs: dict[str, set[str]] = {}
    if fs.exists(hpath):
        for run, file in spark.read.schema("run string, file string").parquet(listed).collect():
            runs.setdefault(run, set()).add(file)
    covered: set[str] = set()
    used = []
    for run, held in sorted(runs.items()):
        if held <= files.keys() and not held & covered and is_complete(spark, f"{saved}/{run}"):
            covered |= held
            used.append(run)
    new = sorted(files.keys() - covered)
    if new or not used:
        run = _new_run()
        spark.createDataFrame([(run, f) for f in new], "run string, file string").write.mode("append").parquet(listed)
        summarise([files[f] for f in new]).write.parquet(f"{saved}/{run}")
        used.append(run)
    return spark.read.parquet(*[f"{saved}/{run}" for run in used])


def dealt(df: DataFrame, n: int) -> DataFrame:
    """The rows in ``n`` balanced partitions, by their content.

    Dealing them out in turn would sort every task's rows first.  Copies from
    different tasks go to different partitions.
    """
    return df.repartition(n, F.xxhash64(F.spark_partition_id(), *[ref(c) for c in df.columns]))


def cached_extract(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    fmt: str = "parquet",
    partitions: int | None = None,
) -> DataFrame:
    """Return the extract saved below ``path``, building and saving it if needed.

    Each build is written to its own ``run-<nanoseconds>-<id>`` folder below
    ``path`` and nothing is ever deleted: readers take the newest folder with
    a completion marker, so an interrupted build is simply ignored and a
    refresh adds a newer build beside the old one.  ``build`` is called only
    when there is no committed build or a refresh is asked for.  The result is
    always read back from storage, so the query lineage ends at the saved
    files.

    The extract is written as ``partitions`` balanced files (by default
    ``spark.sql.shuffle.partitions``), so every later job reads it with that
    many parallel tasks whatever the layout of the source it came from.
    """
    found = None if refresh else latest_complete(spark, path)
    schema = None
    if found is None:
        df = build()
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        found = f"{path.rstrip('/')}/{_new_run()}"
        writer = dealt(df, n).write.mode("errorifexists").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.save(found)
        schema = df.schema
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(found)
