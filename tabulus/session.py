"""Session-level helpers: where jobs may write shared intermediate data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write cached extracts, streaming sinks and checkpoints below it, so
    every executor can read them and they survive the loss of any one node.
    When the setting is absent on a local-mode session (tests, notebooks),
    a fresh private folder is created and registered.  On a cluster the
    setting must be configured; a machine-local folder would not be visible
    to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder "
            "(for example on HDFS or object storage) for this cluster"
        )
    local = tempfile.mkdtemp(prefix="tabulus-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def literal_table(spark: SparkSession, rows, schema: str):
    """A small table of literal rows built inside the JVM.

    ``createDataFrame`` on a Python list plans a Python-backed scan that
    starts Python workers wherever it is joined; a projection of literal
    structs over one generated row does not.  Meant for summaries whose size
    is fixed by columns, bins or parameters, never by the data.
    """
    from pyspark.sql import functions as F

    empty = spark.createDataFrame([], schema)
    if not rows:
        return empty
    struct = empty.schema
    entries = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*entries)))


def materialize_small(df):
    """Checkpoint a small summary table (bounds, offsets, fitted numbers).

    Such a table feeds several branches of a later plan; saving it once to
    the shared checkpoint folder means those branches read a few committed
    rows instead of each recomputing the aggregate behind them, and a lost
    executor cannot make two branches see different versions.
    """
    shared_dir(df.sparkSession)
    # Persist first so writing the checkpoint does not recompute the table.
    kept = df.persist()
    saved = kept.checkpoint(eager=True)
    kept.unpersist()
    return saved
