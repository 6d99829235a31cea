"""Structured Streaming jobs over arriving parcel records.

Both jobs keep their progress in a checkpoint below the shared folder, so a
stopped run resumes where it left off: the file sink commits each micro-batch
exactly once, and the running counts live in the state store.
"""

from __future__ import annotations

import hashlib

import tabulus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulus.functions.columns import is_missing, nan_to_null
from tabulus.session import shared_dir
from tabulus.sources.tables import PARCELS, table_path

AREA = "calculatedfinishedsquarefeet"
VALUE = "taxvaluedollarcnt"


def parcel_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parcel table of ``source_dir`` as an unbounded stream.

    A table stored as a folder is streamed part by part as parts arrive; a
    single file is matched by its exact name.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, "parcels"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(PARCELS)
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", path.getName()).parquet(source_dir)


def score_rows(df: DataFrame, slope: float, intercept: float) -> DataFrame:
    """Prediction and residual of a fixed value-on-area line; works on a
    stream or a table alike."""
    area = nan_to_null(F.col(AREA))
    yhat = F.lit(float(intercept)) + F.lit(float(slope)) * area
    return df.select(
        "parcel_id",
        "recorded_at",
        area.alias("area"),
        yhat.alias("yhat"),
        (yhat - nan_to_null(F.col(VALUE))).alias("residual"),
    )


def _job_dir(spark: SparkSession, name: str, *parts) -> str:
    digest = hashlib.sha1("|".join([tabulus.__version__, *[str(p) for p in parts]]).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/streams/{name}-{digest}"


def run_scoring(
    spark: SparkSession, source_dir: str, slope: float, intercept: float, out_dir: str | None = None
) -> str:
    """Append scored rows to a Parquet sink until the available input is done.

    Returns the sink folder.  A rerun with the same folder resumes from its
    checkpoint and adds only rows it has not written yet.
    """
    base = out_dir or _job_dir(spark, "score-parcels", source_dir, slope, intercept)
    query = (
        score_rows(parcel_stream(spark, source_dir), slope, intercept)
        .writeStream.format("parquet")
        .option("path", f"{base}/data")
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return f"{base}/data"


def stream_score_parcels(spark: SparkSession, source_dir: str, slope: float = 150.0, intercept: float = 50000.0) -> DataFrame:
    """Scored parcel rows as written by the streaming sink."""
    sink = run_scoring(spark, source_dir, slope, intercept)
    return spark.read.parquet(sink)


def intake_counts(df: DataFrame) -> DataFrame:
    """Rows and missing measures per county and recording month.

    No watermark: a late row is counted in its own month however late it
    arrives; the state is one row per (county, month).
    """
    month = F.make_date(F.year("recorded_at"), F.month("recorded_at"), F.lit(1)).cast("timestamp_ntz")
    return df.groupBy(F.col("fips"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_missing(df, AREA)).alias("n_missing_area"),
        F.count_if(is_missing(df, VALUE)).alias("n_missing_value"),
        F.count_if(is_missing(df, "yearbuilt")).alias("n_missing_year"),
    )


def run_intake_profile(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> str:
    """Keep running counts and publish the full table after every micro-batch.

    Each batch's table goes to its own folder named by batch id, so a batch
    replayed after a failure rewrites the same folder, and readers take the
    newest committed one.
    """
    base = out_dir or _job_dir(spark, "intake-profile", source_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/tables/batch={batch_id:012d}")

    query = (
        intake_counts(parcel_stream(spark, source_dir))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return f"{base}/tables"


def latest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest committed batch table below ``tables_dir``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = root.getFileSystem(conf)
    done = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            done.append(p.toString())
    if not done:
        raise FileNotFoundError(f"no committed table below {tables_dir}")
    return spark.read.parquet(sorted(done)[-1])


def stream_intake_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running row and missing-value counts per county and month from the record stream."""
    return latest_table(spark, run_intake_profile(spark, source_dir))
