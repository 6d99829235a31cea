"""From raw documents to a training mix, one stage at a time.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written before the next stage reads it.  ``docs`` is what the previous stage
kept; ``sf_dir`` holds the tables it is judged against.

Every stage returns the columns it was given, whatever their names.  Texts are
told apart by a 64-bit hash, not by ``doc_id``, so rows whose id is NULL or
repeated are judged like any others.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulus.functions.columns import ref
from tabulus.llm.benchmark_leaks import benchmark_leaks
from tabulus.llm.expressions import free_name
from tabulus.llm.mixing import mix_sources
from tabulus.llm.near_duplicates import near_duplicates
from tabulus.llm.quality import fit_quality, quality_score
from tabulus.llm.repeated_lines import without_repeated_lines
from tabulus.llm.samples import fold
from tabulus.session import scratch_path

#: Matching words that show a benchmark item was copied.
LEAKED_WORDS = 5


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier takes for good ones.

    A NULL text is judged as an empty one; equal texts get equal verdicts.
    """
    labelled = spark.read.parquet(f"{sf_dir}/documents.parquet")
    net = fit_quality(labelled, spark.read.parquet(f"{sf_dir}/labels.parquet"), fold("doc_id", 3) != 1)
    return docs.where(quality_score(net, F.col("text")) >= 0.5)


def first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first place of each line that ten or more documents share.

    A document that loses all of its words this way holds nothing of its own
    and goes.  NULL, empty and blank texts lose nothing and stay.
    """
    cleaned = without_repeated_lines(docs, min_documents=10, keep_first=True)
    untouched = F.col(cleaned.columns[-1]) == 0
    left = cleaned.where(untouched | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*[ref(c) for c in docs.columns]).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    An id counts before none, and of rows equal in id and text one stays.
    NULL, empty and blank texts are copies of nothing and all stay.
    """
    row, copies = free_name(docs, "_row"), free_name(docs, "_copies")
    text_key, row_key = F.xxhash64("text"), F.xxhash64("doc_id", "text")
    keyed = docs.select("doc_id", text_key.alias("key"), row_key.alias("row"), "text")
    groups = near_duplicates(keyed.select("key", "text"), "key").where("n_shingles > 0").select("key", "component_id").distinct()
    # Equal rows are counted before anything is joined, so a text that fills a third of the table is one row.
    rows = keyed.groupBy("key", "row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "copies")).alias("first")
    kept = rows.groupBy("key").agg(first).join(groups, "key").groupBy("component_id").agg(F.min("first").alias("first"))
    kept = kept.select(F.col("first.row").alias(row), F.col("first.copies").alias(copies)).checkpoint()

    worded = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    marked = docs.withColumn(row, row_key)
    single = marked.where(worded).join(kept.where(F.col(copies) == 1), row, "left_semi")
    repeated = marked.where(worded).join(kept.where(F.col(copies) > 1), row, "left_semi").dropDuplicates([row])
    return single.union(repeated).drop(row).union(docs.where(~F.coalesce(worded, F.lit(False))))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or edited.

    Fewer than ``LEAKED_WORDS`` matching words occur in ordinary text too, so
    an item such as "Yes" removes nothing.  NULL and empty texts stay.
    """
    key = free_name(docs, "_key")
    marked = docs.withColumn(key, F.xxhash64("text"))
    leaks = benchmark_leaks(marked, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=key)
    leaked = leaks.where(F.col("score") * F.col("item_words") >= LEAKED_WORDS)
    return marked.join(leaked.select(key).distinct(), key, "left_anti").drop(key)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights.

    Documents without words add nothing to a source and follow its rate.  A
    source without any words has nothing to mix and goes.
    """
    return mix_sources(docs)


STAGES = [
    ("quality", good_quality),
    ("repeated_lines", first_lines),
    ("near_duplicates", one_of_each),
    ("benchmark_leaks", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
