"""Mix sources to target weights by repeating documents.

Each source gets a share of the wanted words by its weight.  Its repetition
rate is its target over its size; every document is emitted ``floor(rate)``
times, and once more with the probability of the fraction, drawn from a hash
of the document, so that reruns agree and no task needs to see a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulus.functions.columns import ref
from tabulus.llm.expressions import free_name
from tabulus.operators.ranking import row_number_within
from tabulus.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sizes (source, source_size)``.

    Sources in code point order, NULL last, take the weights in turn.  Targets
    stop at ``most`` times the source's size and the excess is shared again by
    weight among the others until none is above.
    """
    order = [F.col("source").isNull(), F.col("source")]
    ranked = row_number_within(sizes, [], order, "rank")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("rank") - 1, len(weights)).cast("int") + 1)
    limited = ranked.withColumn("weight", turn).withColumn("limit", F.col("source_size") * most).checkpoint()
    total = limited.agg(F.sum("source_size")).first()[0] or 0
    # What one unit of weight is worth; it only grows as full sources drop out.
    worth = 0.0
    while True:
        full = F.col("limit") <= F.col("weight") * worth
        used, open_weight = limited.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        again = (total * share - (used or 0)) / open_weight
        if again <= worth:
            break
        worth = again
    return limited.select("source", "source_size", F.least("limit", F.col("weight") * worth).alias("target"))


def with_copies(
    df: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """``df`` with ``_size``, ``_source_size``, ``_target`` and ``_copies``.

    Sizes are words.  Blank and NULL texts have size 0 and add nothing to a
    target; a source without words has target 0 and its documents no copies.
    NULL is a source of its own.  Repeated rows draw the same number.  Where
    ``df`` has a column of one of these names, the new one, among the last
    four, gets underscores added.

    One draw per document leaves a source off its target by about
    ``sqrt(sum(size ** 2)) / 2`` words at most, in standard deviations: 2 % of
    a source with 500 like documents, 0.02 % of one with five million.
    """
    shared_dir(df.sparkSession)
    size, source_size, target, copied, of = (free_name(df, c) for c in ("_size", "_source_size", "_target", "_copies", "_source"))
    sized = df.withColumn(size, word_count(ref(text_col)))
    sizes = sized.groupBy(ref(source_col).alias("source")).agg(F.sum(size).alias("source_size"))
    targets = source_targets(sizes, weights, share, most).select(
        F.col("source").alias(of), F.col("source_size").alias(source_size), F.col("target").alias(target)
    )
    rate = F.when(F.col(source_size) > 0, F.col(target) / F.col(source_size)).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), ref(id_col)), F.lit(1 << 52)) / float(1 << 52)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return sized.join(targets, ref(source_col).eqNullSafe(F.col(of))).withColumn(copied, copies).drop(of)


def mix_sources(df: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves: each row of ``df`` once per copy."""
    copied = with_copies(df, **options)
    copies = F.col(copied.columns[-1])
    again = F.explode(F.sequence(F.lit(1), copies)).alias(free_name(copied, "_copy"))
    return copied.where(copies > 0).select(*[ref(c) for c in df.columns], again).select(*[ref(c) for c in df.columns])


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes from each document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return with_copies(docs.select("doc_id", "source", "text")).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_copies") * F.col("_size")).alias("taken"),
    )
