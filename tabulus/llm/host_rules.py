"""Quality rules at two levels: each document's own rules, and its host's record.

A host is judged by the share of its documents that fail the rules.  Small
hosts have noisy shares, so each is shrunk toward the overall rate with a beta
prior fitted to the spread between hosts.  The verdict on a host then applies
to all of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulus.functions.columns import ref
from tabulus.llm.text import BLANK, mix, texts, word_hashes
from tabulus.session import shared_dir

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def rule_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The figures behind the rules, in the order of ``COUNTS``."""
    data = np.frombuffer(text, np.uint8)
    words = word_hashes(text, fold_case=False)
    # A UTF-8 character has one byte that does not continue another.
    chars = np.count_nonzero(~BLANK[data] & ((data & 0xC0) != 0x80))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(words), int(chars), symbols, len(lines) - len(set(lines)), repeated_words(words)


def repeated_words(words: np.ndarray, window: int = 3) -> int:
    """Words inside windows that occur at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    runs = words[:n].copy()
    for k in range(1, window):
        runs = mix(runs) + words[k : k + n]
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    again = np.zeros(n, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k : k + n] |= again
    return int(covered.sum())


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([rule_counts(t) for t in texts(batch.column(2))], np.int64).reshape(-1, len(COUNTS))
        columns = [pa.array(np.ascontiguousarray(counts[:, k])) for k in range(len(COUNTS))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "host", *COUNTS])


def document_failure() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of host failure rates by the method of moments.

    ``hosts`` has ``n`` documents and ``failed`` ones per host.  The spread
    between hosts beyond what sampling explains sets the prior's weight; hosts
    that do not differ give a heavy prior, one that pulls all to the mean.
    """
    total = hosts.agg(F.sum("n"), F.sum("failed"), F.count("*")).first()
    n, failed, count = (float(v or 0) for v in total)
    mean = (failed + 0.5) / (n + 1)
    if count < 2:
        return mean, 1 - mean
    rate = F.col("failed") / F.col("n")
    spread, inverse = hosts.agg(F.avg((rate - mean) ** 2), F.avg(1 / F.col("n"))).first()
    noise = mean * (1 - mean) * inverse
    between = max(spread - noise, 1e-6) / max(1 - inverse, 1e-6)
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), 1e6)
    return mean * weight, (1 - mean) * weight


def judge_documents(
    df: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text", host_limit: float = 0.5
) -> DataFrame:
    """Counts, own failure, host failure rate and final verdict of each row.

    Returns ``(id_col, <COUNTS>, base_failed, host_rate, kept)``.  A document
    is kept if it passes its own rules and its host's shrunken failure rate is
    at most ``host_limit``.  A NULL text counts as empty and fails; rows with a
    NULL host form one host; repeated rows count each time.
    """
    shared_dir(df.sparkSession)
    rows = df.select(ref(id_col).alias("id"), ref(host_col).alias("host"), ref(text_col).alias("text"))
    types = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("id", "host")]
    counted = rows.mapInArrow(_count_rows, ", ".join(types + [f"{c} long" for c in COUNTS]))
    counted = counted.withColumn("base_failed", document_failure()).checkpoint()
    hosts = counted.groupBy("host").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed")).checkpoint()
    a, b = beta_prior(hosts)
    rates = hosts.select(F.col("host").alias("of"), ((F.col("failed") + a) / (F.col("n") + a + b)).alias("host_rate"))
    return counted.join(rates, counted["host"].eqNullSafe(rates["of"])).select(
        F.col("id").alias(id_col),
        *COUNTS,
        "base_failed",
        "host_rate",
        (~F.col("base_failed") & (F.col("host_rate") <= host_limit)).alias("kept"),
    )


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, with its source as the host."""
    return judge_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
