"""Labelled rows for fitting: a bounded, repeatable sample with its texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulus.functions.columns import ref


def fold(id_col: str, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(ref(id_col).cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, fitting: Column, max_rows: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(place, text, y)`` of at most ``max_rows`` labelled rows where ``fitting`` holds.

    Rows are taken in the order of a hash of their id, so the sample is the
    same on every run.  Only ids and labels are ranked; the chosen few are
    broadcast to the documents, which are read once.
    """
    place = F.xxhash64(ref(id_col))
    chosen = (
        labels.where(ref(label).isNotNull() & ref(id_col).isNotNull() & fitting)
        .select(ref(id_col).alias("id"), ref(label).cast("int").alias("y"), place.alias("place"))
        .orderBy("place", "id", "y")
        .limit(max_rows)
    )
    texts = docs.select(ref(id_col).alias("id"), ref(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("place", "text", "y")
