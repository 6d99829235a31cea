"""Lines that many documents share, removed without moving the texts around.

Line hashes are range-partitioned and sorted by hash, document and position,
so equal lines lie side by side, and a line shared by a third of all documents
still spreads over many tasks.  Each task streams through its slice.  A first
walk reports only the line at each end of a slice, which tells the second walk
how many documents hold that line elsewhere.  The second walk finds the
occurrences to drop, and these become one compressed bitmap per document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulus.functions.columns import ref
from tabulus.llm.expressions import free_name
from tabulus.llm.text import texts
from tabulus.session import shared_dir

BLANKS = b" \t\n\x0b\x0c\r"
BATCH = 10_000
_line, _document = itemgetter(0, 1), itemgetter(2, 3)


def line_keys(text: bytes) -> list[bytes]:
    """Each line without blanks at its ends and with A-Z lower-cased."""
    return [line.strip(BLANKS).lower() for line in text.split(b"\n")]


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(hi, lo, id, version, position)`` of every line that is not blank."""
    for batch in batches:
        prints, rows, positions = [], [], []
        for row, text in enumerate(texts(batch.column(2))):
            for position, key in enumerate(line_keys(text)):
                if key:
                    prints.append(xxhash.xxh3_128_digest(key))
                    rows.append(row)
                    positions.append(position)
        halves = np.frombuffer(b"".join(prints), np.int64).reshape(-1, 2)
        at = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.ascontiguousarray(halves[:, 0])),
                pa.array(np.ascontiguousarray(halves[:, 1])),
                batch.column(0).take(at),
                batch.column(1).take(at),
                pa.array(positions, pa.int32()),
            ],
            ["hi", "lo", "id", "version", "position"],
        )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _slice_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last line of this slice with their numbers of documents."""
    ends = []
    for key, rows in groupby(_rows(batches), _line):
        held = (*key, sum(1 for _ in groupby(rows, _document)))
        ends = [*ends[:1], held]
    at = TaskContext.get().partitionId()
    columns = zip(*((at, *end) for end in ends)) if ends else [[]] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["slice", "hi", "lo", "documents"])


def documents_elsewhere(ends: list[tuple[int, int, int, int]]) -> dict[tuple[int, int, int], tuple[int, int]]:
    """``{(slice, hi, lo): (documents in earlier slices, in later ones)}``.

    Only lines that lie in several slices appear.
    """
    out = {}
    for key, group in groupby(sorted(ends, key=lambda e: (e[1:3], e[0])), lambda e: e[1:3]):
        parts = list(group)
        total, before = sum(p[3] for p in parts), 0
        for at, _, _, documents in parts if len(parts) > 1 else []:
            out[(at, *key)] = (before, total - before - documents)
            before += documents
    return out


def _dropped_rows(elsewhere: dict, min_documents: int, keep_first: bool):
    """Occurrences to drop.  At most ``min_documents`` documents are held back."""

    def dropped(batches):
        at = TaskContext.get().partitionId()
        for key, rows in groupby(_rows(batches), _line):
            before, after = elsewhere.get((at, *key), (0, 0))
            seen, held = before + after, []
            if keep_first and not before:
                held = None
            for _, lines in groupby(rows, _document):
                seen += 1
                lines = [row[2:] for row in lines]
                if held is None:
                    lines, held = lines[1:], []
                held += lines
                if seen >= min_documents:
                    yield from held
                    held = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, schema = [], None

        def watched():
            nonlocal schema
            for batch in batches:
                schema = pa.schema([batch.schema.field(k) for k in (2, 3, 4)])
                yield batch

        def made():
            columns = zip(*out) if out else [[]] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for row in dropped(watched()):
            out.append(row)
            if len(out) == BATCH:
                yield made()
                out = []
        if out:
            yield made()

    return run


def keep_bitmap(positions: list[int]) -> bytes:
    """One bit per line up to the last dropped one, 0 where it goes, compressed."""
    bits = np.ones(max(positions) // 8 * 8 + 8, bool)
    bits[positions] = False
    return zlib.compress(np.packbits(bits).tobytes())


def kept_lines(text: str, bitmap: bytes) -> str:
    """The text without the lines whose bit is 0; later lines than the bitmap stay."""
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))[: len(lines)].astype(bool)
    return "\n".join([line for line, keep in zip(lines, bits) if keep] + lines[len(bits) :])


@F.pandas_udf(T.BinaryType())
def _bitmaps(positions: pd.Series) -> pd.Series:
    return positions.map(keep_bitmap)


@F.pandas_udf(T.StringType())
def _applied(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    return pd.Series([t if t is None or b is None else kept_lines(t, b) for t, b in zip(text, bitmap)], dtype=object)


def repeated_line_bitmaps(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """``(id, version, n_dropped, bitmap)`` of each document that loses lines.

    Lines are equal if they match after blanks at both ends go and A-Z is
    lower-cased; blank lines are never dropped.  A line found in at least
    ``min_documents`` documents is dropped wherever it stands, or, with
    ``keep_first``, everywhere but at its first place in the order of ids.
    ``version`` is a hash of the text, so rows that share an id but not their
    text are told apart; rows equal in both are one document.
    """
    shared_dir(df.sparkSession)
    docs = df.select(ref(id_col).alias("id"), F.xxhash64(ref(text_col)).alias("version"), ref(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    order = ["hi", "lo", "id", "version"]
    lines = (
        docs.mapInArrow(_line_rows, f"hi long, lo long, id {kind}, version long, position int")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "position")
        .checkpoint()
    )
    # Two rows per slice, whatever the number of lines.
    ends = lines.mapInArrow(_slice_ends, "slice long, hi long, lo long, documents long").collect()
    drop = _dropped_rows(documents_elsewhere([tuple(e) for e in ends]), min_documents, keep_first)
    dropped = lines.mapInArrow(drop, f"id {kind}, version long, position int")
    grouped = dropped.groupBy("id", "version").agg(F.collect_set("position").alias("positions"))
    return grouped.select("id", "version", F.size("positions").cast("long").alias("n_dropped"), _bitmaps("positions").alias("bitmap"))


def without_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``df`` with its text cleaned and ``_n_dropped`` lines counted per row.

    NULL and empty texts stay as they are.  The count is the last column; its
    name gets underscores added where ``df`` has a column of that name.
    """
    row, version, count, bitmap = (free_name(df, c) for c in ("_id", "_version", "_n_dropped", "_bitmap"))
    bitmaps = repeated_line_bitmaps(df, id_col, text_col, **options).select(
        F.col("id").alias(row), F.col("version").alias(version), F.col("n_dropped").alias(count), F.col("bitmap").alias(bitmap)
    )
    same = ref(id_col).eqNullSafe(F.col(row)) & (F.xxhash64(ref(text_col)) == F.col(version))
    joined = df.join(bitmaps.hint("shuffle_hash"), same, "left")
    cleaned = _applied(ref(text_col), F.col(bitmap)).alias(text_col)
    return joined.select(*[cleaned if c == text_col else ref(c) for c in df.columns], F.coalesce(count, F.lit(0)).alias(count))


def line_count(text: Column) -> Column:
    """Lines of a text; NULL and empty texts have one empty line."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines before and after dropping those that ten or more documents share."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", line_count(F.col("text")).alias("n_lines"))
    cleaned = without_repeated_lines(docs)
    return cleaned.select(
        "doc_id", "n_lines", F.col("_n_dropped").alias("n_dropped"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
