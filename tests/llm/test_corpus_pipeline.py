"""Pipeline stages on made-up rows with missing and repeated ids and clashing column names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

WORDS = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("ado", "elin", "iro", "omar", "unt")]
CLASHING = ["_id", "_size", "_n_dropped", "_version", "_bitmap", "_row", "_copies", "_copy", "_key", "_source", "_target", "key", "id"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in CLASHING)


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, rows):
    made = [(i, t, "en", s, None if t is None else len(t), *range(777, 777 + len(CLASHING))) for i, t, s in rows]
    return spark.createDataFrame(made, SCHEMA)


def kept(df):
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = df.collect()
    assert all([r[c] for c in CLASHING] == list(range(777, 777 + len(CLASHING))) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


def test_one_document_of_each_group_stays(spark):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [(None, a, "s"), (None, a, "s"), (5, a, "s"), (4, a + " end", "s"), (7, b, "s"), (7, b, "s"), (7, c, "s")]
    rows += [(None, prose(4), "s"), (None, prose(4), "s"), (8, None, "s"), (9, "", "s"), (9, "", "s"), (None, " \n", "s")]
    want = [(4, a + " end"), (7, b), (7, c), (None, prose(4)), (8, None), (9, ""), (9, ""), (None, " \n")]
    assert kept(cp.one_of_each(spark, table(spark, rows), "")) == sorted(want, key=repr)
    assert kept(cp.one_of_each(spark, table(spark, []), "")) == []


def test_only_copied_benchmark_items_remove_documents(spark, tmp_path):
    item = prose(11, 20)
    spark.createDataFrame([(1, item), (2, WORDS[0]), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(None, prose(5) + " " + WORDS[0], "s"), (1, prose(6), "s"), (2, None, "s"), (None, "", "s")]
    leaks = [(None, f"{prose(7)} {item} {prose(8)}", "s"), (1, f"{prose(9)} {item}", None)]
    got = kept(cp.without_benchmark(spark, table(spark, clean + leaks), str(tmp_path)))
    assert got == sorted([r[:2] for r in clean], key=repr)


def test_repeated_lines_stay_in_their_first_place(spark):
    rows = [(k, f"{prose(k)}\nShared line", "s") for k in range(12)] + [(20, "shared line", "s"), (None, None, "s"), (21, "", "s")]
    want = [(0, f"{prose(0)}\nShared line")] + [(k, prose(k)) for k in range(1, 12)] + [(None, None), (21, "")]
    got = cp.first_lines(spark, table(spark, rows), "")
    assert got.where("n_chars != length(text)").isEmpty()
    assert kept(got) == sorted(want, key=repr)


def test_mix_returns_whole_rows(spark):
    rows = [(k, prose(k), "ab"[k % 2]) for k in range(40)] + [(None, prose(99), None), (50, None, "a"), (51, "", "c")]
    got = kept(cp.mixed(spark, table(spark, rows), ""))
    assert set(got) <= {r[:2] for r in rows} and len(got) > 40 and max(got.count(r) for r in got) == 2


@pytest.mark.parametrize("labelled", [0, 80])
def test_quality_keeps_rows_without_ids(spark, tmp_path, labelled):
    bad = lambda k: "$$ click ## " * 30 + str(k)
    texts = [(k, prose(k) if k % 2 else bad(k), "s") for k in range(labelled)]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k, *_ in texts], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(None, prose(200), "s"), (None, prose(201), None), (3, bad(3), "s"), (4, None, "s")]
    got = kept(cp.good_quality(spark, table(spark, rows), str(tmp_path)))
    if labelled:
        assert (None, prose(200)) in got and (None, prose(201)) in got and (3, bad(3)) not in got
