from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabulus.operators.splits import (
    exact_split,
    hash_split,
    rank_split,
    sequential_sizes,
    split_sizes,
    stratified_quotas,
    stratified_split,
    take_sample,
    train_test_split,
)


def _counts(df, col="split"):
    return {r[col]: r["count"] for r in df.groupBy(col).count().collect()}


@pytest.mark.parametrize("n,want", [(244, (49, 59, 136)), (47, (10, 12, 25))])
def test_three_way_sizes(spark, n, want):
    df = spark.range(n).select((F.col("id") * 104729 + 7).alias("k"))
    out = exact_split(df, ["k"], (0.2, 0.3), bucket_bits=3)
    assert _counts(out) == {"test": want[0], "validate": want[1], "train": want[2]}
    assert split_sizes(n, [0.2, 0.3]) == list(want)
    assert out.select("k").distinct().count() == n


def test_split_is_stable_under_repartitioning_and_seeded(spark):
    df = spark.range(500).select((F.col("id") * 7919).alias("k"), (F.col("id") % 3).alias("v"))
    a = sorted(map(tuple, exact_split(df, ["k"]).collect()))
    b = sorted(map(tuple, exact_split(df.repartition(13), ["k"]).collect()))
    c = sorted(map(tuple, exact_split(df, ["k"], seed=124).collect()))
    assert a == b
    assert a != c


def test_copies_straddling_a_cut_keep_exact_sizes(spark):
    # One group of copies holds most of the rows and must cross both cuts.
    rows = [(1, "hot")] * 700 + [(i, "x") for i in range(2, 302)]
    df = spark.createDataFrame(rows, "k long, v string")
    out = exact_split(df, ["k"], (0.2, 0.3), bucket_bits=2)
    n_test, n_val, n_train = split_sizes(1000, [0.2, 0.3])
    assert _counts(out) == {"test": n_test, "validate": n_val, "train": n_train}
    assert Counter(r["v"] for r in out.collect()) == Counter({"hot": 700, "x": 300})
    again = sorted(map(tuple, exact_split(df.repartition(5), ["k"], (0.2, 0.3), bucket_bits=2).collect()))
    assert sorted(map(tuple, out.collect())) == again


def test_grouped_split_sizes(spark):
    rows = [("a", i) for i in range(100)] + [("b", i) for i in range(37)] + [(None, i) for i in range(9)]
    df = spark.createDataFrame(rows, "g string, k long")
    out = exact_split(df, ["g", "k"], (0.2, 0.3), by=["g"])
    got = {(r["g"], r["split"]): r["count"] for r in out.groupBy("g", "split").count().collect()}
    for g, n in (("a", 100), ("b", 37), (None, 9)):
        t, v, r = split_sizes(n, [0.2, 0.3])
        assert (got.get((g, "test"), 0), got.get((g, "validate"), 0), got.get((g, "train"), 0)) == (t, v, r)


def test_train_test_sizes(spark):
    df = spark.range(400).withColumnRenamed("id", "k")
    assert _counts(train_test_split(df, ["k"])) == {"test": 80, "train": 320}


def test_stratified_quotas_largest_remainder():
    counts = {"a": 5, "b": 3, "c": 2}
    # n_test = ceil(0.2 * 10) = 2: floors 1, 0, 0; remainders 0, 6, 4 -> b gets the extra row.
    assert stratified_quotas(counts, 2) == {"a": 1, "b": 1, "c": 0}
    # A tie in remainder goes to the smaller class value.
    assert stratified_quotas({"x": 1, "y": 1}, 1) == {"x": 1, "y": 0}


def test_stratified_split_counts(spark):
    rows = [(i, "suv") for i in range(47)] + [(100 + i, "compact") for i in range(31)] + [(200 + i, "2seater") for i in range(5)]
    df = spark.createDataFrame(rows, "vehicle_id long, class string")
    out = stratified_split(df, ["vehicle_id"], "class")
    got = {(r["class"], r["split"]): r["count"] for r in out.groupBy("class", "split").count().collect()}
    quotas = stratified_quotas({"suv": 47, "compact": 31, "2seater": 5}, 17)
    for c, q in quotas.items():
        assert got.get((c, "test"), 0) == q
    assert sum(quotas.values()) == 17


def test_stratified_split_rejects_single_row_class(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "vehicle_id long, class string")
    with pytest.raises(ValueError):
        stratified_split(df, ["vehicle_id"], "class")


def test_hash_split_shares_and_copies(spark):
    df = spark.range(20000).select((F.col("id") % 15000).alias("k"))
    out = hash_split(df, ["k"])
    c = _counts(out)
    n = 20000
    for name, share in (("test", 0.2), ("validate", 0.24), ("train", 0.56)):
        assert abs(c[name] - share * n) <= 0.01 * n + 10
    per_key = out.groupBy("k").agg(F.countDistinct("split").alias("d"))
    assert per_key.where("d > 1").count() == 0


def test_take_sample_is_repeatable_subset(spark):
    df = spark.range(1000).select((F.col("id") * 31).alias("k"), (F.col("id") % 7).alias("v"))
    a = sorted(map(tuple, take_sample(df, ["k"], 50).collect()))
    b = sorted(map(tuple, take_sample(df.repartition(9), ["k"], 50).collect()))
    assert a == b and len(a) == 50
    all_rows = set(map(tuple, df.collect()))
    assert set(a) <= all_rows
    # Not the first keys in storage order.
    assert a != sorted(map(tuple, df.limit(50).collect()))
    assert take_sample(df, ["k"], 5000).count() == 1000


def test_assignment_does_not_depend_on_bucketing(spark):
    # Ranks come from the hash order alone, so any bucket and sub-bucket
    # resolution must give the same rows in each split.
    rows = [(7, "hot")] * 300 + [(i, f"v{i % 11}") for i in range(1000, 1700)]
    df = spark.createDataFrame(rows, "k long, v string")
    ref_rows = sorted(map(tuple, exact_split(df, ["k"], (0.2, 0.3), bucket_bits=14).collect()))
    for bits, sub in ((1, 1), (2, 3), (6, 12)):
        got = rank_split(df, ["k"], ("test", "validate", "train"), lambda n, _t: sequential_sizes(n, (0.2, 0.3)), bucket_bits=bits, sub_bits=sub)
        assert sorted(map(tuple, got.collect())) == ref_rows


def test_adaptive_sub_buckets_match(spark):
    df = spark.range(3000).select((F.col("id") * 48271).alias("k"))
    auto = sorted(map(tuple, rank_split(df, ["k"], ("test", "train"), lambda n, _t: sequential_sizes(n, (0.3,)), bucket_bits=1).collect()))
    fixed = sorted(map(tuple, rank_split(df, ["k"], ("test", "train"), lambda n, _t: sequential_sizes(n, (0.3,)), bucket_bits=1, sub_bits=5).collect()))
    assert auto == fixed
