"""Phrases, conversation trees and edit fingerprints against plain Python versions."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tabulus.llm import conversation_tree, edit_fingerprints, phrases
from tabulus.llm.conversation_tree import conversation_tree as tree

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def run_counts(rows, most):
    """Plain counts of every run of words, per language."""
    runs, words = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, most + 1):
                runs.update((lang or "und", " ".join(found[k : k + size])) for k in range(len(found) - size + 1))
    return runs, words


def phrase_rows():
    rng = random.Random(5)
    common = [f"w{k}" for k in range(40)] + ["É", "été", " x"]
    rows = [(rng.choice(["a", "b", None]), " ".join(rng.choices(common, k=30)) + rng.choice([".", "\n", ""])) for _ in range(300)]
    rows += [("a", "New York City, New York"), ("a", "new\tyork  city!")] * 12
    return rows + [("a", None), ("b", ""), (None, " \t\n"), ("c", "one"), ("a", "tail " * 20_000)]


def test_frequent_phrases_match_plain_counts(spark, monkeypatch):
    rows = phrase_rows()
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 5000)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string")
    runs, words = run_counts(rows, 3)
    want = {k: n for k, n in runs.items() if n >= 10} | {(lang, ""): n for lang, n in words.items()}
    assert {(r.lang, r.phrase): r.n for r in phrases.frequent_phrases(df).collect()} == want


def test_collocations_keep_the_phrase_that_holds_the_others(spark):
    df = spark.createDataFrame(phrase_rows(), "lang string, text string")
    got = {r.phrase: r for r in phrases.collocations(df).where("lang = 'a'").collect()}
    assert "new york city" in got and "york city" not in got
    assert "new york" not in got, "24 of 36 occurrences lie inside the longer phrase"
    row = got["new york city"]
    assert (row.a, row.l, row.r, row.score) == (24, 36, 24, 666_666)
    assert sorted(r["rank"] for r in got.values()) == list(range(1, len(got) + 1))
    assert phrases.collocations(df.limit(0)).count() == 0


def test_summaries_keep_every_frequent_value():
    rng = np.random.default_rng(2)
    values = np.concatenate([np.repeat(np.arange(50, dtype=np.uint32), 20), rng.integers(1000, 1 << 31, 20_000, dtype=np.uint32)])
    rng.shuffle(values)
    summary = phrases.Summary(len(values) // 20 + 1)
    for part in np.array_split(values, 40):
        summary.add(*np.unique(part, return_counts=True))
    kept = summary.survivors(20)
    assert set(range(50)) <= set(kept.tolist()) and len(summary.keys) <= summary.capacity
    assert summary.taken < 20


def test_summaries_hold_the_hashes_once(monkeypatch):
    monkeypatch.setattr(phrases, "HELD_RUNS", 1 << 20)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 1 << 16)
    rng = np.random.default_rng(3)
    texts = [" ".join(map(str, rng.integers(0, 1 << 40, 5000))) for _ in range(80)]
    batches = [pa.RecordBatch.from_arrays([pa.array(["a"]), pa.array([t])], ["lang", "text"]) for t in texts]
    run, mass = phrases._summary_rows(3, 6), 0
    list(run(iter(batches[:1])))
    tracemalloc.start()
    for rows in run(iter(batches)):
        mass += sum(filter(None, rows.column(1).to_pylist()))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert mass == 80 * (5000 + 4999 + 4998)
    assert most < 2 * 8 * phrases.HELD_RUNS


def test_phrases_seen_often_are_held_when_space_runs_out(monkeypatch):
    monkeypatch.setattr(phrases, "HELD_PHRASES", 400)
    rng = random.Random(6)
    texts = [("a", f"often seen {rng.random()} {rng.random()}") for _ in range(500)]
    batches = [pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([t])], ["lang", "text"]) for lang, t in texts]
    every = SimpleNamespace(value=zlib.compress(b"\xff" * (1 << (phrases.TABLE_BITS - 3))))
    rows = [r for b in phrases._phrase_counts(3, every)(iter(batches)) for r in b.to_pylist()]
    got = Counter()
    for r in rows:
        got[r["lang"], r["phrase"]] += r["n"]
    runs, words = run_counts(texts, 3)
    assert got == runs + Counter({(lang, ""): n for lang, n in words.items()})
    assert sum(r["phrase"] == "often seen" for r in rows) == 1


def plain_tree(turns, ids=()):
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: () for c in ids} | {c: tuple(t[2:] for t in sorted(v)) for c, v in said.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[talks[conv][:depth]].append(conv)
        ends[talks[conv]].append(conv)
    children, leaves, saved = Counter(k[:-1] for k in members if k), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(
        (m[0], len(k), members[k[:-1]][0] if k else None, len(m), children[k], leaves[k], saved[k], hashlib.sha256(",".join(map(str, ends[k])).encode()).hexdigest())
        for k, m in members.items()
    )


def chat_rows():
    """Made-up chat turns: shared beginnings, copies, one very long conversation."""
    rng = random.Random(4)
    rows = []
    for conv in range(120):
        for turn in range(rng.randrange(1, 7)):
            rows.append((conv * 7, turn, "user" if turn % 2 == 0 else "assistant", f"line é {rng.randrange(2)}"))
    rows += [(5000, t, "user", f"step {t % 3}") for t in range(700)] + [(5001, t, "user", f"step {t % 3}") for t in range(650)]
    return rows + [(9001, None, None, None), (9001, 0, "user", ""), (9002, 3, "user", "line é 1"), (None, 0, "user", "lost")]


@pytest.mark.parametrize("walked", [20_000, 600])
def test_tree_matches_a_plain_one(spark, monkeypatch, walked):
    monkeypatch.setattr(conversation_tree, "WALKED", walked)
    rows = chat_rows()
    df = spark.createDataFrame([(*r, 0, 1) for r in rows], "conv_id long, turn int, role string, text string, id long, depth int")
    quiet = spark.createDataFrame([(3,), (5000,), (None,)], "conv_id long")
    assert sorted(map(tuple, tree(df.repartition(5), quiet).collect())) == plain_tree(rows, [3])


def test_tree_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert tree(none).count() == 0
    only = tree(none, spark.createDataFrame([(4,), (11,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(4, 0, None, 2, 0, 1, 0)]
    assert only[0].ends_sha256 == hashlib.sha256(b"4,11").hexdigest()


def prose(seed, n):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(400)]
    return " ".join(rng.choices(words, k=n))


def alike(a, b):
    x, y = (np.frombuffer(p, np.uint8) for p in edit_fingerprints.fingerprints([a, b]))
    return (x == y).mean()


def test_fingerprints_follow_edits():
    texts = [prose(k, 300) for k in range(12)]
    assert np.mean([alike(t, t[:500] + "x" + t[500:]) for t in texts]) > 0.9
    assert 0.4 < np.mean([alike(t, t[: len(t) // 2] + u[: len(t) // 2]) for t, u in zip(texts, texts[1:])]) < 0.6
    assert max(alike(t, u) for t, u in zip(texts, texts[1:])) < 0.1
    assert alike("", None) == 1 and alike("", "a") == 0 and alike("é😀", "é😀") == 1


def test_a_fingerprint_does_not_depend_on_its_neighbours():
    texts = ["", None, "a", prose(1, 20_000), prose(2, 5), prose(3, 700)]
    assert edit_fingerprints.fingerprints(texts) == [edit_fingerprints.fingerprints([t])[0] for t in texts]


def test_edit_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(edit_fingerprints, "BLOCK", 7)
    rng = np.random.default_rng(8)
    prints, chain = {}, rng.integers(1, 256, 128, dtype=np.uint8)
    for k in range(8):
        # Neighbours in the chain are alike, its ends are not.
        chain = chain.copy()
        chain[rng.integers(0, 128, 20)] = rng.integers(1, 256, 20, dtype=np.uint8)
        prints[int(rng.integers(0, 1 << 40))] = chain
    prints |= {k: rng.integers(1, 256, 128, dtype=np.uint8) for k in range(30)}
    prints |= {100 + k: prints[3] for k in range(20)}
    ids, slots = list(prints), np.array(list(prints.values()))
    label = {k: k for k in ids}
    for _ in ids:
        for a, row in zip(ids, slots):
            near = [ids[j] for j in np.flatnonzero((slots == row).mean(axis=1) >= 0.8)]
            low = min(label[k] for k in near)
            label.update({k: low for k in near})
    df = spark.createDataFrame([(k, bytearray(v.tobytes())) for k, v in prints.items()], "doc_id long, fingerprint binary")
    got = {r.doc_id: r.group_id for r in edit_fingerprints.edit_groups(df.union(df.limit(5))).collect()}
    assert got == label
    assert edit_fingerprints.edit_groups(df.limit(0)).count() == 0
