"""Shared beginnings of conversations as a tree, measured by an Euler tour.

Every distinct beginning of a conversation is a node.  A tour of the tree
enters and leaves each node once; the arcs form one linked list, in which
everything below a node lies between its two arcs.  The list is ranked with a
few joins however deep the tree is, and sums over whole subtrees are then
differences of running sums along the tour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulus.functions.columns import ref
from tabulus.operators.ranking import row_number_within
from tabulus.session import shared_dir

BLOCK = 10_000
STOP_EVERY = 16
WALKED = 20_000
IDS_PER_CHUNK = 50_000

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
NODE = ["depth", "k1", "k2"]


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _walk(batches: Iterator[pd.DataFrame], state: tuple | None):
    """Rows with ``depth`` and running keys within their conversation.

    ``state`` is ``(conversation, turns, sum 1, sum 2)`` so far.  A key is the sum
    of turn hashes times powers of an odd number, so parts of a conversation
    can be added up.
    """
    for pdf in batches:
        if not len(pdf):
            continue
        ids = pdf["conv"].to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(ids[1:] != ids[:-1]) + 1])
        group = np.repeat(np.arange(len(starts)), np.diff([*starts, len(ids)]))
        place = np.arange(len(ids)) - starts[group]
        factor, turns, sums = np.ones(len(starts), np.uint64), np.zeros(len(starts), np.int64), (0, 0)
        if state is not None and state[0] == ids[0]:
            turns[0], factor[0], sums = state[1], pow(_BASE, state[1], _MASK + 1), state[2:]
        powers = _powers(int(place.max()) + 1)[place] * factor[group]
        out = {"conv": ids, "depth": place + turns[group] + 1, "bytes": pdf["bytes"].to_numpy()}
        for name, before, total in (("k1", "p1", sums[0]), ("k2", "p2", sums[1])):
            running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(pdf[name].to_numpy().view(np.uint64) * powers, dtype=np.uint64)])
            base = running[starts]
            base[0] -= np.uint64(total)
            out[before] = (running[:-1] - base[group]).view(np.int64)
            out[name] = (running[1:] - base[group]).view(np.int64)
        last = pd.DataFrame(out)
        state = (ids[-1], int(last.depth.iloc[-1]), int(last.k1.iloc[-1]) & _MASK, int(last.k2.iloc[-1]) & _MASK)
        yield last, state


def _slice_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The last conversation of this slice, and whether it is the only one."""
    first = end = None
    for rows, state in _walk(batches, None):
        first, end = rows.conv.iloc[0] if first is None else first, state
    if end is not None:
        conv, turns, s1, s2 = end
        yield pd.DataFrame({"slice": [TaskContext.get().partitionId()], "conv": [conv], "only": [bool(first == conv)], "turns": [turns], "s1": [str(s1)], "s2": [str(s2)]})


def carried(ends: list[tuple]) -> dict[int, tuple]:
    """What each slice's first conversation has had in earlier slices."""
    out, state = {}, None
    for at, conv, only, turns, s1, s2 in sorted(ends):
        out[at] = state
        sums = [int(s1), int(s2)]
        if only and state is not None and state[0] == conv:
            shift = pow(_BASE, state[1], _MASK + 1)
            sums = [(old + shift * new) & _MASK for old, new in zip(state[2:], sums)]
            turns += state[1]
        state = (conv, turns, *sums)
    return out


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: its depth and the keys of the beginnings with and without it.

    Turns are sorted by conversation into slices, so a long conversation spreads
    over many tasks; one row per slice tells the next slice how it began.
    """
    kind = turns.schema["conv"].dataType.simpleString()
    order = ["conv", "turn", "k1", "k2"]
    rows = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "k1", "k2", "bytes").checkpoint()
    ends = rows.mapInPandas(_slice_ends, f"slice int, conv {kind}, only boolean, turns long, s1 string, s2 string").collect()
    before = carried([tuple(e) for e in ends])

    def run(batches):
        for out, _ in _walk(batches, before.get(TaskContext.get().partitionId())):
            yield out[["conv", "depth", "k1", "k2", "p1", "p2", "bytes"]]

    return rows.mapInPandas(run, f"conv {kind}, depth long, k1 long, k2 long, p1 long, p2 long, bytes long")


def _list_walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distances to the end of a short list, from its first arc on."""
    follow = {arc: (after, hops) for pdf in batches for arc, after, hops in pdf[["arc", "next", "hops"]].itertuples(index=False)}
    at = next(iter(set(follow) - {after for after, _ in follow.values()}), None)
    arcs, gone, total = [], [], 0
    while at in follow:
        arcs.append(at)
        gone.append(total)
        at, hops = follow[at]
        total += hops
    yield pd.DataFrame({"arc": arcs, "to_end": [total - g for g in gone]})


def list_ranks(links: DataFrame, level: int = 0) -> DataFrame:
    """``(arc, to_end)`` of a linked list ``(arc, next, hops)`` whose last ``next`` is -1.

    One arc in ``STOP_EVERY``, picked by hash, is a stop.  Every arc doubles its
    reach until it meets a stop, the short list of stops is ranked the same
    way, and the results are passed back.  A list of at most ``WALKED`` arcs is
    walked in one task.
    """
    links = links.checkpoint()
    if links.count() <= WALKED:
        return links.repartition(1).mapInPandas(_list_walk, "arc long, to_end long").checkpoint()

    def stops(arc: str):
        return F.pmod(F.xxhash64(F.lit(level), arc), F.lit(STOP_EVERY)) == 0

    settled = (F.col("next") == -1) | stops("next")
    open_arcs, done = links.where(~settled), [links.where(settled)]
    reach = links
    while not open_arcs.isEmpty():
        # Only arcs that are no stop are looked up.
        ahead = reach.where(~stops("arc")).select(F.col("arc").alias("next"), F.col("next").alias("then"), F.col("hops").alias("more"))
        moved = open_arcs.join(ahead, "next").select("arc", F.col("then").alias("next"), (F.col("hops") + F.col("more")).alias("hops")).checkpoint()
        done.append(moved.where(settled))
        open_arcs = moved.where(~settled)
        reach = open_arcs
        for part in done:
            reach = reach.union(part)
    reached = done[0]
    for part in done[1:]:
        reached = reached.union(part)
    ranked = list_ranks(reached.where(stops("arc")), level + 1)
    rest = reached.where(~stops("arc")).join(ranked.select(F.col("arc").alias("next"), "to_end"), "next", "left")
    return ranked.union(rest.select("arc", (F.coalesce("to_end", F.lit(0)) + F.col("hops")).alias("to_end"))).checkpoint()


def _id_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted ids of each node as pieces of comma-joined text."""
    at, number = TaskContext.get().partitionId(), 0
    for pdf in batches:
        out = []
        for key, ids in pdf.groupby(NODE, sort=False)["conv"]:
            for k in range(0, len(ids), IDS_PER_CHUNK):
                number += 1
                out.append((*key, at, number, ",".join(map(str, ids.iloc[k : k + IDS_PER_CHUNK]))))
        yield pd.DataFrame(out, columns=[*NODE, "slice", "number", "ids"])


def _id_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over each node's pieces in order; one piece is held at a time."""
    key, state = None, None
    for pdf in batches:
        out = []
        for *now, ids in pdf[[*NODE, "ids"]].itertuples(index=False):
            if now == key:
                state.update(b"," + ids.encode())
                continue
            if key is not None:
                out.append((*key, state.hexdigest()))
            key, state = now, hashlib.sha256(ids.encode())
        yield pd.DataFrame(out, columns=[*NODE, "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(*key, state.hexdigest())], columns=[*NODE, "ends_sha256"])


def _end_hashes(ends: DataFrame) -> DataFrame:
    kind = ", ".join(f"{c} long" for c in NODE)
    chunks = (
        ends.repartitionByRange(*NODE, "conv")
        .sortWithinPartitions(*NODE, "conv")
        .mapInPandas(_id_chunks, f"{kind}, slice int, number int, ids string")
    )
    hashed = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "slice", "number")
    return hashed.mapInPandas(_id_hashes, f"{kind}, ends_sha256 string")


def _subtree_sums(tour: DataFrame) -> DataFrame:
    """``(id, n_leaves, saved_tokens)`` from ``tour (arc, to_end, leaf, saved)``.

    Running sums go from the end of the tour; what a node's subtree holds is the
    sum at its first arc less the sum at its last.
    """
    block = F.floor(F.col("to_end") / BLOCK)
    inside = Window.partitionBy("block").orderBy("to_end")
    tour = tour.withColumn("block", block)
    totals = tour.groupBy("block").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("tokens"))
    # One row per block of the tour.
    later = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(c) for c in ("leaves", "tokens")])
    running = tour.select("arc", "block", F.sum("leaf").over(inside).alias("leaf"), F.sum("saved").over(inside).alias("saved")).join(offsets, "block")
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    return running.groupBy(F.shiftright("arc", 1).alias("id")).agg(
        F.sum(sign * (F.col("leaf") + F.col("leaves"))).alias("n_leaves"),
        F.sum(sign * (F.col("saved") + F.col("tokens"))).alias("saved_tokens"),
    )


def conversation_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct beginning (role and text of the first ``depth`` turns).

    Columns: ``conv_id`` (smallest conversation that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_tokens`` of the subtree, and ``ends_sha256`` over the conversations
    that end there.  A node saves the bytes of its last text once for every
    conversation but the first.  The root, depth 0, holds all conversations.

    NULL roles and texts read as empty; a NULL turn comes first; equal turns of
    one conversation follow a hash of their content.  Rows without a
    conversation id belong to none and are left out.  ``conversations`` may list
    ids without turns.  Without any conversation there are no nodes.
    """
    shared_dir(turns.sparkSession)
    said = [F.coalesce(ref(c), F.lit("")) for c in (role_col, text_col)]
    rows = turns.where(ref(conv_col).isNotNull()).select(
        ref(conv_col).alias("conv"), ref(turn_col).alias("turn"), F.xxhash64(*said).alias("k1"),
        F.xxhash64(F.lit(1), *said).alias("k2"), F.octet_length(said[1]).cast("long").alias("bytes"),
    )
    prefixes = _prefixes(rows).checkpoint()
    ids = prefixes.where("depth = 1").select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where(ref(conv_col).isNotNull()).select(ref(conv_col))).distinct()
    zero = F.lit(0).cast("long")
    tops = ids.select("conv", *[zero.alias(c) for c in ("depth", "k1", "k2", "p1", "p2", "bytes")])
    members = prefixes.unionByName(tops)
    nodes = members.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), *[F.first(c).alias(c) for c in ("p1", "p2", "bytes")]
    )
    nodes = nodes.withColumn("id", F.monotonically_increasing_id()).checkpoint()

    # Siblings are numbered, so that a node meets its children in blocks.
    above = ["depth", "p1", "p2"]
    below = row_number_within(nodes.where("depth > 0"), above, [F.col("conv")], "sibling").checkpoint()
    counts = below.groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count("*").alias("n_children"))
    parents = nodes.join(counts, NODE, "left").withColumn("n_children", F.coalesce("n_children", zero)).checkpoint()
    blocks = F.explode(F.sequence(zero, F.floor((F.col("n_children") - 1) / BLOCK))).alias("block")
    lookup = parents.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("id").alias("parent"), F.col("conv").alias("parent_conv_id"), blocks
    )
    placed = below.withColumn("block", F.floor((F.col("sibling") - 1) / BLOCK)).join(lookup, [*above, "block"])
    placed = placed.select("id", "parent", "parent_conv_id", F.col("sibling").cast("long").alias("sibling")).checkpoint()

    # An arc leads to the node with a given parent and number, or else to ``other``.
    end = F.lit(-1).cast("long")
    enter = parents.select((F.col("id") * 2).alias("arc"), F.col("id").alias("parent"), F.lit(1).cast("long").alias("sibling"), (F.col("id") * 2 + 1).alias("other"))
    leave = placed.select((F.col("id") * 2 + 1).alias("arc"), "parent", (F.col("sibling") + 1).alias("sibling"), (F.col("parent") * 2 + 1).alias("other"))
    top = parents.where("depth = 0").select((F.col("id") * 2 + 1).alias("arc"), end.alias("parent"), zero.alias("sibling"), end.alias("other"))
    found = placed.select("parent", "sibling", (F.col("id") * 2).alias("to"))
    links = enter.union(leave).union(top).join(found, ["parent", "sibling"], "left")
    ranked = list_ranks(links.select("arc", F.coalesce("to", "other").alias("next"), F.lit(1).cast("long").alias("hops")))

    weights = parents.select(
        (F.col("id") * 2).alias("arc"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")
    )
    tour = ranked.join(weights, "arc", "left").select("arc", "to_end", F.coalesce("leaf", zero).alias("leaf"), F.coalesce("saved", zero).alias("saved"))
    ends = members.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("last")).select("last.*", "conv")
    return (
        parents.join(placed.select("id", "parent_conv_id"), "id", "left")
        .join(_subtree_sums(tour), "id")
        .join(_end_hashes(ends), NODE, "left")
        .select(
            F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
