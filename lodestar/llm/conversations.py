"""A prefix tree of conversations: which of them begin alike, how far, and what that saves.

A node stands for a distinct beginning: the first d turns of one or more conversations.

1. Conversations are cut into blocks of BLOCK_TURNS turns and grouped by successive
   block digests. A block whose beginning has no other continuation is a chain of
   nodes with the same members.
2. Only where several blocks follow one beginning are their single turns compared,
   once for each distinct block, to find the turn at which they part.

A beginning's digest is the sum of hashes of its turns with their places. Sums over
blocks add up, so the digests of a very long conversation need no single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.ordering import blocked_running_sum, global_position
from lodestar.session import shared_dir

BLOCK_TURNS = 8
CHUNK_IDS = 1 << 16  # conversation ids written into one text before it is hashed
DIGEST = "decimal(38,0)"


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``at`` (from 0), ``digest`` and ``chars`` of every turn.

    Turns are ordered by ``turn``, null first; equal ones by what they say. A null role or text is
    empty. Rows without a ``conv_id`` are left out, repeated rows are turns of their own.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn"), F.length(text).alias("chars"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"))
    placed = global_position(turns, ["conv_id", F.col("turn").asc_nulls_first(), "digest"], out="place")
    starts = placed.groupBy("conv_id").agg(F.min("place").alias("start"))
    return placed.join(starts, "conv_id").select("conv_id", (F.col("place") - F.col("start")).alias("at"), "digest", "chars")


def turn_hash() -> Column:
    """92 bits that stand for a turn at its place; small enough that a billion of them add up exactly."""
    mixed = F.md5(F.concat_ws(":", "at", "digest"))
    high, low = (F.conv(F.substring(mixed, a, n), 16, 10).cast("decimal(19,0)") for a, n in ((1, 15), (16, 8)))
    return (high * F.lit(1 << 32).cast("decimal(10,0)") + low).cast("decimal(28,0)")


def cut_blocks(turns: DataFrame) -> DataFrame:
    """Rows ``conv_id``, ``block``, ``turns``, ``total`` and ``start``, the digest of all turns before the block."""
    turn = F.struct("at", turn_hash().alias("hash"), "chars")
    blocks = (turns.select("conv_id", F.floor(F.col("at") / BLOCK_TURNS).alias("block"), turn.alias("turn"))
              .groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("turn")).alias("turns"),
                                               F.sum("turn.hash").cast(DIGEST).alias("total")))
    summed = blocked_running_sum(blocks, ["conv_id"], "block", "total", "through")
    return summed.withColumn("start", (F.col("through") - F.col("total")).cast(DIGEST)).drop("through")


def join_beginnings(blocks: DataFrame, sums: list[str]) -> DataFrame:
    """One row for every beginning of one turn or more, with its members' count, smallest id and ``sums``.

    ``node`` is its digest, ``parent`` that of one turn less, ``chars`` the length of its last text.
    """
    totals = [F.sum(c).alias(c) for c in sums]
    distinct = blocks.groupBy("start", "total").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns"), *totals)
    ways = distinct.groupBy("start").agg((F.count("*") > 1).alias("parts"))

    def upto(k: Column) -> Column:
        return F.aggregate(F.slice("turns", 1, k), F.col("start"), lambda a, t: (a + t["hash"]).cast(DIGEST))

    nodes = distinct.join(ways, "start").select(
        "start", "turns", "parts", "n_convs", "conv_id", *sums,
        F.explode(F.sequence(F.lit(1), F.size("turns"))).alias("k")).select(
        upto(F.col("k")).alias("node"), upto(F.col("k") - 1).alias("parent"), "parts", "n_convs", "conv_id", *sums,
        (F.element_at("turns", F.col("k"))["at"] + 1).alias("depth"), F.element_at("turns", F.col("k"))["chars"].alias("chars"))
    joined = nodes.where("parts").groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("parent", "depth", "chars")],
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), *totals)
    return joined.unionByName(nodes.where("not parts").drop("parts"))


def hash_members(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` of the sorted, comma-joined ids of the conversations that end there.

    Ids are written out in chunks by many tasks. Only the hash itself, which can't be split,
    runs over a node's chunks in order, and it keeps none of them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": h} for n, h in done], schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])
    ids = F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")))
    chunks = (ends.groupBy(F.col("node").cast("string").alias("node"), F.floor(F.col("conv_id") / CHUNK_IDS).alias("chunk"))
              .agg(ids.alias("ids")))
    return (chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
            .mapInArrow(digest, "node string, ends_sha256 string")
            .select(F.col("node").cast(DIGEST), "ends_sha256"))


def prefix_tree(turns: DataFrame, members: DataFrame) -> DataFrame:
    """The tree of numbered ``turns``, as ``number_turns`` gives them; ``members`` lists every ``conv_id``, turnless ones too.

    Each node belongs to the smallest conversation that begins with it. A subtree's sum is what the nodes
    of all its members add up to, less what its own conversation has above it, so it takes two
    passes over the blocks whatever the tree's depth.
    """
    shared_dir(turns.sparkSession)
    members = members.select("conv_id").distinct()
    blocks = cut_blocks(turns).checkpoint()
    zero = F.lit(0).cast(DIGEST)
    everyone = members.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = everyone.select(zero.alias("node"), F.lit(None).cast(DIGEST).alias("parent"), F.lit(0).cast("long").alias("depth"),
                           F.lit(0).alias("chars"), "n_convs", "conv_id")
    nodes = join_beginnings(blocks, []).unionByName(root)
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")).checkpoint()

    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved_tokens"),
                                         F.sum((F.col("n_children") == 0).cast("long")).alias("n_leaves"))
    below = ["saved_tokens", "n_leaves"]
    sums = join_beginnings(blocks.join(owned, "conv_id"), below).select("node", *below).union(
        owned.agg(*map(F.sum, below)).select(zero, "*"))
    above = blocked_running_sum(nodes, ["conv_id"], "depth", "saved", "through")
    ends = members.join(blocks.groupBy("conv_id").agg(F.sum("total").alias("node")), "conv_id", "left").select(
        "conv_id", F.coalesce("node", zero).cast(DIGEST).alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (above.join(sums, "node").join(hash_members(ends), "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("saved_tokens") - F.col("through") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per node: ``conv_id`` (its smallest member), ``depth`` (turns), ``parent_conv_id`` (null for the
    root, which has no turns), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree),
    ``saved_tokens`` (characters that a cache of shared beginnings saves in its subtree) and ``ends_sha256``, the SHA-256
    of the ids of the members that end there, ascending and comma-joined. An empty table has no nodes; other
    columns are ignored. See ``number_turns`` for null, tied and repeated turns.
    """
    return prefix_tree(number_turns(conversations), conversations.where("conv_id is not null"))
