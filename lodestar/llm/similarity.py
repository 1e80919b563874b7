"""Documents whose sets of five-word shingles overlap by three quarters or more.

The join is a sparse matrix product of documents by shingles, in blocks:

1. Equal sets become one. Blocks of half the shingle axis count how many of a
   set's shingles occur in any other set. If more than a quarter of the whole
   set occurs nowhere else, it has no partner.
2. The rest are grouped so that any two sets that could link are in one
   group: such sets share one of their rarest shingles. Groups of many blocks
   are cut again where a third of all shingles rules links out.
3. Each group's product adds up overlaps. Pairs below the bound that
   their sizes set are dropped. Large groups are multiplied in pairs of blocks.

Shingles are 64-bit hashes. Only one row for each set leaves a product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.words import WordHashes, by_bytes, shingle_hashes, text_bytes
from lodestar.session import shared_dir

WIDTH = 5
PERCENT = 75
BLOCK_SHINGLES = 4_000_000  # in one block of the shingle axis
BATCH_BYTES = 16 << 20  # of text whose equal shingles are counted together
BLOCK_SETS = 1_500  # multiplied at once
CUT_BLOCKS = 4  # groups of no more blocks are multiplied as they are
MOST_SEEN = 0xFFFF  # more frequent shingles count as equally frequent
FILTER_BITS = 26  # of the bitmap of rows whose texts are needed again: a fixed size
COUNTED_BELOW = 2**63  # shingles that partners are looked for by: half of each set
PART_BELOW = 2**64 // 3  # shingles that large groups are cut by: a third of each set
NOBODY = 0xFFFF


def shingle_set(text: bytes, known: WordHashes) -> np.ndarray:
    """Sorted distinct shingles; a text of fewer than WIDTH words is one shingle, an empty one has none."""
    words = known.of(text.lower().split())
    return np.unique(shingle_hashes(words, min(WIDTH, len(words)))) if len(words) else words


def short_key(digest: bytes) -> int:
    """The part of a digest that stands for its set while shingles are counted."""
    return int.from_bytes(digest[:8], "little", signed=True)


def text_hash() -> Column:
    """Tells the texts of rows with one doc_id apart."""
    return F.xxhash64("text")


def digest_sets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text_hash`` with the size of each document's set, its 128-bit digest and short key."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in by_bytes(batches):
            sets = [shingle_set(text, known) for text in text_bytes(batch)]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(list(map(len, sets)), pa.int64()), pa.array(digests),
                 pa.array(list(map(short_key, digests)), pa.int64())],
                ["doc_id", "text_hash", "n_shingles", "digest", "key"])

    return documents.select(F.col("doc_id").cast("long"), text_hash().alias("text_hash"), "text").mapInArrow(
        digest, "doc_id long, text_hash long, n_shingles long, digest binary, key long")


def shared_counts(documents: DataFrame, blocks: int) -> DataFrame:
    """``key`` of each set and how many of its shingles may occur elsewhere.

    Only half of the shingle axis is counted, since a set without a partner mostly shows there;
    the other half may all occur elsewhere.

    A batch's equal shingles are counted on the spot, so a frequent one travels once a batch,
    and the counts of all blocks return to the batch in which they originate. Shingles that are
    compared by some of their bits may count too much, never too little.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        edges = (np.arange(1, blocks, dtype=object) * COUNTED_BELOW // blocks).astype(np.uint64)
        for whole in by_bytes(batches, limit=BATCH_BYTES):
            for batch in (whole.slice(at, NOBODY) for at in range(0, whole.num_rows, NOBODY)):
                sets = {short_key(xxhash.xxh3_128_digest(s.tobytes())): s
                        for s in (shingle_set(text, known) for text in text_bytes(batch)) if len(s)}
                if not sets:
                    continue
                keys = np.fromiter(sets, np.int64, len(sets))
                counted = [s[:np.searchsorted(s, np.uint64(COUNTED_BELOW))] for s in sets.values()]
                uncounted = [len(s) - len(c) for s, c in zip(sets.values(), counted)]
                owners = np.repeat(np.arange(len(sets), dtype=np.uint16), list(map(len, counted)))
                hashes = np.concatenate(counted)
                sets.clear()
                counted.clear()
                order = np.argsort(hashes)
                hashes, owners = hashes[order], owners[order]
                first = np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)]
                alone = first & np.concatenate([first[1:], [True]])[:len(hashes)]
                local = (np.bincount(owners[~alone], minlength=len(keys)) + uncounted).astype(np.int32)
                owners = np.where(alone, owners, NOBODY)[first].astype(np.uint16)
                hashes = hashes[first]
                cuts = [0, *np.searchsorted(hashes, edges), len(hashes)]
                origin = int(keys[0])
                rows = [(origin % blocks, origin, keys.tobytes(), b"", b"", local.tobytes())]
                for block, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = (hashes[a:b] * np.uint64(2 * blocks) >> np.uint64(32)).astype(np.uint32)
                    present, own = np.unique(owners[a:b], return_inverse=True)
                    names = keys[present[present < NOBODY]]
                    own = np.where(owners[a:b] == NOBODY, NOBODY, own).astype(np.uint16)
                    # Bytes of equal weight lie together: the high ones of sorted numbers compress well.
                    rows.append((block, origin, names.tobytes(), part.view(np.uint8).reshape(-1, 4).T.tobytes(),
                                 own.tobytes(), b""))
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*rows)],
                                                 ["block", "origin", "names", "hashes", "owners", "local"])

    def count(part: pd.DataFrame) -> pd.DataFrame:
        starts = np.cumsum([0, *(len(v) // 8 for v in part["names"])])
        total = np.zeros(starts[-1], np.int32)
        # Hash and owner share a number: one array is sorted in place. Owner 0 is nobody.
        ends = np.cumsum([0, *(len(v) // 2 for v in part["owners"])])
        both = np.empty(ends[-1], np.uint64)
        for at, a, b, packed, own, local in zip(starts, ends, ends[1:], part["hashes"], part["owners"], part["local"]):
            if local:
                total[at:at + len(local) // 4] = np.frombuffer(local, np.int32)
            own = np.frombuffer(own, np.uint16)
            both[a:b] = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32)[:, 0]
            both[a:b] <<= np.uint64(32)
            both[a:b] |= np.where(own == NOBODY, 0, own + np.uint64(at + 1)).astype(np.uint64)
        both.sort()
        same = both[1:] >> np.uint64(32) == both[:-1] >> np.uint64(32)
        shared = both[np.append(same, False) | np.insert(same, 0, False)] if len(both) else both
        shared = (shared & np.uint64(0xFFFFFFFF)).astype(np.int64)
        total += np.bincount(shared[shared > 0] - 1, minlength=len(total)).astype(np.int32)
        return pd.DataFrame({"origin": part["origin"], "names": part["names"],
                             "counts": [total[a:b].tobytes() for a, b in zip(starts, starts[1:])]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        keys, at = np.unique(np.concatenate([np.frombuffer(v, np.int64) for v in part["names"]]), return_inverse=True)
        counts = np.concatenate([np.frombuffer(v, np.int32) for v in part["counts"]])
        return pd.DataFrame({"key": keys, "shared": np.bincount(at, counts, len(keys)).astype(np.int64)})

    return (documents.select("text").mapInArrow(
        spread, "block long, origin long, names binary, hashes binary, owners binary, local binary")
        .groupBy("block").applyInPandas(count, "origin long, names binary, counts binary")
        .groupBy("origin").applyInPandas(add, "key long, shared long")
        .groupBy("key").agg(F.max("shared").alias("shared")))


def rare_shingles(sets: DataFrame) -> DataFrame:
    """``node`` and ``shingle`` for the rarest shingles of each set.

    Two sets of which three quarters overlap share one of the quarter, and one
    more, that come first in any common order; here, of frequency. Frequencies
    are counted for blocks of the shingle axis and return to the packs of sets
    that they came from, so no task holds them all.
    """
    total = sets.agg(F.coalesce(F.sum(F.length("hashes")), F.lit(0))).first()[0] // 8
    blocks = 4 * total // BLOCK_SHINGLES + 1
    edges = (np.arange(1, blocks, dtype=object) * 2**64 // blocks).astype(np.uint64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "hashes"):
            nodes, values = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[:1]), pa.array([nodes.tobytes()]),
                 pa.array([np.fromiter(map(len, values), np.int64, len(values)).tobytes()]), pa.array([b"".join(values)])],
                ["origin", "nodes", "lengths", "hashes"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "hashes"):  # the same packs as above
            hashes, seen = np.unique(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64), return_counts=True)
            cuts = [0, *np.searchsorted(hashes, edges), len(hashes)]
            seen = np.minimum(seen, MOST_SEEN).astype(np.uint16)
            # Within a block, 32 bits tell shingles apart; two that agree count as equally frequent.
            hashes = (hashes * np.uint64(blocks) >> np.uint64(32)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(blocks), pa.int64()), pa.array([batch.column(0)[0].as_py()] * blocks, pa.int64()),
                 pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]),
                 pa.array([seen[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])], ["block", "origin", "hashes", "seen"])

    def count(part: pd.DataFrame) -> pd.DataFrame:
        ends = np.cumsum([0, *(len(v) // 2 for v in part["seen"])])
        _, at = np.unique(np.frombuffer(b"".join(part["hashes"]), np.uint32), return_inverse=True)
        seen = np.bincount(at, np.frombuffer(b"".join(part["seen"]), np.uint16))
        seen = np.minimum(seen, MOST_SEEN).astype(np.uint16)[at]
        return pd.DataFrame({"block": part["block"], "origin": part["origin"],
                             "seen": [seen[a:b].tobytes() for a, b in zip(ends, ends[1:])]})

    def pick(packed: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        nodes, lengths, values = (np.frombuffer(packed[c].iloc[0], t) for c, t in (
            ("nodes", np.int64), ("lengths", np.int64), ("hashes", np.uint64)))
        sizes = lengths // 8
        _, at = np.unique(values, return_inverse=True)
        seen = np.frombuffer(b"".join(counts.sort_values("block")["seen"]), np.uint16)[at]
        owner = np.repeat(np.arange(len(nodes)), sizes)
        order = np.lexsort((values, seen, owner))
        place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first = order[place < np.repeat(sizes - -(-PERCENT * sizes // 100) + 1, sizes)]
        first = first[seen[first] > 1]
        return pd.DataFrame({"node": nodes[owner[first]], "shingle": values[first].view(np.int64)})

    rows = sets.select("node", "hashes")
    packs = rows.mapInArrow(pack, "origin long, nodes binary, lengths binary, hashes binary")
    counts = (rows.mapInArrow(deal, "block long, origin long, hashes binary, seen binary")
              .groupBy("block").applyInPandas(count, "block long, origin long, seen binary"))
    return packs.groupBy("origin").cogroup(counts.groupBy("origin")).applyInPandas(pick, "node long, shingle long")


def overlaps(hashes: list[np.ndarray], width: int = 2048) -> np.ndarray:
    """Shared shingles of all pairs of sets: the incidence matrix times its transpose.

    Columns of shingles that many of the sets have are multiplied as dense slices,
    the others entry by entry.
    """
    sets = len(hashes)
    owner = np.repeat(np.arange(sets), list(map(len, hashes)))
    values = np.concatenate(hashes)
    order = np.argsort(values, kind="stable")
    owner, values = owner[order], values[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    count = np.diff(np.append(first, len(values)))
    out = np.zeros((sets, sets), np.float32)

    rare = np.repeat((count > 1) & (count <= sets // 8), count)
    left, column = owner[rare], np.repeat(np.arange(len(count)), count)[rare]
    at = np.arange(len(left))
    for step in range(1, sets // 8):
        at = at[at + step < len(left)]
        at = at[column[at] == column[at + step]]
        if not len(at):
            break
        np.add.at(out.reshape(-1), left[at] * sets + left[at + step], 1)
    out += out.T

    often = (count > 1) & (count > sets // 8)
    column = np.repeat(np.cumsum(often) - 1, count)[np.repeat(often, count)]
    owner = owner[np.repeat(often, count)]
    for start in range(0, int(often.sum()), width):
        a, b = np.searchsorted(column, (start, start + width))
        part = np.zeros((sets, int(column[b - 1]) - start + 1), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        out += part @ part.T
    return out


def link_sets(hashes: list[np.ndarray], copies: np.ndarray, side: np.ndarray | None,
              unseen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the number of a linked set nearer to its tree's root, and its linked copies.

    With ``side``, only sets of different sides are compared. If ``unseen`` shingles of each
    set are missing from ``hashes``, sets link unless the others rule it out.
    """
    unseen = np.zeros(len(hashes), np.int64) if unseen is None else unseen
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes)) + unseen
    shared = overlaps(hashes)
    linked, links = np.zeros(shared.shape, bool), np.zeros(len(hashes), np.int64)
    for at in range(0, len(hashes), 256):  # a strip at a time, since whole matrices of wide numbers take much memory
        rows = slice(at, at + 256)
        both = shared[rows].astype(np.int64) + np.minimum(unseen[rows, None], unseen)
        linked[rows] = both * (100 + PERCENT) >= PERCENT * (sizes[rows, None] + sizes)
        if side is not None:
            linked[rows] &= side[rows, None] != side
        np.fill_diagonal(linked[rows, at:], False)
        links[rows] = linked[rows] @ copies
    del shared
    parent, seen = np.arange(len(hashes)), np.zeros(len(hashes), bool)
    for root in range(len(hashes)):
        todo = [] if seen[root] else [root]
        seen[root] = True
        while todo:
            node = todo.pop()
            near = np.flatnonzero(linked[node] & ~seen)
            parent[near], seen[near] = node, True
            todo += near.tolist()
    return parent, links


def multiply(part: pd.DataFrame) -> pd.DataFrame:
    """Links within every group of one task, or between the two blocks of a large group."""
    out = []
    for _, group in part.groupby("family"):
        if len(group) > 1:
            side = group["side"].to_numpy() if group["crossed"].iloc[0] else None
            ids = group["node"].to_numpy()
            parent, links = link_sets([np.frombuffer(v, np.uint64) for v in group["hashes"]],
                                      group["copies"].to_numpy(), side, group["unseen"].to_numpy())
            out.append(pd.DataFrame({"a": ids, "b": ids[parent], "links": links}))
    return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "links": []})


def cut_large(sets: DataFrame, rare: DataFrame, families: DataFrame) -> DataFrame:
    """``families`` without the large groups that only chance phrases hold together.

    The sets of a large group are dealt to blocks by their smallest shingle, which near copies mostly
    share. A set also visits the blocks where another set has one of its ``rare`` shingles, and no others.
    Only a part of each set travels. What it doesn't rule out holds the new groups together.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    large = families.join(sizes.where(F.col("blocks") > CUT_BLOCKS), "family")
    cells = (sets.select("node", F.substring("hashes", 1, 8).alias("least")).join(large, "node")
             .select("node", "family", F.pmod(F.xxhash64("least"), "blocks").alias("cell")).checkpoint())
    if cells.isEmpty():
        return families
    parts = cells.groupBy("family", "cell").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("parts"))
    home = cells.join(parts, ["family", "cell"]).select(
        "node", F.xxhash64("family", "cell", F.pmod(F.xxhash64("node"), "parts")).alias("home")).checkpoint()
    seen = rare.join(home, "node")
    there = seen.select("shingle", F.col("home").alias("other")).distinct()
    visits = seen.join(there, "shingle").select("node", "home", "other").union(home.select("node", "home", "home")).distinct()

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [np.frombuffer(v, np.uint64) for v in batch.column(1).to_pylist()]
            part = [v[:np.searchsorted(v, np.uint64(PART_BELOW))] for v in whole]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.tobytes() for v in part], pa.binary()),
                 pa.array([len(v) - len(p) for v, p in zip(whole, part)], pa.int64())], ["node", "hashes", "unseen"])

    placed = (sets.select("node", "hashes").mapInArrow(shorten, "node long, hashes binary, unseen long")
              .join(visits, "node").select(
                  "node", "hashes", "unseen", F.lit(1).cast("long").alias("copies"), F.col("home").alias("side"),
                  F.lit(0).alias("family"), F.least("home", "other").alias("low"), F.greatest("home", "other").alias("high"))
              .withColumn("crossed", F.col("low") != F.col("high")))
    near = placed.groupBy("low", "high").applyInPandas(multiply, "a long, b long, links long").select("a", "b")
    return families.join(large.select("node"), "node", "left_anti").select("node", "family").union(
        connected_components(near).select("node", "component")).checkpoint()


def link_groups(sets: DataFrame, families: DataFrame, count: int) -> DataFrame:
    """Rows ``a``, ``b``, ``links`` of all sets in ``families``: a spanning forest with link counts."""
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    side = F.pmod(F.xxhash64("node"), "blocks")
    alone = F.array(F.struct(F.pmod(F.xxhash64("family"), F.lit(count // BLOCK_SETS + 1)).alias("task"),
                             F.lit(-1).cast("long").alias("low"), F.lit(-1).cast("long").alias("high")))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: F.struct(
        F.col("family").alias("task"), F.least(k, "side").alias("low"), F.greatest(k, "side").alias("high")))
    placed = (sets.join(families.join(sizes, "family"), "node").withColumn("side", side)
              .select("node", "hashes", "copies", "family", "side",
                      F.explode(F.when(F.col("blocks") == 1, alone).otherwise(pairs)).alias("at"))
              .select("*", "at.*", F.lit(0).cast("long").alias("unseen"))
              .withColumn("crossed", F.col("low") != F.col("high")).drop("at"))
    return placed.groupBy("task", "low", "high").applyInPandas(multiply, "a long, b long, links long")


def texts_of(documents: DataFrame, rows: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``text`` of all documents in ``rows``, and of few others.

    Other texts are left out by a bitmap of the hashed keys, before any text is shuffled.
    """
    slot = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(1 << FILTER_BITS)) + 1
    pages = (rows.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bitmap = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for page in pages:
        bits = np.frombuffer(page["bits"], np.uint8)
        bitmap[(page["page"] - 1) * len(bits):page["page"] * len(bits)] = bits
    shared = documents.sparkSession.sparkContext.broadcast(bitmap)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(3).to_numpy() - 1
            yield batch.select([0, 1, 2]).filter(pa.array((shared.value[at >> 3] >> (at & 7) & 1).astype(bool)))

    return (documents.select(F.col("doc_id").cast("long"), text_hash().alias("text_hash"), "text")
            .select("*", slot.alias("slot")).mapInArrow(pick, "doc_id long, text_hash long, text string"))


def compare_documents(documents: DataFrame) -> DataFrame:
    """The columns of ``similar_documents``, with ``text_hash`` and ``first`` of every row.

    ``first`` is false for all rows of a component but those of its smallest doc_id
    and, if that has several texts, of one of them. Rows without a doc_id are first.
    """
    shared_dir(documents.sparkSession)
    digests = digest_sets(documents).checkpoint()
    # Each distinct set is a node with a number of its own, since a doc_id can stand for several texts.
    classes = (digests.where("n_shingles > 0 and doc_id is not null").groupBy("digest", "key")
               .agg(F.min(F.struct("doc_id", "text_hash")).alias("least"), F.first("n_shingles").alias("n_shingles"),
                    F.count("*").alias("copies"))
               .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    total = digests.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    shared = shared_counts(documents, total // 2 // BLOCK_SHINGLES + 1)
    likely = (classes.join(shared, "key").where(100 * F.col("shared") >= PERCENT * F.col("n_shingles"))
              .select("least.*", "node", "digest", "copies").checkpoint())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in by_bytes(batches):
            sets = [shingle_set(text, known).tobytes() for text in text_bytes(batch)]
            right = pa.array([xxhash.xxh3_128_digest(s) == d for s, d in zip(sets, batch.column(1).to_pylist())])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sets)],
                                             ["node", "copies", "hashes"]).filter(right)

    sets = (texts_of(documents, likely).join(likely, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash", "text"])
            .select("node", "digest", "copies", "text")
            .mapInArrow(measure, "node long, copies long, hashes binary").checkpoint())
    rare = rare_shingles(sets).checkpoint()
    head = F.min("node").over(Window.partitionBy("shingle"))
    families = connected_components(rare.select(F.col("node").alias("a"), head.alias("b"))).select(
        "node", F.col("component").alias("family"))
    families = cut_large(sets, rare, families)
    links = link_groups(sets, families, sets.count()).checkpoint()
    members = connected_components(links.select("a", "b")).join(classes.select("node", "least"), "node")
    leaders = members.groupBy("component").agg(F.min("least").alias("leader"))
    members = members.join(leaders, "component").select("node", "leader")
    found = (classes.join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
             .join(members, "node", "left")
             .select("digest", F.coalesce("leader", "least").alias("leader"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    has_id = F.col("doc_id").isNotNull()
    return digests.join(found, "digest", "left").select(
        "doc_id", "n_shingles", F.when(has_id, F.coalesce("leader.doc_id", "doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "text_hash",
        (~has_id | F.col("leader").isNull() | (F.col("leader") == F.struct("doc_id", "text_hash"))).alias("first"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every document.

    Documents link when their sets overlap by PERCENT of their union or more;
    ``component_id`` is the smallest doc_id reachable by links, and ``n_links``
    counts the documents linked directly. Null and empty texts link with
    nothing. Rows that repeat a doc_id are documents of their own with one id.
    Rows without a doc_id have no component.
    """
    return compare_documents(documents).drop("text_hash", "first")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other? The class of every document."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
