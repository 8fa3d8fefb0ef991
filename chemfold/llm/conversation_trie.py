"""The prefix trie of conversations: which ones open with the same turns, and what sharing them saves.

A node is a distinct sequence of first turns; its members are the conversations that begin with it.
Conversations are sorted by their turns, across tasks, so that the members of every node stand together,
and are cut into shards of ``SHARD``.  A shard indexes (position, turn) to bitsets of its conversations.
Intersecting a node's bitset with those of the next position gives its children; population counts give
the members, and the lowest bit the smallest one.

Only nodes that hold a shard's first or last conversation can reach into other shards.  These open nodes
are merged by a digest of their turns.  What lies below an open node in other open nodes is summed along the
shards' two edges, where each open node counts on one edge only, so that no group of conversations,
however many begin alike, comes together in one task.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chemfold.llm.text import SPACE_RUN, SPACES, split_words, stored
from chemfold.session import new_run_dir

SHARD = 1024
_PARTS = ("conv_id long, depth int, last_depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "ends array<long>, shard long, key binary, parent_key binary, words long, on_first boolean, on_last boolean")
_COLUMNS = [part.split()[0] for part in _PARTS.split(", ")]


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` for every conversation of a table of turns (``conv_id, turn, role, text``).

    Turns are in the order of ``turn``, null first; equal ones follow by role, by the first 64 characters of
    their texts, and then by code.  A turn is the ``code`` of its role and text (a 64-bit hash; null counts as
    empty) and its number of ``words``.  Repeated rows are turns of their own, rows
    without a ``conv_id`` are left out, and so are other columns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 64).alias("opening"), F.xxhash64(role, text).alias("code"),
                    F.size(split_words(text, SPACE_RUN, SPACES)).cast("long").alias("words"))
    ordered = F.sort_array(F.collect_list("row"))
    return (turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("row"))
            .groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["code"].alias("code"), t["words"].alias("words"))).alias("turns")))


def shard_trie(shard: int, rows: list[tuple[int, list[int], list[int]]]) -> Iterator[tuple]:
    """Rows of ``_PARTS`` for conversations in the order of their turns: ``(conv_id, codes, words)``."""
    edges = rows[0], rows[-1]
    keys = {}
    for conv_id, codes, _ in edges:
        digest = hashlib.blake2b(digest_size=16)
        keys[conv_id] = [digest.digest()]
        for code in codes:
            digest.update(code.to_bytes(8, "little", signed=True))
            keys[conv_id].append(digest.digest())
    rows = sorted(rows, key=lambda row: row[0])
    ids = [row[0] for row in rows]
    first, last = (1 << ids.index(edge[0]) for edge in edges)
    postings, ended = defaultdict(int), defaultdict(int)
    for i, (_, codes, _) in enumerate(rows):
        for turn in enumerate(codes):
            postings[turn] |= 1 << i
        ended[len(codes)] |= 1 << i

    lowest = lambda bits: (bits & -bits).bit_length() - 1
    nodes = [(None, 0, (1 << len(rows)) - 1)]  # parent, depth, members; parents come first
    below = [[0, 0, 0]]  # closed children, and leaves and saved tokens below them
    ends = []
    for at, (_, depth, members) in enumerate(nodes):
        stop = members & ended[depth]
        ends.append(stop)
        rest = members ^ stop
        while rest:
            i = lowest(rest)
            child = rest & postings[depth, rows[i][1][depth]]
            rest ^= child
            if child & (child - 1) or child & (first | last):
                nodes.append((at, depth + 1, child))
                below.append([0, 0, 0])
            else:  # the turns of one conversation only
                below[at][0] += 1
                below[at][1] += 1
                shared = members & (first | last)
                yield (ids[i], depth + 1, len(rows[i][1]), None if shared else ids[lowest(members)], 1, 1, 1, 0, [ids[i]],
                       shard, None, keys[ids[lowest(shared)]][depth] if shared else None, None, False, False)

    for at in range(len(nodes) - 1, -1, -1):
        parent, depth, members = nodes[at]
        children, leaves, saved = below[at]
        i, n = lowest(members), members.bit_count()
        words = rows[i][2][depth - 1] if depth else 0
        stopped = []
        while ends[at]:
            stopped.append(ids[lowest(ends[at])])
            ends[at] &= ends[at] - 1
        edge = members & (first | last)
        above = nodes[parent][2] & (first | last) if depth else 0
        parent_key = keys[ids[lowest(above)]][depth - 1] if above else None
        if not edge:
            leaves, saved = leaves or 1, saved + (n - 1) * words
            for total, own in enumerate((1, leaves, saved)):
                below[parent][total] += own
        yield (ids[i], depth, depth, None if above or not depth else ids[lowest(nodes[parent][2])], n, children, leaves, saved, stopped,
               shard, keys[ids[lowest(edge)]][depth] if edge else None, parent_key, words, bool(members & first), bool(members & last))


def _tries(size: int):
    long, binary = pa.int64(), pa.binary()
    kinds = {"depth": pa.int32(), "last_depth": pa.int32(), "ends": pa.list_(long), "key": binary, "parent_key": binary,
             "on_first": pa.bool_(), "on_last": pa.bool_()}

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lo in range(0, batch.num_rows, size):
                part = batch.slice(lo, size)
                rows = shard_trie(shard, list(zip(*(part[name].to_pylist() for name in ("conv_id", "codes", "words")))))
                shard += 1
                yield pa.RecordBatch.from_arrays([pa.array(values, kinds.get(name, long)) for name, values in zip(_COLUMNS, zip(*rows))], _COLUMNS)
    return tries


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's lists of ids, one after another, for rows sorted by key."""
    key, digest = None, None
    for batch in batches:
        done = []
        for own, part in zip(batch["key"].to_pylist(), batch["part"].to_pylist()):
            if own == key:
                digest.update(b"," + part.encode())
                continue
            if digest:
                done.append((key, digest.hexdigest()))
            key, digest = own, hashlib.sha256(part.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done])], ["key", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def _joined(ends: Column | str) -> Column:
    return F.array_join(F.transform(ends, lambda i: i.cast("string")), ",")


def prefix_trie(convs: DataFrame, shard_size: int = SHARD) -> DataFrame:
    """A row for each distinct sequence of first turns of ``convs``, as :func:`conversations` gives them.

    ``conv_id`` is the smallest member and ``depth`` the number of turns, 0 for the root, to which all
    conversations belong; ``parent_conv_id`` is the smallest member one turn up.  ``n_convs`` counts members,
    ``n_children`` the ways they go on, and ``n_leaves`` the nodes without children in the subtree.
    ``saved_tokens`` sums over the subtree the words that needn't be read again: those of a node's last turn for every
    member but one.  ``ends_sha256`` is the digest of the ids, ascending and comma-separated, of the conversations that end there.
    Conversations may have no turns, any number of turns, and copies; each ``conv_id`` must occur once.  Without conversations there are no nodes.
    """
    root = new_run_dir(convs.sparkSession, "trie")
    convs = stored(convs.select("conv_id", F.col("turns.code").alias("codes"), F.col("turns.words").alias("words")), f"{root}/conversations")
    parts = stored(convs.orderBy("codes", "conv_id").mapInArrow(_tries(shard_size), _PARTS), f"{root}/parts")
    opened = parts.where("key is not null")

    merged = opened.groupBy("key").agg(
        F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_closed"), F.sum("n_leaves").alias("leaves_below"), F.sum("saved_tokens").alias("saved_below"), F.max("words").alias("words"))
    n_open = merged.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("n_open"))
    n_children = F.col("n_closed") + F.coalesce("n_open", F.lit(0))
    merged = stored(merged.join(n_open, "key", "left").select(
        "key", "depth", "parent_key", "conv_id", "n_convs", n_children.alias("n_children"),
        (F.col("leaves_below") + F.when(n_children == 0, 1).otherwise(0)).alias("leaves"),
        (F.col("saved_below") + (F.col("n_convs") - 1) * F.col("words")).alias("saved")), f"{root}/merged")

    edge = F.explode(F.array_compact(F.array(F.when(F.col("on_first"), F.lit(0)), F.when(F.col("on_last"), F.lit(1)))))
    edges = opened.select("key", "depth", "shard", edge.alias("edge"))
    owners = edges.groupBy("key").agg(F.min(F.struct("shard", "edge")).alias("owner"))
    owned = F.struct("shard", "edge") == F.col("owner")
    down = Window.partitionBy("shard", "edge").orderBy(F.desc("depth"))
    below = (edges.join(owners.join(merged.select("key", "leaves", "saved"), "key"), "key")
             .select("key", *(F.sum(F.when(owned, F.col(name)).otherwise(0)).over(down).alias(name) for name in ("leaves", "saved")))
             .groupBy("key").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    ends = (opened.where(F.size("ends") > 0).select("key", F.col("ends")[0].alias("first"), _joined("ends").alias("part"))
            .repartition("key").sortWithinPartitions("key", "first").select("key", "part").mapInArrow(_digests, "key binary, ends_sha256 string"))
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (merged.drop("leaves", "saved").join(below, "key").join(ends, "key", "left").join(above, "parent_key", "left")
             .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))))

    # Closed nodes learn the smallest member of an open parent through their shard, so that the root's children are dealt evenly.
    of_shard = opened.select("shard", "key").join(merged.select("key", "conv_id"), "key").select("shard", F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    ended = F.col("depth") == F.col("last_depth")
    closed = (parts.where("key is null").join(of_shard, ["shard", "parent_key"], "left")
              .withColumn("parent_conv_id", F.coalesce("found", "parent_conv_id"))
              .withColumn("first_depth", F.col("depth")).withColumn("depth", F.explode(F.sequence("depth", "last_depth")))
              .withColumn("parent_conv_id", F.when(F.col("depth") == F.col("first_depth"), F.col("parent_conv_id")).otherwise(F.col("conv_id")))
              .withColumn("n_children", F.when(ended & F.col("words").isNull(), 0).otherwise(F.col("n_children")))
              .withColumn("ends_sha256", F.sha2(F.when(ended, _joined("ends")).otherwise("").cast("binary"), 256)))
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return nodes.select(columns).unionByName(closed.select(columns))
