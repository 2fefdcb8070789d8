"""Shared beginnings of conversations as a trie, by ROLLUP.

Every distinct beginning of a conversation is a node of the trie. A
conversation is laid out as one row per block of eight turns, with one column
per turn. ROLLUP over these columns groups all beginnings within a block at
once; a block is keyed by the node at which the block before it ended, so
longer conversations need more rows, not more columns or passes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfact.llm.common import staged

# Turns in one row.
BLOCK = 8

_TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
_ROOT = "CAST('' AS BINARY)"


def _walk(start: str, turn_ids: str) -> str:
    """SQL for the node reached from node ``start`` by a list of turns. A node
    is named by the digest of its parent's name and its last turn."""
    return f"aggregate({turn_ids}, {start}, (node, turn) -> unhex(md5(concat(node, turn))))"


def _conversations(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each with an ``id`` that equal
    turns share and the ``size`` of its text in characters."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    turn = F.struct(F.col("turn").alias("at"), F.unhex(F.md5(content)).alias("id"), F.length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if others is not None:
        rows = rows.union(others.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))


def _blocks(conversations: DataFrame) -> DataFrame:
    """One row per conversation and block: the node ``key`` before the block
    and the turns in it, missing ones null."""
    ids = f"slice(turns.id, block * {BLOCK} - {BLOCK - 1}, {BLOCK})"
    keys = f"""aggregate(sequence(0, greatest(size(turns) - 1, 0) DIV {BLOCK}), CAST(array() AS ARRAY<BINARY>),
        (keys, block) -> concat(keys, array(if(block = 0, {_ROOT}, {_walk("element_at(keys, -1)", ids)}))))"""
    rows = conversations.select("conv_id", "turns", F.size("turns").alias("n_turns"), F.posexplode(F.expr(keys)).alias("block", "key"))
    turn = "get(turns, block * {} + {})"
    columns = [F.expr(f"named_struct('id', {t}.id, 'size', {t}.size)") for t in (turn.format(BLOCK, i) for i in range(BLOCK))]
    present = [F.when(F.col("n_turns") > F.col("block") * BLOCK + i, c).alias(_TURNS[i]) for i, c in enumerate(columns)]
    return rows.select("conv_id", "n_turns", "block", "key", *present)


def _rollup(rows: DataFrame, *aggregates: str) -> DataFrame:
    """``aggregates`` for every beginning within a block, and its ``level``:
    how many turns of the block it has. A group whose last turn is null stands
    for rows that end earlier, and the start of a later block repeats the last
    node of the block before; both are left out."""
    columns = ", ".join(_TURNS)
    found = rows.sparkSession.sql(
        f"SELECT block, key, {columns}, {BLOCK} - bit_count(grouping_id()) AS level, {', '.join(aggregates)}"
        f" FROM {{rows}} GROUP BY block, key, ROLLUP({columns})",
        rows=rows,
    )
    return found.where(f"if(level = 0, block = 0, get(array({columns}), level - 1) IS NOT NULL)")


def _with_later_blocks(blocks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows that add to each block what lies below it in later blocks.

    A node belongs to the smallest conversation in it. All later nodes of that
    conversation lie below every block that it passed through before.
    """
    owned = nodes.groupBy("conv_id", "block").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    long_ones = blocks.where(f"n_turns > {BLOCK}").join(owned, ["conv_id", "block"], "left")
    sums = [f"sum({c}) OVER (PARTITION BY conv_id ORDER BY block DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {c}" for c in ("saved", "leaves")]
    return long_ones.selectExpr("block", "key", *_TURNS, *sums).where("saved > 0 OR leaves > 0")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every distinct beginning of the conversations in ``turns`` (columns
    ``conv_id``, ``turn``, ``role``, ``text``).

    Returns two tables. Nodes have ``node_id``, ``parent_id`` (null for the
    root, the empty beginning), ``depth`` in turns, ``conv_id`` (the smallest
    conversation that starts so), ``n_convs`` (how many do), ``n_children``,
    ``n_leaves`` (childless nodes below it or itself) and ``saved_chars``:
    what storing each text below it once, instead of once per conversation,
    saves. Members have each ``conv_id`` and the ``node_id`` it ends at.

    Turns follow each other by ``turn``, a missing number first, and turns
    with equal numbers by a digest of their content. A missing role or text
    counts as empty; repeated rows are turns of their own. Rows without a
    ``conv_id`` are left out. Conversations without turns, listed in
    ``conversations``, belong to the root. An empty table has no nodes. Other
    columns are ignored. A task holds one conversation at a time as 28 bytes
    per turn.
    """
    convs = staged(_conversations(turns, conversations), "conversations")
    blocks = staged(_blocks(convs), "conversation-blocks")
    ids = f"array({', '.join(f'{t}.id' for t in _TURNS)})"
    nodes = _rollup(blocks, "count(*) AS n_convs", "min(conv_id) AS conv_id", "max(n_turns) AS longest").selectExpr(
        "block", "key", *_TURNS, "conv_id", "n_convs", f"block * {BLOCK} + level AS depth",
        f"{_walk('key', f'slice({ids}, 1, level)')} AS node_id",
        f"if(level > 0, {_walk('key', f'slice({ids}, 1, level - 1)')}, NULL) AS parent_id",
        f"coalesce((n_convs - 1) * get(array({', '.join(f'{t}.size' for t in _TURNS)}), level - 1), 0) AS saved",
        f"if(longest = block * {BLOCK} + level, 1L, 0L) AS leaves",
    )
    nodes = staged(nodes, "trie-nodes")
    rows = nodes.unionByName(_with_later_blocks(blocks, nodes), allowMissingColumns=True)
    itself = "min_by(struct(conv_id, n_convs, depth, node_id, parent_id), depth) AS itself"
    summed = staged(_rollup(rows, itself, "sum(saved) AS saved_chars", "sum(leaves) AS n_leaves").select("itself.*", "n_leaves", "saved_chars"), "trie-sums")
    children = summed.groupBy(F.col("parent_id").alias("node_id")).agg(F.count(F.lit(1)).alias("n_children"))
    full = summed.join(children, "node_id", "left").select(
        "node_id", "parent_id", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_chars"
    )
    return full, convs.select("conv_id", F.expr(_walk(_ROOT, "turns.id")).alias("node_id"))


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int, int]]:
    """Each node in a sorted batch with its first and last row number."""
    nodes = batch.column("node_id").to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1])) if len(nodes) else []
    yield from ((nodes[a], int(a), int(b)) for a, b in zip(starts, [*starts[1:], len(nodes)]))


def id_list_digests(members: DataFrame) -> DataFrame:
    """``node_id`` and ``ends_sha256``, the SHA-256 of its ascending
    ``conv_id`` joined by commas.

    Ids are first joined in ordered slices, so the conversations of a large
    node are spread over tasks; the digest itself reads the joined pieces one
    after the other and holds none of them.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("conv_id").to_pylist()
            rows = [(node, ids[a], ",".join(map(str, ids[a:b]))) for node, a, b in _runs(batch)]
            yield pa.RecordBatch.from_pylist([{"node_id": n, "first": f, "ids": s} for n, f, s in rows], joined)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        for batch in batches:
            done, pieces = [], batch.column("ids")
            for found, a, b in _runs(batch):
                if found != node:
                    done += [] if sha is None else [{"node_id": node, "ends_sha256": sha.hexdigest()}]
                    node, sha = found, hashlib.sha256()
                    sha.update(pieces[a].as_py().encode())
                    a += 1
                for i in range(a, b):
                    sha.update(b"," + pieces[i].as_py().encode())
            yield pa.RecordBatch.from_pylist(done, digests)
        if sha is not None:
            yield pa.RecordBatch.from_pylist([{"node_id": node, "ends_sha256": sha.hexdigest()}], digests)

    joined = pa.schema([("node_id", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
    digests = pa.schema([("node_id", pa.binary()), ("ends_sha256", pa.string())])
    ordered = members.select("node_id", F.col("conv_id").cast("long")).repartitionByRange("node_id", "conv_id").sortWithinPartitions("node_id", "conv_id")
    pieces = ordered.mapInArrow(join, "node_id binary, first long, ids string")
    return pieces.repartition("node_id").sortWithinPartitions("node_id", "first").mapInArrow(digest, "node_id binary, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, as in
    ``prefix_trie``, named by the smallest conversation that starts so and its
    depth, with that of its parent and the digest of the conversations that
    end there."""
    nodes, members = prefix_trie(turns, conversations)
    nodes = staged(nodes, "trie")
    parents = nodes.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent_id", "left")
        .join(staged(id_list_digests(members), "end-digests"), "node_id", "left")
        .select(
            *[F.col(c).cast("long") for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves")],
            F.col("saved_chars").cast("long").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
