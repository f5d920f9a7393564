"""Even distribution of rows over shards by a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of cells. A row belongs to the cell its key hashes
to, and goes to the next virtual node clockwise. When that shard is full, the rows left over go on
clockwise to the next one that has room. Capacities are equal up to one row, so the balance is
exact, and a change of the shard count moves few rows beyond those that have to move.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RING_CELLS = 1 << 16
VIRTUAL_NODES = 256


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = RING_CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of all virtual nodes in clockwise order."""
    def cell(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), "big") % cells

    return sorted((cell(s, n), s) for s in range(shards) for n in range(virtual_nodes))


def place_cells(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES,
                cells: int = RING_CELLS) -> list[tuple[int, int, int, int, int]]:
    """Split the rows of every cell among the shards: (cell, first rank, end rank, shard, first slot).

    ``counts`` holds the number of rows of each cell that has any. Its size, and that of the
    result, is bounded by the ring and not by the rows.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    nodes = ring(shards, virtual_nodes, cells)
    onward = list(range(len(nodes)))  # the next node, itself included, whose shard may have room

    def open_node(at: int) -> int:
        passed = []
        while True:
            at %= len(nodes)
            if onward[at] != at:
                passed.append(at)
                at = onward[at]
            elif used[nodes[at][1]] == room[nodes[at][1]]:
                passed.append(at)
                onward[at] = at = (at + 1) % len(nodes)
            else:
                break
        for p in passed:
            onward[p] = at
        return at

    found, at = [], 0
    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        rank, node = 0, at
        while rank < counts[cell]:
            node = open_node(node)
            shard = nodes[node][1]
            taken = min(counts[cell] - rank, room[shard] - used[shard])
            found.append((cell, rank, rank + taken, shard, used[shard]))
            used[shard] += taken
            rank += taken
    return found


def shard_rows(spark: SparkSession, rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES,
               ties: tuple[str, ...] = ()) -> DataFrame:
    """Add shard (int, from 0) and slot (long, gapless from 0 in each shard) to ``rows``.

    Row counts of any two shards differ by one at most. Rows with a null key hash like any other
    value. Repeated keys share a cell, but its rows still spread over shards when one is full;
    ``ties`` names columns that order them. An empty table gives an empty result. Columns named
    shard or slot are replaced.
    """
    cell = F.pmod(F.shiftrightunsigned(F.xxhash64(key), 20), F.lit(RING_CELLS)).cast("int")
    counts = {r[0]: r[1] for r in rows.groupBy(cell.alias("cell")).count().collect()}  # RING_CELLS rows at most
    columns = list(zip(*place_cells(counts, shards, virtual_nodes))) or [[]] * 5
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = ["ring_cell", "ring_from", "ring_to", "shard", "ring_slot"]
    # bounded by the cells and shards of the ring, so it is small enough for every task
    places = F.broadcast(spark.createDataFrame(pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)))
    within = Window.partitionBy("ring_cell").orderBy(F.xxhash64(key), key, *ties)
    ranked = rows.drop("shard", "slot").withColumn("ring_cell", cell).withColumn("ring_rank", F.row_number().over(within) - 1)
    found = ranked.join(places, "ring_cell").filter("ring_rank >= ring_from and ring_rank < ring_to")
    return found.withColumn("slot", F.col("ring_slot") + F.col("ring_rank") - F.col("ring_from")).drop(
        "ring_cell", "ring_rank", "ring_from", "ring_to", "ring_slot")


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int) -> DataFrame:
    """Place ``docs`` (doc_id, text) in shards with row counts one apart at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 16 for the record), text_crc32, law (which
    balance holds), shard, slot and grown_shard (null: with another shard, rows may move between
    old ones too). Null texts count as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shard_rows(spark, narrow, "doc_id", shards, ties=("size", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
