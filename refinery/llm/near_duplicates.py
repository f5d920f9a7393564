"""Near-duplicate documents by word shingles: MinHash signatures joined within a Hamming distance.

1. Each document becomes the set of its word shingles, and the set a signature of ``SYMBOLS``
   MinHash values cut to one byte each. Two sets of similarity J differ in about (1 - J) of them.
2. Documents with equal sets form a class; only its smallest id goes on.
3. The signature is cut into chunks. If two signatures differ in at most ``MAX_DISTANCE`` symbols,
   then by the pigeonhole principle some chunk differs in no more symbols than the allowance of
   that chunk, 0 or 1. Each allowed error is enumerated as a key that leaves one symbol out, so
   all pairs within the distance share a key.
4. The members of a key's bucket are first compared with its smallest document. Members that this
   doesn't connect are then compared with each other, large buckets in blocks. So no bucket yields all pairs of a group of copies,
   and no link between different components is lost.
5. Pairs whose sets must differ too much, by a bound that never errs, are left out; every other
   candidate is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import text_arrays
from refinery.llm.components import connected_components
from refinery.operators.keys import assign_keys
from refinery.session import workspace

_ROW = "__document_row"

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 85

SYMBOLS = 120
CHUNK = 5
MAX_DISTANCE = 29
PARITY_BITS = 1024
"""Bits that tell how many of a set's shingles fall on them, even or odd. Every shingle that only one
of two sets has changes one bit, so the sets differ in at least as many shingles as in bits."""
BUCKET_BLOCK = 2000
"""Buckets with more members are compared in blocks of this size, one task group for each pair."""

_MULTIPLIERS = (np.random.default_rng(41).integers(0, 1 << 32, SYMBOLS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)


def allowances(symbols: int = SYMBOLS, chunk: int = CHUNK, distance: int = MAX_DISTANCE) -> list[int]:
    """Errors allowed in each chunk, such that a pair within ``distance`` meets one of them.

    A pair that exceeds every allowance has at least sum(allowance + 1) errors, which is made to be
    distance + 1.
    """
    count = symbols // chunk
    each, rest = divmod(distance + 1, count)
    found = [each - 1 + (i < rest) for i in range(count)]
    if min(found) < 0 or max(found) > 1:
        raise ValueError("a chunk may allow 0 or 1 errors; choose another chunk length")
    return found


def _slots() -> list[tuple[int, int]]:
    """(chunk, symbol left out or -1) of every key of a signature."""
    return [(c, x) for c, errors in enumerate(allowances()) for x in (range(CHUNK) if errors else [-1])]


def signatures(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One row of ``SYMBOLS`` bytes for each set; ``firsts`` are the sets' first places in ``hashes``."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(firsts), SYMBOLS), dtype=np.uint8)
    for i, factor in enumerate(_MULTIPLIERS):
        least = np.minimum.reduceat(low * factor, firsts)
        found[:, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return found


def signature_keys(signed: np.ndarray) -> np.ndarray:
    """The 64-bit key of each slot for each signature; equal chunks give equal keys."""
    keys = np.empty((len(signed), len(_slots())), dtype=np.uint64)
    for i, (chunk, left_out) in enumerate(_slots()):
        key = np.full(len(signed), i + 1, dtype=np.uint64)
        for j in range(CHUNK):
            if j != left_out:
                key = (key << np.uint64(8)) | signed[:, chunk * CHUNK + j]
        keys[:, i] = text_arrays.mixed(key)
    return keys


def _sets(block: text_arrays.Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row of the block, sorted by row and hash, and the rows' bounds."""
    hashes, rows = text_arrays.shingles(text_arrays.words(block), size)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(block.rows + 1))


def parities(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``PARITY_BITS`` packed bits for each set; set i is ``hashes[bounds[i]:bounds[i + 1]]``."""
    found = np.empty((len(bounds) - 1, PARITY_BITS // 8), dtype=np.uint8)
    bits = (hashes % np.uint64(PARITY_BITS)).astype(np.int64)
    for low in range(0, len(found), 1000):
        high = min(low + 1000, len(found))
        sets = np.repeat(np.arange(high - low), np.diff(bounds[low:high + 1]))
        uses = np.bincount(sets * PARITY_BITS + bits[bounds[low]:bounds[high]], minlength=(high - low) * PARITY_BITS)
        found[low:high] = np.packbits((uses & 1).astype(np.uint8).reshape(high - low, PARITY_BITS), axis=1)
    return found


_SIGNED = "doc_id long, n_shingles long, digest_a long, digest_b long, signature binary, parity binary, keys array<long>"


def _signer(size: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_arrays.blocks(batch.column("text")):
                hashes, bounds = _sets(block, size)
                counts = np.diff(bounds)
                has = np.flatnonzero(counts)
                a, b = np.zeros(block.rows, np.uint64), np.zeros(block.rows, np.uint64)
                marks, lists = [None] * block.rows, pa.nulls(block.rows, pa.list_(pa.int64()))
                if len(has):
                    firsts = bounds[:-1][has]
                    a[has] = np.add.reduceat(hashes, firsts)
                    b[has] = np.add.reduceat(text_arrays.mixed(hashes + np.uint64(1)), firsts)
                    signed = signatures(hashes, firsts)
                    for i, row in enumerate(has):
                        marks[row] = signed[i].tobytes()
                    keys = signature_keys(signed)
                    ends = np.cumsum(np.where(counts > 0, keys.shape[1], 0))
                    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                                     pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(block.first, block.rows).cast(pa.int64()), pa.array(counts, pa.int64()),
                    pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(marks, pa.binary()),
                    pa.array([row.tobytes() for row in parities(hashes, bounds)], pa.binary()), lists,
                ], names=["doc_id", "n_shingles", "digest_a", "digest_b", "signature", "parity", "keys"])
    return signed


def _set_reader(size: int):
    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_arrays.blocks(batch.column("text")):
                hashes, bounds = _sets(block, size)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, block.rows).cast(pa.int64()), lists],
                                                 names=["doc_id", "shingles"])
    return shingle_sets


def _whole_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Tables that hold whole groups of equal ``by`` columns, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(c).to_numpy(zero_copy_only=False) for c in by]
        other = np.flatnonzero(np.any([k != k[-1] for k in keys], axis=0))
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut or held and any(held[-1].column(c)[-1].as_py() != k[0] for c, k in zip(by, keys)):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _bits(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, PARITY_BITS // 64)


def _possible(parity: np.ndarray, other: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets may be similar enough, by their parities and the sum of their sizes."""
    apart = np.bitwise_count(parity ^ other).sum(1, dtype=np.int64)
    return apart * (100 + percent) <= sizes * (100 - percent)


def _pair_filter(percent: int):
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _possible(_bits(batch.column("parity_a")), _bits(batch.column("parity_b")), batch.column("sizes").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))
    return possible


def _comparer(percent: int):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of different components within each bucket, by their first common key only.

        Pairs are left out whose parities rule out that the sets are similar enough."""
        slots, allowed = np.array(_slots()), np.array(allowances())
        for table in _whole_groups(batches, ["key", "cell"]):
            key, cell, slot, doc, part, block = (table.column(c).to_numpy() for c in ("key", "cell", "slot", "doc_id", "component", "block"))
            signed = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, SYMBOLS)
            parity = _bits(table.column("parity"))
            size = table.column("n_shingles").to_numpy()
            at, step = np.arange(len(key)), 0
            while True:
                step += 1
                at = at[at + step < len(key)]
                at = at[(key[at] == key[at + step]) & (cell[at] == cell[at + step])]
                if not len(at):
                    break
                other = at + step
                # a pair of blocks is compared in the cell of both, a pair within a block in its own cell
                low, high = np.minimum(block[at], block[other]), np.maximum(block[at], block[other])
                use = (part[at] != part[other]) & (cell[at] == (high * (high + 1) // 2 + low))
                left, right = at[use], other[use]
                near = _possible(parity[left], parity[right], size[left] + size[right], percent)
                left, right = left[near], right[near]
                if not len(left):
                    continue
                differs = (signed[left] != signed[right]).reshape(len(left), -1, CHUNK)
                errors = differs.sum(2)
                first = np.argmax(errors <= allowed, axis=1)
                chunk, left_out = slots[slot[left]].T
                mine = errors[np.arange(len(left)), first]
                lead = (chunk == first) & ((left_out < 1) | (mine == 1))
                if lead.any():
                    yield pa.RecordBatch.from_arrays([pa.array(doc[left[lead]]), pa.array(doc[right[lead]])], names=["a", "b"])
    return compared


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    found = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
             .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (found.withColumn("common", common)
            .filter(F.col("common") * 100 >= (F.size("set_a") + F.size("set_b") - F.col("common")) * percent).select("a", "b"))


def _numbered(docs: DataFrame) -> DataFrame | None:
    """``docs`` with its rows numbered by doc_id and then text, if some doc_id occurs more than once."""
    repeated = docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1")
    return None if repeated.isEmpty() else assign_keys(docs, ["doc_id", "text"], _ROW)


def near_duplicates(spark: SparkSession, docs: DataFrame, min_percent: int = MIN_SIMILARITY_PERCENT,
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Words are lower-cased (A-Z) runs without white space. Documents are linked if their sets of
    word shingles have at least ``min_percent`` in common; a component is what links connect, and
    its smallest id is kept.

    Null, empty and blank texts have no shingles and stay alone. Texts shorter than a shingle
    count as one shingle. Rows that share an id count as documents of their own, of which one is
    kept of each component. Rows without an id are never linked: their component is null and they are
    kept. Other columns are ignored; an empty table gives an empty result.
    """
    rows = _numbered(docs.select("doc_id", "text"))
    if rows is None:
        return _groups(spark, docs, min_percent, shingle_words)
    found = _groups(spark, rows.select(_row_id(), "text"), min_percent, shingle_words)
    ids = rows.filter("doc_id is not null").select(F.col(_ROW).alias("row"), F.col("doc_id").cast("long").alias("id"))
    named = (found.join(ids.select(F.col("row").alias("doc_id"), F.col("id").alias("own")), "doc_id", "left")
             .join(ids.select(F.col("row").alias("component_id"), F.col("id").alias("component")), "component_id", "left"))
    return named.select(F.col("own").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def _row_id() -> Column:
    return F.when(F.col("doc_id").isNotNull(), F.col(_ROW)).alias("doc_id")


def _groups(spark: SparkSession, docs: DataFrame, min_percent: int, shingle_words: int) -> DataFrame:
    """``near_duplicates`` of documents whose ids occur once."""
    folder = workspace(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(_signer(shingle_words), _SIGNED).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    linkable = signed.filter("doc_id is not null and n_shingles > 0")

    digest = ["digest_a", "digest_b"]
    classes = linkable.groupBy(*digest).agg(F.min("doc_id").alias("class_id"))
    leaders = (linkable.join(classes, digest).filter("doc_id = class_id")
               .select("doc_id", "n_shingles", "signature", "parity", "keys"))
    # dealt anew before they are written, so that no task joins and writes these wide rows at once
    leaders.repartition("doc_id").write.parquet(f"{folder}/leaders")
    leaders = spark.read.parquet(f"{folder}/leaders")

    keys = leaders.select("doc_id", F.posexplode("keys").alias("slot", "key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members"), F.min("doc_id").alias("leader")).filter("members > 1")
    keys.join(shared, "key").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")

    wanted = buckets.select("doc_id").distinct()
    texts.join(wanted, "doc_id", "left_semi").mapInArrow(_set_reader(shingle_words), "doc_id long, shingles array<long>").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    pairs = buckets.filter("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(leaders.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"size_{side}"), F.col("parity").alias(f"parity_{side}")), side)
    pairs = pairs.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "parity_a", "parity_b")
    _confirmed(pairs.mapInArrow(_pair_filter(min_percent), "a long, b long"), sets, min_percent).write.parquet(f"{folder}/links-first")
    first = spark.read.parquet(f"{folder}/links-first")
    parts = connected_components(first)

    placed = (buckets.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select("key")
    count = F.ceil(F.col("members") / BUCKET_BLOCK)
    cells = (placed.join(mixed, "key").join(leaders.select("doc_id", "n_shingles", "signature", "parity"), "doc_id")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), count))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
             .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
             .withColumn("cell", F.expr("high * (high + 1) div 2 + low"))
             .select("key", "cell", "slot", "doc_id", "component", "block", "n_shingles", "signature", "parity"))
    rest = (cells.repartition("key", "cell").sortWithinPartitions("key", "cell", "doc_id")
            .mapInArrow(_comparer(min_percent), "a long, b long"))
    _confirmed(rest.distinct(), sets, min_percent).write.parquet(f"{folder}/links-rest")
    links = first.union(spark.read.parquet(f"{folder}/links-rest"))

    parts = connected_components(links)
    placed = (classes.join(parts.withColumnRenamed("node", "class_id"), "class_id", "left")
              .select(*digest, F.coalesce("component", "class_id").alias("component_id")))
    # class members find their component by the set's digest, texts without shingles keep their own id
    found = signed.join(placed, digest, "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, min_percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """The rows of ``docs`` that are kept, one of each group of near-copies; rows without an id stay."""
    rows, key = _numbered(docs), _ROW
    if rows is None:
        rows, key, texts = docs, "doc_id", docs
    else:
        texts = rows.select(_row_id(), "text")
    dropped = _groups(spark, texts, min_percent, SHINGLE_WORDS).filter(~F.col("kept")).select(F.col("doc_id").alias(key))
    return rows.join(dropped, key, "left_anti").select(docs.columns)
