"""Removal of passages that repeat earlier text, byte by byte and across all documents.

A window of ``WIDTH`` bytes is repeated if the same bytes also start earlier. Every window belongs
to its anchor, the run of ``GRAM`` bytes in it with the smallest hash, so equal windows have equal
anchors and meet in one task:

1. Documents are cut into pieces, the stretches whose windows share an anchor. Pieces with the same
   bytes are copies: the earliest stays open, all others are repeated as a whole.
2. Open pieces with an anchor in common but different bytes may overlap in part. Their text is
   fetched, and equal windows are found by merging Burrows-Wheeler transforms (``interleave``).
3. Repeated windows are joined to their documents and cut out.

Between tasks, pieces travel as arrays packed by bucket, not as single rows. Copies within a task
are settled there, so a passage that very many documents share sends one piece for each task.

Memory stays bounded however large the table is: the number of tasks follows the size of the texts,
and pieces with a very frequent anchor are compared in smaller groups (``_narrowed``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.llm import text_arrays
from refinery.llm.interleave import equal_windows
from refinery.session import workspace

WIDTH = 100
GRAM = 20
CORE_STEP = 20
MERGE_BYTES = 1 << 19
"""Groups of pieces are compared together up to this size; a larger group is divided first."""
TASK_BYTES = 16 << 20
"""Tasks that gather pieces get those of about so many bytes of text."""

# document id, hash of its text, first byte, number of windows, place of the anchor, its hash, hash of the bytes
PIECE = {"docs": np.int64, "marks": np.int64, "starts": np.int32, "counts": np.int32, "anchors": np.int32, "grams": np.uint64, "contents": np.uint64}
REPEAT = ("docs", "marks", "starts", "counts")
Columns = dict[str, np.ndarray]


def _schema(columns) -> str:
    return "bucket long, settled boolean, " + ", ".join(f"{c} binary" for c in columns)


def _pack(rows: Columns, bucket: np.ndarray, settled: bool, names) -> pa.RecordBatch:
    """One row per bucket with the bytes of each array; missing arrays are null."""
    order = np.argsort(bucket, kind="stable")
    keys, firsts = np.unique(bucket[order], return_index=True)
    ends = np.append(firsts[1:], len(order))
    packed = [pa.array(keys.astype(np.int64)), pa.array(np.full(len(keys), settled))]
    for name in names:
        values = rows[name][order] if name in rows else None
        packed.append(pa.array([None if values is None else values[a:b].tobytes() for a, b in zip(firsts, ends)], pa.binary()))
    return pa.RecordBatch.from_arrays(packed, names=["bucket", "settled", *names])


def _unpack(batches: list[pa.RecordBatch], names, settled: bool) -> Columns:
    found = {name: [] for name in names}
    for batch in batches:
        use = np.flatnonzero(batch.column("settled").to_numpy(zero_copy_only=False) == settled)
        for name in names:
            found[name] += [x for x in batch.column(name).take(pa.array(use)).to_pylist() if x]
    return {name: np.frombuffer(b"".join(x), PIECE[name]) for name, x in found.items()}


def _take(rows: Columns, at: np.ndarray) -> Columns:
    return {name: values[at] for name, values in rows.items()}


def _pieces(block: text_arrays.Block, docs: np.ndarray) -> Columns:
    """Pieces of all texts of the block; texts shorter than a window have none."""
    n, wide = len(block.data), WIDTH - GRAM + 1
    if n < WIDTH:
        return {name: np.empty(0, kind) for name, kind in PIECE.items()}
    hashes = text_arrays.ByteHashes(block.data)
    marks = text_arrays.mixed(hashes.of(block.offsets[:-1], block.offsets[1:]))
    grams = text_arrays.mixed(hashes.windows(GRAM))
    low = np.uint64((1 << 24) - 1)
    least, span = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low), 1
    while 2 * span <= wide:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < wide:
        least = np.minimum(least[:span - wide], least[wide - span:])

    sizes = np.diff(block.offsets)
    rows = np.repeat(np.arange(block.rows), np.maximum(sizes - WIDTH + 1, 0))
    firsts = np.cumsum(np.maximum(sizes - WIDTH + 1, 0)) - np.maximum(sizes - WIDTH + 1, 0)
    at = np.arange(len(rows)) - firsts[rows] + block.offsets[rows]
    least = least[at]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])
    begin = np.flatnonzero(new)
    start, row, counts = at[begin], rows[begin], np.diff(np.append(begin, len(rows)))
    anchors = ((least[begin] & low).astype(np.int64) - start) & int(low)
    return {"docs": docs[row], "marks": marks[row].view(np.int64), "starts": (start - block.offsets[row]).astype(np.int32),
            "counts": counts.astype(np.int32), "anchors": anchors.astype(np.int32), "grams": grams[start + anchors],
            "contents": text_arrays.mixed(hashes.of(start, start + counts + WIDTH - 1))}


def _settle(rows: Columns) -> tuple[Columns, Columns]:
    """The earliest of the pieces with equal bytes, ordered by anchor, and all later ones."""
    rows = _take(rows, np.lexsort((rows["starts"], rows["marks"], rows["docs"], rows["contents"], rows["grams"])))
    count = len(rows["docs"])
    new = np.ones(count, dtype=bool)
    new[1:] = (rows["grams"][1:] != rows["grams"][:-1]) | (rows["contents"][1:] != rows["contents"][:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(count), 0)) if count else np.empty(0, np.int64)
    # a repeated row of the table is the same piece and not a later one
    same = np.all([rows[c] == rows[c][first] for c in ("docs", "marks", "starts")], axis=0) if count else new
    return _take(rows, np.flatnonzero(new)), _take(rows, np.flatnonzero(~same))


def _shared(grams: np.ndarray) -> np.ndarray:
    """Places of the sorted ``grams`` that occur more than once."""
    shared = np.zeros(len(grams), dtype=bool)
    shared[1:] = grams[1:] == grams[:-1]
    shared[:-1] |= shared[1:]
    return np.flatnonzero(shared)


def _by_document(rows: Columns, buckets: int) -> np.ndarray:
    return (text_arrays.mixed(rows["docs"].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)


def _cutter(buckets: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in text_arrays.blocks(batch.column("text")):
                opened, repeated = _settle(_pieces(block, ids[block.first:block.first + block.rows]))
                yield _pack(opened, (opened["grams"] % np.uint64(buckets)).astype(np.int64), False, PIECE)
                yield _pack({c: repeated[c] for c in REPEAT}, _by_document(repeated, buckets), True, PIECE)
    return cut


def _matcher(buckets: int):
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            known = _unpack([batch], REPEAT, True)
            yield _pack(known, _by_document(known, buckets), True, PIECE)
        opened, repeated = _settle(_unpack(held, PIECE, False))
        yield _pack({c: repeated[c] for c in REPEAT}, _by_document(repeated, buckets), True, PIECE)
        opened = _take(opened, _shared(opened["grams"]))
        yield _pack(opened, _by_document(opened, buckets), False, PIECE)
    return matched


def _per_document(names, settled: bool):
    """Rows of one document each, with its pieces or repeats as arrays ordered by start."""
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _unpack(list(batches), names, settled)
        rows = _take(rows, np.lexsort((rows["starts"], rows["marks"], rows["docs"])))
        docs, marks = rows["docs"], rows["marks"]
        firsts = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (marks[1:] != marks[:-1]))) if len(docs) else np.empty(0, np.int64)
        ends = np.append(firsts[1:], len(docs))
        for part in range(0, len(firsts), 5000):
            a, b = firsts[part:part + 5000], ends[part:part + 5000]
            lists = [pa.array([rows[c][x:y].tobytes() for x, y in zip(a, b)], pa.binary()) for c in names[2:]]
            yield pa.RecordBatch.from_arrays([pa.array(docs[a]), pa.array(marks[a]), *lists], names=["piece_doc", "piece_mark", *names[2:]])
    return gathered


def _document_rows(packed: DataFrame, names, settled: bool, buckets: int) -> DataFrame:
    schema = "piece_doc long, piece_mark long, " + ", ".join(f"{c} binary" for c in names[2:])
    return (packed.filter(F.col("settled") == settled).select("bucket", "settled", *names).repartitionById(buckets, F.col("bucket").cast("int"))
            .mapInArrow(_per_document(names, settled), schema))


OPEN = ("docs", "marks", "starts", "counts", "anchors", "grams")
FETCHED = (*OPEN, "bytes")


def _fetcher(buckets: int):
    """Attach the bytes of the open pieces to them."""
    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_arrays.blocks(batch.column("text")):
                own = batch.slice(block.first, block.rows)
                lists = {c: own.column(c).to_pylist() for c in OPEN[2:]}
                marks = text_arrays.mixed(text_arrays.ByteHashes(block.data).of(block.offsets[:-1], block.offsets[1:])).view(np.int64)
                use = np.flatnonzero(marks == own.column("piece_mark").to_numpy())  # else another text with this id
                if not len(use):
                    continue
                sizes = [len(lists["starts"][i]) // 4 for i in use]
                rows = {c: np.frombuffer(b"".join(lists[c][i] for i in use), PIECE[c]) for c in OPEN[2:]}
                rows |= {"docs": np.repeat(own.column("piece_doc").to_numpy()[use], sizes), "marks": np.repeat(marks[use], sizes)}
                begin = np.repeat(block.offsets[use], sizes) + rows["starts"]
                bucket = (rows["grams"] % np.uint64(buckets)).astype(np.int64)
                packed = _pack(rows, bucket, False, OPEN)
                order = np.argsort(bucket, kind="stable")
                lengths = rows["counts"][order].astype(np.int64) + WIDTH - 1
                ends = np.cumsum(lengths)
                flat = block.data[np.arange(ends[-1]) + np.repeat(begin[order] - ends + lengths, lengths)]
                last = np.cumsum(np.unique(bucket, return_counts=True)[1]) - 1
                cuts = np.append(0, ends[last])
                yield packed.append_column("bytes", pa.array([flat[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))
    return fetched


def _stretches(data: np.ndarray, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Hashes of the stretches of ``size`` bytes from ``starts``, which rise; a part of ``data`` is hashed at a time."""
    ends, found, a = starts + size, np.empty(len(starts), np.uint64), 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(starts, starts[a] + text_arrays.BLOCK_BYTES - 2 * WIDTH)))
        low, high = starts[a], ends[a:b].max()
        found[a:b] = text_arrays.mixed(text_arrays.ByteHashes(data[low:high]).of(starts[a:b] - low, ends[a:b] - low))
        a = b
    return found


def _with_equal_cores(rows: Columns, data: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pieces that may share a window with another one.

    Every window holds one of a few stretches that lie at fixed distances from its anchor, so
    pieces without such a stretch in common have no window in common.
    """
    possible = np.zeros(len(lengths), dtype=bool)
    for back in range(0, WIDTH - GRAM, CORE_STEP):
        begin = rows["anchors"] - back
        inside = np.flatnonzero((begin >= 0) & (begin + WIDTH - CORE_STEP <= lengths))
        core = _stretches(data, firsts[inside] + begin[inside], WIDTH - CORE_STEP) ^ rows["grams"][inside]
        _, which, uses = np.unique(core, return_inverse=True, return_counts=True)
        possible[inside[uses[which] > 1]] = True
    return np.flatnonzero(possible)


def _repeated_windows(rows: Columns, data: np.ndarray, lengths: np.ndarray) -> Columns:
    """Runs of windows in the pieces that also start earlier in another one."""
    group, piece, offset = equal_windows(data, lengths, WIDTH)
    docs, marks, at = rows["docs"][piece], rows["marks"][piece], rows["starts"][piece] + offset
    order = np.lexsort((at, marks, docs, group))
    group, docs, marks, at = group[order], docs[order], marks[order], at[order]
    first = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), np.arange(len(group)), 0)) if len(group) else group
    later = np.flatnonzero((docs != docs[first]) | (marks != marks[first]) | (at != at[first]))
    later = later[np.lexsort((at[later], marks[later], docs[later]))]
    docs, marks, at = docs[later], marks[later], at[later]
    new = np.ones(len(later), dtype=bool)
    new[1:] = (docs[1:] != docs[:-1]) | (marks[1:] != marks[:-1]) | (at[1:] != at[:-1] + 1)
    begin = np.flatnonzero(new)
    return {"docs": docs[begin], "marks": marks[begin], "starts": at[begin].astype(np.int32),
            "counts": np.diff(np.append(begin, len(later))).astype(np.int32)}


def _narrowed(rows: Columns, data: np.ndarray, firsts: np.ndarray, lengths: np.ndarray, step: int) -> Iterator[tuple[Columns, np.ndarray, np.ndarray]]:
    """Cut pieces with one anchor to the windows that start at ``step`` neighbouring distances before it.

    All windows of such a part hold the stretch of WIDTH - step + 1 bytes that lies at one distance from
    the anchor, so only parts with equal stretches can have windows in common. The stretch's hash takes the
    place of the anchor's.
    """
    for back in range(0, WIDTH - GRAM + 1, step):
        core = rows["anchors"] - back
        begin, end = np.maximum(core - step + 1, 0), np.minimum(core + WIDTH, lengths)
        use = np.flatnonzero((core >= 0) & (end - begin >= WIDTH))
        part, begin, size = _take(rows, use), begin[use], (end - begin)[use]
        starts = firsts[use] + begin
        part |= {"starts": (part["starts"] + begin).astype(np.int32), "counts": (size - WIDTH + 1).astype(np.int32),
                 "anchors": (part["anchors"] - begin).astype(np.int32), "grams": _stretches(data, firsts[use] + core[use], WIDTH - step + 1)}
        yield part, starts, size


def _compare(rows: Columns, data: np.ndarray, firsts: np.ndarray, lengths: np.ndarray, step: int = CORE_STEP) -> Iterator[Columns]:
    """Repeated windows of pieces of which those with equal grams may have some in common.

    A group of more than MERGE_BYTES is divided by stretches around the anchor, and those of its parts
    that are still as large by longer ones, at last by whole windows. Equal parts are settled on the way.
    """
    order = np.argsort(rows["grams"], kind="stable")
    grams, sizes = rows["grams"][order], lengths[order]
    bounds = np.append(np.flatnonzero(np.append(True, grams[1:] != grams[:-1])), len(grams)) if len(grams) else np.zeros(1, np.int64)
    ends, a = np.append(0, np.cumsum(sizes))[bounds], 0
    while a < len(bounds) - 1:
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + MERGE_BYTES, side="right")) - 1)
        part = np.sort(order[bounds[a]:bounds[b]])
        if ends[b] - ends[a] <= MERGE_BYTES or len(part) == 1:
            size = lengths[part]
            flat = data[np.arange(size.sum()) + np.repeat(firsts[part] - np.cumsum(size) + size, size)]
            yield _repeated_windows(_take(rows, part), flat, size)
        else:
            for own, starts, size in _narrowed(_take(rows, part), data, firsts[part], lengths[part], step):
                own |= {"contents": _stretches(data, starts, size), "places": starts}
                opened, repeated = _settle(own)
                yield {c: repeated[c] for c in REPEAT}
                if step > 1:
                    opened = _take(opened, _shared(opened["grams"]))
                    opened = _take(opened, np.argsort(opened["places"], kind="stable"))
                    yield from _compare(opened, data, opened["places"], opened["counts"].astype(np.int64) + WIDTH - 1, max(1, step // 4))
        a = b


def _comparer(buckets: int):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        rows = _unpack(held, OPEN, False)
        data = np.frombuffer(b"".join(x for b in held for x in b.column("bytes").to_pylist()), np.uint8)
        lengths = rows["counts"].astype(np.int64) + WIDTH - 1
        firsts = np.cumsum(lengths) - lengths
        keep = _with_equal_cores(rows, data, firsts, lengths)
        for found in _compare(_take(rows, keep), data, firsts[keep], lengths[keep]):
            yield _pack(found, _by_document(found, buckets), True, REPEAT)
    return compared


def _remover(names: list[str], as_text: bool):
    """Cut repeated windows out of the column text; ``names`` are the columns to hand on."""
    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_arrays.blocks(batch.column("text")):
                own = batch.slice(block.first, block.rows)
                starts, counts = own.column("piece_starts").to_pylist(), own.column("piece_counts").to_pylist()
                left, gone, spans = [], np.zeros(block.rows, np.int64), np.zeros(block.rows, np.int64)
                for i in range(block.rows):
                    data = block.data[block.offsets[i]:block.offsets[i + 1]]
                    if starts[i]:
                        begin = np.frombuffer(starts[i], np.int32)
                        change = np.zeros(len(data) + 1, np.int32)
                        np.add.at(change, begin, 1)
                        np.add.at(change, begin + np.frombuffer(counts[i], np.int32) + WIDTH - 1, -1)
                        cover = np.cumsum(change[:-1]) > 0
                        gone[i], spans[i] = cover.sum(), np.count_nonzero(cover[1:] & ~cover[:-1]) + cover[0]
                        data = data[~cover]
                    left.append(data.tobytes().decode("utf-8", "ignore") if as_text else data.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(c) for c in names), pa.array(left, pa.string() if as_text else pa.binary()), pa.array(gone), pa.array(spans)],
                    names=[*names, "left_text" if as_text else "left_bytes", "n_removed", "n_spans"])
    return removed


def remove_repeats(spark: SparkSession, docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Add left_bytes, n_removed and n_spans to every row of ``docs`` (doc_id, text).

    Removed is each byte of the UTF-8 text that lies in a window of ``WIDTH`` bytes which also
    starts earlier: in a document with a smaller id, or further ahead in the same one. Windows are
    judged on the texts as they are, and never reach across documents. left_bytes may hold parts
    of characters at the cuts; ``as_text`` gives left_text without them instead.

    Null texts are empty. Repeated rows count as one document and get the same result; of different
    texts with one id, one counts as earlier. Rows without an id neither lose text nor cause others
    to. Columns with the names of the new ones are replaced.
    """
    folder = workspace(spark, "repeated-text")
    docs = docs.drop("left_bytes", "left_text", "n_removed", "n_spans")
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES)

    cut = texts.mapInArrow(_cutter(buckets), _schema(PIECE)).repartitionById(buckets, F.col("bucket").cast("int"))
    cut.mapInArrow(_matcher(buckets), _schema(PIECE)).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    opened = _document_rows(pieces, OPEN, False, buckets)
    fetched = texts.join(opened, F.col("doc_id") == F.col("piece_doc")).mapInArrow(_fetcher(buckets), _schema(FETCHED))
    fetched.repartitionById(buckets, F.col("bucket").cast("int")).mapInArrow(_comparer(buckets), _schema(REPEAT)).write.parquet(f"{folder}/windows")

    repeats = pieces.select("bucket", "settled", *REPEAT).union(spark.read.parquet(f"{folder}/windows"))
    repeats = _document_rows(repeats, REPEAT, True, buckets).withColumnsRenamed({"starts": "piece_starts", "counts": "piece_counts"})
    mark = "repeated_text_mark"
    rows = docs.mapInArrow(_marker(docs.columns), T.StructType([*docs.schema.fields, T.StructField(mark, T.LongType())]))
    joined = rows.join(repeats, (F.col("doc_id") == F.col("piece_doc")) & (F.col(mark) == F.col("piece_mark")), "left")
    left = T.StructField("left_text", T.StringType()) if as_text else T.StructField("left_bytes", T.BinaryType())
    schema = T.StructType([*docs.schema.fields, left, T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])
    return joined.select(*docs.columns, "piece_starts", "piece_counts").mapInArrow(_remover(docs.columns, as_text), schema)


def _marker(names: list[str]):
    """Add the hash of the text, which tells rows with one id apart."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_arrays.blocks(batch.column("text")):
                marks = text_arrays.mixed(text_arrays.ByteHashes(block.data).of(block.offsets[:-1], block.offsets[1:])).view(np.int64)
                own = batch.slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(marks)], names=[*names, "repeated_text_mark"])
    return marked


def repeat_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Length, removed bytes and runs, and a digest of what is left of every text of ``docs``."""
    found = remove_repeats(spark, docs.select("doc_id", "text"))
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
                        F.sha2("left_bytes", 256).alias("kept_sha256"))


def drop_repeated_text(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of their texts; n_chars, if there, follows.

    Documents without repeats are unchanged. What is left of a character cut in two goes as well,
    and so do documents of which nothing is left.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    held = docs.select("doc_id", "text", *([F.struct(*others).alias("others")] if others else []))
    found = remove_repeats(spark, held, as_text=True)
    changed = F.col("n_removed") > 0
    new = {"doc_id": F.col("doc_id"), "text": F.when(changed, F.col("left_text")).otherwise(F.col("text"))}
    for name in others:
        new[name] = F.col("others")[name]
    if "n_chars" in others:
        new["n_chars"] = F.when(changed, F.char_length("left_text").cast("long")).otherwise(new["n_chars"])
    return found.filter(~changed | (F.col("left_text") != "")).select(*(new[c].alias(c) for c in docs.columns))
