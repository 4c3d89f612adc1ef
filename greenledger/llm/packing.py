"""Token sequences of near-equal length by multiway differencing.

Documents are hashed to bins of about ``BIN_TOKENS`` tokens, and every bin is
packed by itself.  In a bin, each document starts as a partition of its own with
one filled window; the two partitions with the largest imbalance are merged, the
fullest window of one with the emptiest of the other, until one partition is
left (Karmarkar and Karp's differencing, for many windows).  The number of
windows rises with every capacity the tokens exceed.  What a single window still
holds beyond its capacity is cut off and fills windows with room.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm import columns, tokens
from greenledger.llm.shipping import map_batches, map_groups

BIN_TOKENS = 1 << 20
BYTES_PER_TOKEN = 2.5
BIN_DOCS = 200_000
#: Texts far shorter than a window go in bundles, so that differencing handles few items however many texts there are.
BUNDLES_PER_WINDOW = 64

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def difference(sizes: list[int], n: int) -> list[list[int]]:
    """Split the items into ``n`` groups with near-equal sums; returns the item indexes of each group."""
    if not sizes:
        return [[] for _ in range(n)]
    if n == 1:
        return [list(range(len(sizes)))]
    children: list[tuple[int, int]] = []
    heap = []
    for k, size in enumerate(sizes):
        sums, nodes = np.zeros(n, np.int64), np.full(n, -1, np.int64)
        sums[0], nodes[0] = size, k
        heap.append((-size, k, sums, nodes))
    heapq.heapify(heap)
    items = turn = len(sizes)
    while len(heap) > 1:
        _, _, a, p = heapq.heappop(heap)
        _, _, b, q = heapq.heappop(heap)
        b, q = b[::-1], q[::-1]
        sums, nodes = a + b, np.maximum(p, q)
        for k in np.flatnonzero((p >= 0) & (q >= 0)).tolist():
            nodes[k] = items + len(children)
            children.append((int(p[k]), int(q[k])))
        order = np.argsort(-sums, kind="stable")
        sums, nodes = sums[order], nodes[order]
        turn += 1
        heapq.heappush(heap, (int(sums[-1] - sums[0]), turn, sums - sums[-1], nodes))
    groups = []
    for node in heap[0][3].tolist():
        group, open_nodes = [], [node] if node >= 0 else []
        while open_nodes:
            top = open_nodes.pop()
            if top < items:
                group.append(top)
            else:
                open_nodes.extend(children[top - items])
        groups.append(group)
    return groups


def pack_lengths(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document index, start, length, window, offset) that hold every token of every document once."""
    pieces, rest, window = [], [], 0
    for k, n in enumerate(lengths):
        for start in range(0, n - n % capacity, capacity):
            pieces.append((k, start, capacity, window, 0))
            window += 1
        if n % capacity:
            rest.append((k, n - n % capacity, n % capacity))
    if not rest:
        return pieces
    bundles: list[list[int]] = [[]]
    size = 0
    for r, (_, _, n) in enumerate(rest):
        bundles[-1].append(r)
        size += n
        if size >= capacity // BUNDLES_PER_WINDOW:
            bundles.append([])
            size = 0
    bundles = [b for b in bundles if b]
    sizes = [sum(rest[r][2] for r in b) for b in bundles]
    groups = [[r for b in group for r in bundles[b]] for group in difference(sizes, -(-sum(sizes) // capacity))]
    spare: list[tuple[int, int, int]] = []
    room: list[tuple[int, int]] = []
    for group in groups:
        used = 0
        for k, start, n in (rest[g] for g in group):
            fits = min(n, capacity - used)
            if fits:
                pieces.append((k, start, fits, window, used))
                used += fits
            if n > fits:
                spare.append((k, start + fits, n - fits))
        if used < capacity:
            room.append((window, used))
        window += 1
    while spare:
        k, start, n = spare.pop()
        window, used = room.pop()
        fits = min(n, capacity - used)
        pieces.append((k, start, fits, window, used))
        if n > fits:
            spare.append((k, start + fits, n - fits))
        if used + fits < capacity:
            room.append((window, used + fits))
    return pieces


def _pack_bin(table: pa.Table, capacity: int, dtype: np.dtype) -> pa.Table:
    table = table.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    ids = [np.frombuffer(x.as_buffer(), dtype).astype("<u4") for x in table["ids"]]
    doc_id, number = table["doc_id"].to_pylist(), table["bin"][0].as_py()
    pieces = pack_lengths([len(x) for x in ids], capacity)
    at = list(zip(*pieces, strict=True)) if pieces else [[]] * 5
    return pa.table(
        {
            "doc_id": pa.array([doc_id[k] for k in at[0]], pa.int64()),
            "start": pa.array(at[1], pa.int64()),
            "length": pa.array(at[2], pa.int64()),
            "ids": pa.array([ids[k][s : s + n].tobytes() for k, s, n, _, _ in pieces], pa.binary()),
            "doc_tokens": pa.array([len(ids[k]) for k in at[0]], pa.int64()),
            "sequence_id": pa.array([(number << 32) + w for w in at[3]], pa.int64()),
            "offset": pa.array(at[4], pa.int64()),
        }
    )


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Sequences of at most ``capacity`` tokens, as pieces of documents.

    Every document is its text's token ids and then ``end_id``; null and empty
    texts have the end id alone.  Returns per piece: doc_id, start (the
    document's ids before it), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset in the sequence.  Rows that repeat a
    doc_id are packed as documents of their own.  An empty table gives none.
    """
    size, n = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    bins = int(max((size + n) / (BIN_TOKENS * BYTES_PER_TOKEN), n / BIN_DOCS)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer_path)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [x + end for x in encoder.encode(part.column(2).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(ids, pa.binary())], ["bin", "doc_id", "ids"])

    keyed = columns.row_keys(docs).select(
        F.pmod(F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(F.xxhash64("_id", "_row")), F.lit(bins)).alias("bin"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    )
    encoded = map_batches(keyed, run, "bin long, doc_id long, ids binary")
    return map_groups(encoded.groupBy("bin"), lambda t: _pack_bin(t, capacity, tokens.encoder(tokenizer_path).dtype), PIECES)
