"""A file format for token ids with random access to any token.

Ids are stored as directly addressable codes: the low eight bits of every id form the
first level, the next eight bits of those ids that have any the second, and so
on.  A bitmap per level marks the ids that continue, and a directory of bit
counts tells in one step where an id continues on the next level.  Reading a token
takes one lookup per level and decodes nothing else.

A store is a folder of Parquet files in document order.  Each row is a block of
whole documents: their ids and lengths, and the codes of all their tokens.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greenledger.llm import tokens
from greenledger.llm.shipping import map_batches

BLOCK_TOKENS = 1 << 18
STEP = 512

BLOCKS = "part int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """Codes of an array of non-negative ids."""
    level, out, ids = 0, [], ids.astype(np.uint64)
    while len(ids) or not level:
        more = ids >> np.uint64(8)
        goes_on = more > 0
        bits = np.packbits(goes_on, bitorder="little")
        counts = np.add.reduceat(goes_on, np.arange(0, len(ids), STEP)) if len(ids) else np.zeros(0)
        directory = np.concatenate([[0], np.cumsum(counts)]).astype("<u4")
        out += [struct.pack("<I", len(ids)), ids.astype(np.uint8).tobytes(), bits.tobytes(), directory.tobytes()]
        ids, level = more[goes_on], level + 1
    return struct.pack("<B", level) + b"".join(out)


class TokenCodes:
    """Random access to encoded ids."""

    def __init__(self, data: bytes):
        self.levels, at = [], 1
        for _ in range(data[0]):
            (n,) = struct.unpack_from("<I", data, at)
            chunks = np.frombuffer(data, np.uint8, n, at + 4)
            bits = np.frombuffer(data, np.uint8, -(-n // 8), at + 4 + n)
            at += 4 + n + len(bits)
            directory = np.frombuffer(data, "<u4", -(-n // STEP) + 1, at)
            at += directory.nbytes
            self.levels.append((chunks, bits, directory))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = shift = 0
        for chunks, bits, directory in self.levels:
            value |= int(chunks[i]) << shift
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            begin = i // STEP * STEP
            inside = np.unpackbits(bits[begin >> 3 : (i >> 3) + 1], bitorder="little")[: i - begin]
            i, shift = int(directory[i // STEP]) + int(inside.sum()), shift + 8
        return value

    def all(self) -> np.ndarray:
        """Every id, in order."""
        below = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            ids = chunks.astype(np.uint32)
            goes_on = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            ids[goes_on] |= below << np.uint32(8)
            below = ids
        return below


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Blocks of the documents' token ids in ascending doc_id order, nulls first.

    Each document is its text's ids and then ``end_id``; null and empty texts have
    the end id alone.
    """

    def block(part: int, first: int, doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        joined = np.concatenate(ids)
        row = [part, first, len(joined), doc_ids, [len(x) for x in ids], encode_ids(joined)]
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        names = ["part", "first", "n_tokens", "doc_ids", "lengths", "codes"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer_path)
        end = np.array([end_id], encoder.dtype).tobytes()
        part, first, size, doc_ids, ids = 0, 0, 0, [], []
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                part = some.column(0)[0].as_py()
                for doc_id, own in zip(some.column(1).to_pylist(), encoder.encode(some.column(2).to_pylist()), strict=True):
                    doc_ids.append(doc_id)
                    ids.append(np.frombuffer(own + end, encoder.dtype))
                    size += len(ids[-1])
                    if size >= BLOCK_TOKENS:
                        yield block(part, first, doc_ids, ids)
                        first, size, doc_ids, ids = first + size, 0, [], []
        if ids:
            yield block(part, first, doc_ids, ids)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return map_batches(ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text"), run, BLOCKS)


def write_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the documents' token ids to a new store under ``path``."""
    encode_documents(docs, tokenizer_path, end_id).write.parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, doc_ids, lengths, codes in zip(*(batch.column(k) for k in range(4)), strict=True):
                data = TokenCodes(codes.as_py()).all().astype("<u4")
                n = np.array(lengths.as_py(), np.int64)
                ends = np.cumsum(n)
                own = [data[e - k : e].tobytes() for e, k in zip(ends, n, strict=True)]
                columns = [doc_ids.values, pa.array(begin.as_py() + ends - n), pa.array(n), pa.array(own, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    placed = blocks.join(begins, "part").select((F.col("begin") + F.col("first")).alias("begin"), "doc_ids", "lengths", "codes")
    return map_batches(placed, run, "doc_id long, start long, n_tokens long, ids binary")


def read_tokens(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """Single tokens of a store: doc_id, index and id for every distinct (doc_id, index) in ``places``.

    ``index`` counts a document's ids from 0, its end id included.  Only the blocks that hold an asked document have their
    codes looked at, and no other token is decoded.  Places outside a document, unknown documents and nulls give no row; a doc_id
    stored several times gives a row for each.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    held = blocks.select("part", "first", F.posexplode("doc_ids").alias("nth", "doc_id"))
    asked = places.select(F.col("doc_id").cast("long"), F.col("index").cast("long")).where("index >= 0").distinct()
    by_block = held.join(asked, "doc_id").groupBy("part", "first").agg(F.collect_list(F.struct("nth", "index")).alias("asked"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, lengths, data, nth, index in zip(*batch.columns, strict=True):
                codes, n = TokenCodes(data.as_py()), lengths.values.to_numpy()
                nth, index = nth.values.to_numpy(), index.values.to_numpy()
                inside = index < n[nth]
                nth, index = nth[inside], index[inside]
                ids = [codes[int(i)] for i in (np.cumsum(n) - n)[nth] + index]
                yield pa.RecordBatch.from_arrays([doc_ids.values.take(pa.array(nth)), pa.array(index), pa.array(ids, pa.int64())], ["doc_id", "index", "id"])

    found = blocks.join(by_block, ["part", "first"]).select("doc_ids", "lengths", "codes", "asked.nth", "asked.index")
    return map_batches(found, run, "doc_id long, index long, id long")
