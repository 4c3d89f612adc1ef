"""Byte strings that occur more than once in a corpus, found with suffix arrays.

1. Every start of a ``length``-byte string gets an anchor, the smallest hash of
   the short grams inside the string.  Equal strings have equal anchors, and
   neighbouring starts mostly share theirs, so a document becomes a few runs.
2. Only runs whose anchor occurs elsewhere can hold a repeated string.  Equal
   runs travel once, with their number.
3. Runs with the same anchor meet in one shard.  The shard's suffix array, sorted to
   ``length`` bytes, shows which strings repeat.
4. An anchor with very many different runs is split over shards.  Those also hand on
   sorted fingerprints of their strings, and binary search in the fingerprints
   of the other shards finds what repeats across them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm import columns
from greenledger.llm.shipping import map_batches, map_groups
from greenledger.llm.suffixes import prefix_ranks

GRAM = 32
SHARD_BYTES = 1 << 19
SPLIT_RUNS = 500
BUCKET_STRINGS = 1 << 18

_RUNS = "_id long, _row long, start long, n long, anchor long, digest long, again boolean"
_FOUND = "anchor long, digest long, first long, last long, bucket int, prints binary, places binary"


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``size`` neighbours, by doubling."""
    width = 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same anchor: document, start, number, anchor, digest, and whether the
    anchor occurs twice in the run itself."""
    width = length - GRAM + 1
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    prefix = columns.prefix_hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = columns.span_hashes(prefix, at, at + GRAM)
    anchors = _sliding(grams, width, np.minimum)
    long_docs = np.flatnonzero(np.diff(offsets) >= length)
    if not len(long_docs):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    begin, stop = offsets[long_docs], offsets[long_docs + 1] - length + 1
    new = np.ones(len(anchors) + 1, bool)
    new[1:-1] = anchors[1:] != anchors[:-1]
    new[begin] = new[stop] = True
    edges = np.flatnonzero(new)
    owner = np.searchsorted(begin, edges, "right") - 1
    inside = (owner >= 0) & (edges < stop[owner])
    start, end = edges[inside], edges[np.flatnonzero(inside) + 1]
    doc, anchor = long_docs[owner[inside]], anchors[start]
    digest = columns.span_hashes(prefix, start, end + length - 1)

    widest = _sliding(np.concatenate([np.zeros(width - 1, np.uint64), anchors, np.zeros(width - 1, np.uint64)]), width, np.maximum)
    chosen = np.flatnonzero(widest == grams)
    low, high = np.searchsorted(chosen, start), np.searchsorted(chosen, end + width - 1)
    hits = np.zeros(len(start), np.int64)
    todo = np.flatnonzero(low < high)
    while len(todo):
        hits[todo] += grams[chosen[low[todo]]] == anchor[todo]
        low[todo] += 1
        todo = todo[(low[todo] < high[todo]) & (hits[todo] < 2)]
    return doc, start - offsets[doc], end - start, anchor.view(np.int64), digest.view(np.int64), hits > 1


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            data, offsets = columns.utf8(batch.column(2))
            for i, j in columns.slices(offsets):
                doc, *found = anchor_runs(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], length)
                own = [pa.array(x) for x in (ids[i + doc.astype(int)], rows[i + doc.astype(int)], *found[:-1], found[-1].astype(bool))]
                yield pa.RecordBatch.from_arrays(own, ["_id", "_row", "start", "n", "anchor", "digest", "again"])

    return map_batches(docs.select("_id", "_row", "_text"), run, _RUNS)


def _segments(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of one copy of every wanted run."""
    schema = "shard long, anchor long, digest long, n long, places long, split boolean, bytes binary"
    lists = wanted.groupBy("_id", "_row").agg(F.collect_set(F.struct("start", "shard", "anchor", "digest", "n", "places", "split")).alias("own"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0), batch.column(1), strict=True):
                own, raw = pa.Table.from_struct_array(row.values), text.as_buffer()
                cuts = [raw.slice(s, n + length - 1).to_pybytes() for s, n in zip(own["start"].to_pylist(), own["n"].to_pylist(), strict=True)]
                kept = own.drop_columns(["start"]).append_column("bytes", pa.array(cuts, pa.binary()))
                yield from kept.to_batches()

    return map_batches(docs.join(lists, ["_id", "_row"]).select("own", F.col("_text").cast("binary")), run, schema)


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every stretch of true flags."""
    edge = np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def _search_shard(shard: pa.Table, length: int, buckets: int) -> pa.Table:
    """Repeated strings of one shard as ranges of starts, and the fingerprints that other shards need."""
    text = np.frombuffer(b"".join(shard["bytes"].to_pylist()), np.uint8)
    n, places = shard["n"].to_numpy(), shard["places"].to_numpy()
    anchor, digest = shard["anchor"].to_numpy(), shard["digest"].to_numpy()
    begin = np.concatenate([[0], np.cumsum(n + length - 1)[:-1]])
    run = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(run)) + np.repeat(begin - (np.cumsum(n) - n), n)
    group = prefix_ranks(text, length)[at]
    repeated = np.bincount(group, places[run])[group] > 1

    first, last = _ranges(np.insert(repeated, np.cumsum(n)[:-1], False))
    gaps = run[np.clip(np.searchsorted(np.arange(len(run)) + run, first), 0, len(run) - 1)]
    shift = (np.cumsum(n) - n)[gaps] + gaps
    rows = {
        "anchor": anchor[gaps], "digest": digest[gaps], "first": first - shift, "last": last - shift, "bucket": np.full(len(gaps), -1, np.int32),
    }
    out = pa.table(rows).append_column("prints", pa.nulls(len(gaps), pa.binary())).append_column("places", pa.nulls(len(gaps), pa.binary()))
    split = shard["split"].to_numpy()[run]
    if not split.any():
        return out

    starts = at[split]
    prints = columns.span_hashes(columns.prefix_hashes(text), starts, starts + length)
    own = run[split]
    where = np.stack([anchor[own], digest[own], starts - begin[own], repeated[split]], 1)
    _, one = np.unique(prints, return_index=True)
    prints, where = prints[one], where[one]
    cut = np.searchsorted(prints, np.array([k * (1 << 64) // buckets for k in range(1, buckets)], np.uint64))
    some = [(k, p.tobytes(), w.tobytes()) for k, (p, w) in enumerate(zip(np.split(prints, cut), np.split(where, cut), strict=True)) if len(p)]
    none = pa.nulls(len(some), pa.int64())
    shared = pa.table([none] * 4 + [pa.array([s[0] for s in some], pa.int32())] + [pa.array([s[k] for s in some], pa.binary()) for k in (1, 2)], out.schema.names)
    return pa.concat_tables([out, shared])


def _across_shards(bucket: pa.Table) -> pa.Table:
    """Strings that are alone in their shard but also occur in another, by binary search in its fingerprints."""
    prints = [np.frombuffer(x.as_buffer(), np.uint64) for x in bucket["prints"]]
    where = [np.frombuffer(x.as_buffer(), np.int64).reshape(-1, 4) for x in bucket["places"]]
    merged = np.sort(np.concatenate(prints))
    hits = [w[(np.searchsorted(merged, p, "right") - np.searchsorted(merged, p) > 1) & (w[:, 3] == 0)] for p, w in zip(prints, where, strict=True)]
    found = np.concatenate(hits)
    return pa.table({"anchor": found[:, 0], "digest": found[:, 1], "first": found[:, 2], "last": found[:, 2]})


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(_id, _row, spans): the byte ranges of each keyed text covered by strings that also start elsewhere."""
    runs = columns.stage(_runs(docs, length), "anchor_runs")
    kinds = runs.groupBy("anchor", "digest").agg(
        F.count("*").alias("places"), F.min(F.xxhash64("_id", "_row", "start")).alias("pick"), F.max("again").alias("again")
    )
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("runs"), F.sum("places").alias("total"), F.max("again").alias("again"))
    shared = anchors.where("total > 1 or again").select("anchor", "runs")
    runs = columns.stage(runs.drop("again").join(shared, "anchor"), "shared_runs")
    kinds = runs.groupBy("anchor", "digest").agg(F.count("*").alias("places"), F.min(F.xxhash64("_id", "_row", "start")).alias("pick"))
    picked = runs.join(kinds, ["anchor", "digest"]).where(F.xxhash64("_id", "_row", "start") == F.col("pick"))
    split = F.col("runs") > SPLIT_RUNS
    size, crossing = picked.agg(F.sum(F.col("n") + length), F.sum(F.when(split, F.col("n")))).first()
    shards, buckets = int((size or 0) / SHARD_BYTES) + 1, int((crossing or 0) / BUCKET_STRINGS) + 1
    picked = picked.withColumns({"split": split, "shard": F.pmod(F.xxhash64("anchor", F.when(split, F.col("digest"))), F.lit(shards))})
    segments = _segments(docs, picked, length).groupBy("shard")
    found = columns.stage(map_groups(segments, lambda t: _search_shard(t, length, buckets), _FOUND), "repeated_strings")
    across = map_groups(found.where("bucket >= 0").groupBy("bucket"), _across_shards, "anchor long, digest long, first long, last long")
    ranges = found.where("bucket < 0").select("anchor", "digest", "first", "last").union(across)
    ranges = ranges.groupBy("anchor", "digest").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    spans = runs.select("_id", "_row", "start", "anchor", "digest").distinct().join(ranges, ["anchor", "digest"])
    moved = F.transform("ranges", lambda r: F.struct((F.col("start") + r["first"]).alias("begin"), (F.col("start") + r["last"] + length).alias("end")))
    return spans.groupBy("_id", "_row").agg(F.flatten(F.collect_list(moved)).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Each document's text without the bytes covered by ``length``-byte strings that also start elsewhere.

    Texts are taken as UTF-8 bytes, null as empty; strings never cross documents,
    and another place in the same document counts.  Returns doc_id, n_bytes,
    n_removed, n_spans (longest removed stretches) and kept, the remaining bytes.
    Repeated rows are documents of their own, so copies of a long text lose it all.
    """
    keyed = columns.row_keys(docs.select("doc_id", "text")).select("_id", "_row", "doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    whole = keyed.join(repeated_spans(keyed, length), ["_id", "_row"], "left").select("doc_id", F.col("_text").cast("binary"), "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, n_spans, kept = [], [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                raw, parts, at, cut, count = text.as_py(), [], 0, 0, 0
                own = np.sort(np.stack([c.to_numpy() for c in spans.values.flatten()], 1).view("i8,i8").ravel()) if spans.is_valid else []
                for begin, end in own:
                    if begin > at or not count:
                        parts.append(raw[at:begin])
                        count += 1
                        at = begin
                    if end > at:
                        cut += end - at
                        at = end
                parts.append(raw[at:])
                sizes.append(len(raw))
                removed.append(int(cut))
                n_spans.append(count)
                kept.append(b"".join(parts))
            columns_ = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns_, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_batches(whole, run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
