"""Near-duplicate documents by bottom-k sketches.

One hash function orders the word shingles of a document; its ``SKETCH``
smallest hashes are the sketch.  Inverted lists of the retained values bring
together documents that may overlap:

* A value that one document alone retains matches nothing, so it is dropped,
  and with it every document that has too few shared values left to reach the
  threshold.
* The others enter the lists of their rarest shared values only, as many as a
  similar pair cannot avoid to have in common.

Links are confirmed on the full shingle sets.  First each list is compared with
its smallest member, which connects most copies.  Then only pairs that are not
connected yet are compared, in tiles of bounded size, so a group of thousands of
copies never becomes thousands squared rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm import columns
from greenledger.llm.graph import components
from greenledger.llm.shipping import map_batches, map_groups

SKETCH = 64
TILE = 512
MARGIN = 4.5
#: Up to this many ids (about 200 MB) are sent to every executor, so that texts are picked where they are read; with more, texts are shuffled.
SENT_IDS = 4_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every document.

    ASCII letters count in lower case.  A document with fewer than ``words``
    words has its whole word sequence as its one shingle; one without words has none.
    """
    for i, j in columns.slices(offsets):
        raw = columns.lower_ascii(data[offsets[i] : offsets[j]])
        at = offsets[i : j + 1] - offsets[i]
        start, end, doc = columns.word_spans(raw, at)
        hashes = columns.span_hashes(columns.prefix_hashes(raw), start, end)
        shingles, first = columns.windows(hashes, doc, words)
        cut = np.searchsorted(doc[first], np.arange(j - i + 1))
        word_cut = np.searchsorted(doc, np.arange(j - i + 1))
        for k in range(j - i):
            own = shingles[cut[k] : cut[k + 1]]
            if len(own):
                yield np.unique(own)
            else:
                few = hashes[word_cut[k] : word_cut[k + 1]]
                whole = columns.windows(few, np.zeros(len(few)), len(few))[0] if len(few) else few
                yield whole + np.uint64(len(few))


def needed(size: int, threshold: float) -> int:
    """How many of its retained values a document must share with any document as similar as ``threshold``.

    Exact where the whole set is retained by both sides, and otherwise the
    expected share less ``MARGIN`` standard deviations.
    """
    kept = min(size, SKETCH)
    if size <= SKETCH * threshold:
        return max(1, math.ceil(threshold * size - 1e-9))
    return max(1, math.ceil(kept * (threshold - MARGIN * math.sqrt(threshold * (1 - threshold) / SKETCH))))


def sketches(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set, the retained values and how many must be shared.

    Half of each retained value's bits travel: two values that agree in them only add a comparison.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, high, low, kept, need = [], [], [], [], []
            for s in shingle_sets(*columns.utf8(batch.column(1)), words):
                digest = hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                n.append(len(s))
                high.append(int.from_bytes(digest[:8], "little", signed=True))
                low.append(int.from_bytes(digest[8:], "little", signed=True))
                kept.append(s[:SKETCH].astype(np.uint32).view(np.int32))
                need.append(needed(len(s), threshold))
            sizes = np.concatenate([[0], np.cumsum([len(k) for k in kept])]).astype(np.int32)
            values = np.concatenate([*kept, np.zeros(0, np.int32)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n, pa.int64()),
                    pa.array(high, pa.int64()),
                    pa.array(low, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(sizes), pa.array(values)),
                    pa.array(need, pa.int32()),
                ],
                ["doc_id", "n_shingles", "high", "low", "kept", "need"],
            )

    schema = "doc_id long, n_shingles long, high long, low long, kept array<int>, need int"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)


def inverted_lists(reps: DataFrame) -> DataFrame:
    """(value, id): each document under its rarest shared values, as many as no similar document can all miss."""
    entries = reps.select("id", "need", F.explode("kept").alias("value"))
    shared = entries.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    by_id = entries.join(shared, "value").groupBy("id", "need").agg(F.sort_array(F.collect_list(F.struct("docs", "value"))).alias("own"))
    prefix = by_id.where(F.size("own") >= F.col("need")).select("id", F.explode(F.slice("own", 1, F.size("own") - F.col("need") + 1)).alias("e"))
    return prefix.select("id", F.col("e.value").alias("value")).distinct()


def _full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, own): the whole sorted shingle set of the documents in ``ids``, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TILE):
                some = batch.slice(at, TILE)
                own = [s.tobytes() for s in shingle_sets(*columns.utf8(some.column(1)), words)]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(own, pa.binary())], ["id", "own"])

    ids = columns.stage(ids, "compared_documents")
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi")
    return map_batches(texts, run, "id long, own binary")


def similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether common / union reaches the threshold, in whole numbers."""
    return 100 * common >= round(100 * threshold) * (a + b - common)


def _overlapping(pairs: DataFrame, reps: DataFrame) -> DataFrame:
    """The pairs (a, b) that share as many retained values as similar documents must."""
    left = reps.select(F.col("id").alias("a"), F.col("kept").alias("x"), F.col("need").alias("m"))
    right = reps.select(F.col("id").alias("b"), F.col("kept").alias("y"), F.col("need").alias("n"))
    enough = F.size(F.array_intersect("x", "y")) >= F.greatest("m", "n")
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def _confirm(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                # The k smallest values of both sketches together estimate the similarity; far-off pairs stop here.
                both = np.union1d(x[:SKETCH], y[:SKETCH])[:SKETCH]
                hits = np.isin(both, x[:SKETCH], assume_unique=True) & np.isin(both, y[:SKETCH], assume_unique=True)
                if hits.sum() < needed(len(both), threshold) and min(len(x), len(y)) > SKETCH:
                    keep.append(False)
                    continue
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(bool(similar(common, len(x), len(y), threshold)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("own").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("own").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
    return map_batches(both, run, "a long, b long")


def _overlaps(tile: pa.Table, sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every probe of a tile: its row, the rows of other components, and how many values it shares with each."""
    labels, probe = tile["label"].to_numpy(), tile["probe"].to_numpy(zero_copy_only=False)
    home, probes = np.flatnonzero(~probe), np.flatnonzero(probe)
    if not len(home) or not len(probes):
        return
    rows = [sets[k] for k in home]
    vocabulary, codes = np.unique(np.concatenate(rows), return_inverse=True)
    begins = np.concatenate([[0], np.cumsum([len(r) for r in rows])[:-1]])
    for p in probes:
        at = np.minimum(np.searchsorted(vocabulary, sets[p]), len(vocabulary) - 1)
        flag = np.zeros(len(vocabulary), np.int32)
        flag[at[vocabulary[at] == sets[p]]] = 1
        other = labels[home] != labels[p]
        yield p, home[other], np.add.reduceat(flag[codes], begins)[other]


def _promising(tile: pa.Table) -> pa.Table:
    """The rows of one tile whose retained values leave a link to another component possible."""
    need = tile["need"].to_numpy()
    kept = tile["kept"].combine_chunks()
    values, offsets = kept.values.to_numpy(), kept.offsets.to_numpy()
    stay = np.zeros(len(tile), bool)
    for p, rows, common in _overlaps(tile, [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]):
        hit = rows[common >= np.maximum(need[rows], need[p])]
        stay[hit] = True
        stay[p] |= len(hit) > 0
    return tile.select(["hub", "i", "j", "id", "label", "probe"]).filter(pa.array(stay))


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Links between the probes and the other rows of one tile that are not connected yet."""
    ids, a, b = tile["id"].to_numpy(), [], []
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile["own"]]
    sizes = np.array([len(s) for s in sets])
    for p, rows, common in _overlaps(tile, sets):
        hit = rows[similar(common, sizes[rows], sizes[p], threshold)]
        a += [ids[p]] * len(hit)
        b += ids[hit].tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _unconnected(lists: DataFrame, labels: DataFrame, reps: DataFrame) -> DataFrame:
    """Tiles (hub, i, j) of documents that share a list but no component yet.

    In each list the most frequent component is the hub; every pair left has at
    least one document outside it.  Documents outside (probes) meet all rows of
    their hub's lists in tiles of about ``TILE`` by ``TILE``.  Rows without a
    partner that shares enough retained values leave their tile.
    """
    named = lists.join(labels, "id", "left").select("value", "id", F.coalesce("component", "id").alias("label"))
    counts = named.groupBy("value", "label").agg(F.count("*").alias("n"))
    hubs = counts.groupBy("value").agg(F.max(F.struct("n", "label"))["label"].alias("hub"), F.count("*").alias("kinds")).where("kinds > 1")
    rows = named.join(hubs, "value").select("hub", "id", "label").distinct()
    sizes = rows.groupBy("hub").agg(
        F.ceil(F.count("*") / TILE).alias("homes"), F.ceil(F.count_if(F.col("label") != F.col("hub")) / TILE).alias("tiles")
    )
    rows = rows.join(sizes, "hub")
    spread = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    homes = rows.select("hub", "id", "label", F.lit(False).alias("probe"), own("homes").alias("i"), F.explode(spread("tiles")).alias("j"))
    probes = rows.where("label <> hub").select("hub", "id", "label", F.lit(True).alias("probe"), F.explode(spread("homes")).alias("i"), own("tiles").alias("j"))
    tiles = homes.union(probes).join(reps, "id").groupBy("hub", "i", "j")
    return map_groups(tiles, _promising, "hub long, i long, j long, id long, label long, probe boolean")


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id reachable over links), kept.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``threshold``.  Documents without words are
    linked with nothing.  Rows that repeat a doc_id count as linked.  A null
    doc_id takes no part: its component is null and the row is kept.  Columns
    other than ``doc_id`` and ``text`` are ignored; an empty table gives an empty result.
    """
    rows = columns.stage(sketches(docs, words, threshold), "sketches")
    usable = rows.where("doc_id is not null and n_shingles > 0")
    classes = usable.groupBy("high", "low").agg(F.min("doc_id").alias("class_id"))
    reps = usable.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    reps = columns.stage(reps.select(F.col("doc_id").alias("id"), "kept", "need"), "distinct_sketches")
    lists = columns.stage(inverted_lists(reps), "inverted_lists")
    centres = lists.groupBy("value").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = lists.join(centres, "value").where("id <> a").select("a", F.col("id").alias("b")).distinct()
    stars = columns.stage(_overlapping(stars, reps), "candidates")
    sets = columns.stage(_full_sets(docs, stars.select(F.explode(F.array("a", "b")).alias("id")).distinct(), words), "shingle_sets")
    links = columns.stage(_confirm(stars, sets, threshold), "links")
    tiles = columns.stage(_unconnected(lists, components(links), reps), "tiles")
    sets = _full_sets(docs, tiles.select("id").distinct(), words)
    compared = tiles.join(sets, "id").groupBy("hub", "i", "j")
    more = columns.stage(map_groups(compared, lambda tile: _compare_tile(tile, threshold), "a long, b long"), "links")
    found = components(links.union(more))
    by_class = classes.join(found, F.col("id") == F.col("class_id"), "left").select(
        "high", "low", F.coalesce("component", "class_id").alias("component_id")
    )
    linked = usable.join(by_class, ["high", "low"]).select("doc_id", "n_shingles", "component_id")
    alone = rows.where("doc_id is null or n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
