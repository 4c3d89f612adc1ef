"""Benchmark questions hidden in documents, also with other numbers, names and units.

Texts become templates: numbers, names inside a sentence and units after a
number turn into placeholders.  Windows of template words are hashed and joined
with the benchmark's.  The words behind the placeholders must then correspond: the
same benchmark value always stands for the same value in one occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger.llm import columns
from greenledger.llm.shipping import map_batches

WINDOW = 8
MIN_PLAIN = 5
MIN_SHARE = 0.25
MAX_DRIFT = 3
#: Items that have no such window, being short or full of numbers and names, are searched for word by word if they have this many words.
MIN_WORDS = 3
FILTER_SLOTS = 1 << 20

#: Units that a number may carry.
UNITS = "mm cm m km g kg mg t l ml s min h hours minutes seconds days years miles feet inches pounds dollars euros percent usd eur"

_GAP = np.ones(256, bool)
_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?:\n")] = True


def _unit_hashes() -> np.ndarray:
    raw = np.frombuffer(UNITS.encode(), np.uint8)
    start, end, _ = columns.word_spans(raw, np.array([0, len(raw)]))
    return columns.span_hashes(columns.prefix_hashes(raw), start, end)


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per word: start, end, document, template hash and whether a placeholder stands for it."""
    low = columns.lower_ascii(data)
    start, end, doc = columns.word_spans(data, offsets, _GAP)
    words = columns.span_hashes(columns.prefix_hashes(low), start, end)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[data])])
    number = digits[end] > digits[start]
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])
    follows = np.zeros(len(start), bool)
    follows[1:] = (doc[1:] == doc[:-1]) & (stops[start[1:]] == stops[end[:-1]])
    name = follows & (data[start] >= 65) & (data[start] <= 90)
    unit = np.isin(words, _unit_hashes())
    unit[1:] &= number[:-1] & follows[1:]
    unit[:1] = False
    kinds = np.select([number, unit, name], [1, 2, 3], 0)
    return start, end, doc, np.where(kinds > 0, kinds.astype(np.uint64), words), kinds > 0


def _literal(raw: np.ndarray, start: np.ndarray, end: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words as they stand, and the first word of each."""
    words = columns.span_hashes(columns.prefix_hashes(columns.lower_ascii(raw)), start, end)
    hashes, first = columns.windows(words, doc, size)
    return columns.mix(hashes + np.uint64(size)), first


def _literal_items(benchmark: DataFrame) -> DataFrame:
    """Items without a template window: (id, hash, at, slots, n, size) with windows of ``size`` words as they stand."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in enumerate(batch.column(1)):
                raw, at = columns.utf8(pa.array([text.as_py()], pa.string()))
                start, end, doc, words, slot = templates(raw, at)
                _, first = columns.windows(words, doc, WINDOW)
                slots = np.concatenate([[0], np.cumsum(slot)])
                if len(start) < MIN_WORDS or (slots[first + WINDOW] - slots[first] <= WINDOW - MIN_PLAIN).any():
                    continue
                size = min(len(start), WINDOW)
                hashes, first = _literal(raw, start, end, doc, size)
                n = len(first)
                found = [batch.column(0).take(pa.array([k] * n)), pa.array(hashes.view(np.int64)), pa.array(first, pa.int64())]
                found += [pa.array([[]] * n, pa.list_(pa.string())), pa.array([n] * n, pa.int64()), pa.array([size] * n, pa.int32())]
                yield pa.RecordBatch.from_arrays(found, ["id", "hash", "at", "slots", "n", "size"])

    return map_batches(benchmark, run, "id long, hash long, at long, slots array<string>, n long, size int")


def _windows(table: DataFrame, id_type: str, keep: np.ndarray | None, literal: tuple[int, ...] = ()) -> DataFrame:
    """(id, hash, at, slots, n): template windows with enough plain words, their placeholder words, and the
    number of such windows in the text.  Windows of the sizes in ``literal`` are added as they stand, if ``keep`` has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = columns.utf8(batch.column(1))
            for i, j in columns.slices(offsets):
                raw, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
                start, end, doc, words, slot = templates(raw, at)
                hashes, first = columns.windows(words, doc, WINDOW)
                slots = np.concatenate([[0], np.cumsum(slot)])
                ok = slots[first + WINDOW] - slots[first] <= WINDOW - MIN_PLAIN
                hashes, first = hashes[ok], first[ok]
                sizes = np.bincount(doc[first], minlength=j - i)
                if keep is not None:
                    ok = keep[(hashes & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)]
                    hashes, first = hashes[ok], first[ok]
                values = [[raw[start[k] : end[k]].tobytes().decode(errors="replace").lower() for k in range(f, f + WINDOW) if slot[k]] for f in first.tolist()]
                for size in literal:
                    more, begin = _literal(raw, start, end, doc, size)
                    ok = keep[(more & np.uint64(FILTER_SLOTS - 1)).astype(np.int64)]
                    hashes, first = np.concatenate([hashes, more[ok]]), np.concatenate([first, begin[ok]])
                    values += [[]] * int(ok.sum())
                owner = doc[first]
                own = [batch.column(0).take(pa.array(owner + i)), pa.array(hashes.view(np.int64)), pa.array(first, pa.int64()), pa.array(values, pa.list_(pa.string())), pa.array(sizes[owner], pa.int64())]
                yield pa.RecordBatch.from_arrays(own, ["id", "hash", "at", "slots", "n"])

    return map_batches(table, run, f"id {id_type}, hash long, at long, slots array<string>, n long")


def matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(key, item_id, share, changed): which keyed texts hold which items, how much of an item, and whether
    its values differ."""
    numbered = benchmark.select(F.col("item_id").cast("long"), "text")
    items = _windows(numbered, "long", None).withColumn("size", F.lit(0)).union(_literal_items(numbered))
    items = columns.stage(items, "item_windows")
    literal = tuple(sorted(r["size"] for r in items.where("size > 0").select("size").distinct().collect()))
    # A table of fixed size tells which windows can match at all, so the others never leave their task.
    keep = np.zeros(FILTER_SLOTS, bool)
    taken = items.select(F.col("hash").bitwiseAND(FILTER_SLOTS - 1).cast("int").alias("slot")).distinct().toArrow()["slot"]
    keep[taken.to_numpy()] = True
    found = _windows(docs.select("key", "text"), "struct<_id:long,_row:long>", keep, literal).select(F.col("id").alias("key"), "hash", "at", F.col("slots").alias("there"))
    pairs = found.join(items.select(F.col("id").alias("item_id"), "hash", F.col("at").alias("own_at"), "slots", "n"), "hash")
    return _judged(pairs.select("key", "item_id", "n", "at", "own_at", F.arrays_zip(F.col("slots").alias("own"), F.col("there").alias("there")).alias("values")))


def _judged(pairs: DataFrame) -> DataFrame:
    """The items whose matches hold together, in one occurrence or over the whole text.

    A text may hold an item several times with different values, so each occurrence is
    judged by itself.  Its windows keep their distance to the item's own, but for names
    of more or fewer words.
    """
    order = Window.partitionBy("key", "item_id").orderBy("offset")
    placed = pairs.withColumn("offset", F.col("at") - F.col("own_at"))
    placed = placed.withColumn("begins", (F.col("offset") - F.lag("offset").over(order) > MAX_DRIFT).cast("int"))
    placed = placed.withColumn("occurrence", F.coalesce(F.sum("begins").over(order), F.lit(0)))
    parts = placed.groupBy("key", "item_id", "n", "occurrence").agg(
        F.collect_set("own_at").alias("hits"), F.array_distinct(F.flatten(F.collect_set("values"))).alias("values")
    )
    parts = parts.groupBy("key", "item_id", "n").agg(F.collect_list(F.struct("hits", "values")).alias("parts"))
    whole = F.struct(F.array_distinct(F.flatten("parts.hits")).alias("hits"), F.array_distinct(F.flatten("parts.values")).alias("values"))
    parts = parts.select("key", "item_id", "n", F.explode(F.concat("parts", F.array(whole))).alias("part")).select("key", "item_id", "n", "part.*")
    consistent = F.size(F.array_distinct("values.own")) == F.size("values")
    same = F.forall("values", lambda v: v["own"] == v["there"])
    share = F.size("hits") / F.col("n")
    best = parts.where(consistent & (share >= MIN_SHARE)).groupBy("key", "item_id").agg(F.max(F.struct(share.alias("share"), same.alias("same"))).alias("best"))
    return best.select("key", "item_id", "best.share", (~F.col("best.same")).alias("changed"))


def _keyed(docs: DataFrame) -> DataFrame:
    return columns.row_keys(docs).withColumn("key", F.struct("_id", "_row"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, share, changed.

    ``share`` is the part of the item's template windows found, at least
    ``MIN_SHARE``; ``changed`` marks items with other numbers, names or units.  Null
    and empty texts hold nothing.  Items without a usable template window are found by their exact words, those
    under ``MIN_WORDS`` words not at all.  Rows that repeat a document give its result once.
    """
    found = matches(_keyed(docs.where("doc_id is not null").select("doc_id", "text")), benchmark)
    return found.select(F.col("key._id").alias("doc_id"), "item_id", "share", "changed").distinct()


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = matches(_keyed(docs.select("doc_id", "text")), benchmark).select("key").distinct()
    whole = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_doc"), "doc_id", "text")
    clean = _keyed(whole).join(found, "key", "left_anti")
    return clean.select(*[F.col(f"_doc.`{c}`").alias(c) for c in docs.columns])
