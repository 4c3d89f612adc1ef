"""How the vocabulary of each source differs from the others of its language.

Texts are factored into chunks between blanks.  A corpus holds far fewer distinct
chunks than words, so chunks are counted first.  All counts of a chunk then meet in
one partition, where it is split into terms once and its counts go to each of them.

A term counts for a language when at least ``MIN_DOCS`` of its documents hold it.  To tell, the numbers of the
documents travel along with a word, but only while they are fewer than that; so the counts of a word stay
short however frequent it is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greenledger.llm import columns
from greenledger.llm.shipping import map_batches

MIN_DOCS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
BLOCK_BYTES = 32 << 20
BLOCK_CELLS = 4_000_000
ROWS_OUT = 50_000
_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_MANY = -1

#: Counts of a word are rows of four whole numbers: the language, then either a source, 0 and the occurrences there, or 0, a
#: document that holds the word, and 0.  The document _MANY stands for enough documents.
_FIELDS = ["lang", "source", "doc", "n"]
_COUNTED = "word string, counts binary"


def _blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.Table]:
    """The rows in blocks of at least ``limit`` bytes, but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= limit:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _plain(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _packed(words: pa.Array, code: np.ndarray, counts: np.ndarray) -> pa.Table:
    """One row per word with its rows of ``counts``; ``code`` is the word of each."""
    order = np.argsort(code, kind="stable")
    ends = np.searchsorted(code[order], np.arange(len(words) + 1)) * counts.itemsize * len(_FIELDS)
    data = pa.py_buffer(np.ascontiguousarray(counts[order]))
    return pa.table({"word": words, "counts": pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends.astype(np.int32)), data])})


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The row of ``table`` and the four numbers of every count in it."""
    data, offsets = columns.utf8(table["counts"])
    counts = np.frombuffer(data.tobytes(), np.int64).reshape(-1, len(_FIELDS))
    return np.repeat(np.arange(len(table)), np.diff(offsets) // (8 * len(_FIELDS))), counts


def _few_docs(code: np.ndarray, lang: np.ndarray, doc: np.ndarray, min_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct documents of each word and language, or _MANY alone if they are enough."""
    order = np.lexsort((doc, lang, code))
    code, lang, doc = code[order], lang[order], doc[order]
    new = np.ones(len(code), bool)
    new[1:] = (np.diff(code) != 0) | (lang[1:] != lang[:-1]) | (doc[1:] != doc[:-1])
    code, lang, doc = code[new], lang[new], doc[new]
    first = np.ones(len(code), bool)
    first[1:] = (np.diff(code) != 0) | (lang[1:] != lang[:-1])
    size = np.diff(np.append(np.flatnonzero(first), len(code)))
    enough = np.repeat((size >= min_docs) | (doc[first] == _MANY), size)
    keep = first | ~enough
    return code[keep], lang[keep], np.where(enough, _MANY, doc)[keep]


def _merged(words: pa.Array, code: np.ndarray, counts: np.ndarray, min_docs: int) -> pa.Table:
    """Words with their counts added up.  ``code`` tells the word of each count; words may repeat."""
    distinct = _plain(words.dictionary_encode())
    code = distinct.indices.to_numpy().astype(np.int64)[code]
    places = counts[:, 1] != 0
    own = counts[places]
    summed = pa.table({"code": code[places], "lang": own[:, 0], "source": own[:, 1], "n": own[:, 3]})
    summed = summed.group_by(["code", "lang", "source"]).aggregate([("n", "sum")])
    word, lang, doc = _few_docs(code[~places], counts[~places, 0], counts[~places, 2], min_docs)
    found = np.zeros((len(summed) + len(word), len(_FIELDS)), np.int64)
    for k, name in ((0, "lang"), (1, "source"), (3, "n_sum")):
        found[: len(summed), k] = summed[name].to_numpy()
    found[len(summed) :, 0], found[len(summed) :, 2] = lang, doc
    return _packed(distinct.dictionary, np.concatenate([summed["code"].to_numpy(), word]), found)


def _chunks(block: pa.Table, min_docs: int) -> pa.Table:
    """The chunks of a block of documents with their counts."""
    block = block.sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
    lang, source, doc = (block[c].to_numpy() for c in ("lang", "source", "doc"))
    pieces = _plain(pc.ascii_split_whitespace(_plain(block["text"])))
    words = _plain(pieces.flatten().dictionary_encode())
    at = np.repeat(np.arange(len(block)), np.diff(pieces.offsets.to_numpy()))
    pairs, n = np.unique(words.indices.to_numpy().astype(np.int64) * len(block) + at, return_counts=True)
    code, row = pairs // max(1, len(block)), pairs % max(1, len(block))
    if not len(code):
        return _packed(words.dictionary, code, np.zeros((0, len(_FIELDS)), np.int64))

    def runs(key: np.ndarray) -> np.ndarray:
        """Where a new word or key begins; documents are in the order of their keys."""
        return np.flatnonzero(np.concatenate([[True], (np.diff(code) != 0) | (key[row][1:] != key[row][:-1])]))

    by_source, by_lang = runs(source), runs(lang)
    held = np.diff(np.append(by_lang, len(code)))
    enough = held >= min_docs
    few = np.flatnonzero(np.repeat(~enough, held))
    places = np.concatenate([by_source, by_lang[enough], few])
    counts = np.zeros((len(places), len(_FIELDS)), np.int64)
    counts[:, 0] = lang[row[places]]
    counts[: len(by_source), 1] = source[row[by_source]]
    counts[len(by_source) :, 2] = _MANY
    counts[len(places) - len(few) :, 2] = doc[row[few]] + 1
    counts[: len(by_source), 3] = np.add.reduceat(n, by_source)
    return _packed(words.dictionary, code[places], counts)


def _terms(chunks: pa.Table, min_docs: int) -> pa.Table:
    """The terms of distinct chunks, each with the counts of all chunks that hold it."""
    found = [_TERM.findall(chunk) for chunk in pc.ascii_lower(_plain(chunks["word"])).to_pylist()]
    row, counts = _unpacked(chunks)
    begins = np.searchsorted(row, np.arange(len(chunks) + 1))
    owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
    size = np.diff(begins)[owner]
    code = np.repeat(np.arange(len(owner)), size)
    at = np.repeat(begins[owner] - np.cumsum(size) + size, size) + np.arange(len(code))
    return _merged(pa.array([t for f in found for t in f], pa.string()), code, counts[at], min_docs)


def _kept(terms: pa.Table) -> pa.Table:
    """One row per language and term that counts there: lang, word, and parallel lists of sources and occurrences."""
    code, counts = _unpacked(terms)
    order = np.lexsort((counts[:, 2], counts[:, 0], code))  # _MANY comes first of a word's counts in a language
    code, counts = code[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(code) != 0) | (np.diff(counts[:, 0]) != 0)])) if len(code) else np.zeros(0, np.int64)
    held = np.repeat(counts[first, 2] == _MANY, np.diff(np.append(first, len(code)))) & (counts[:, 1] != 0)
    code, counts = code[held], counts[held]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(code) != 0) | (np.diff(counts[:, 0]) != 0)])) if len(code) else np.zeros(0, np.int64)
    ends = pa.array(np.append(first, len(code)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(counts[:, k]))) for k in (1, 3)]
    return pa.table({"lang": np.ascontiguousarray(counts[first, 0]), "word": _plain(terms["word"]).take(pa.array(code[first])), "source": lists[0], "n": lists[1]})


def _combine(df: DataFrame, finish: Callable[[pa.Table], pa.Table], schema: str, min_docs: int) -> DataFrame:
    """Bring equal words together, add up their counts and apply ``finish`` to the words of a partition.

    A partition holds its distinct words in memory; the session's number of shuffle partitions sets how many.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for block in _blocks(batches, 2 * BLOCK_BYTES):
            held = block if held is None else pa.concat_tables([held, block])
            held = _merged(_plain(held["word"]), *_unpacked(held.combine_chunks()), min_docs)
        if held is not None:
            yield from finish(held).combine_chunks().to_batches(max_chunksize=ROWS_OUT)

    return map_batches(df.repartition("word"), run, schema)


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(lang, word, source, n): the terms that count for each language, with parallel lists of the sources that hold them and
    their occurrences there.  ``docs`` has lang, source and doc as whole numbers, none of them 0 for a source, and text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, BLOCK_BYTES):
            yield from _chunks(block, min_docs).to_batches(max_chunksize=ROWS_OUT)

    chunks = map_batches(docs, run, _COUNTED)
    terms = _combine(chunks, lambda held: _terms(held, min_docs), _COUNTED, min_docs)
    return _combine(terms, _kept, "lang long, word string, source array<long>, n array<long>", min_docs)


def _share(n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(SCALE * (n + 1) / total), in whole numbers of any size."""
    above = n + 1
    if len(above) and int(above.max()) > (1 << 63) // SCALE - 1:
        above = above.astype(object)
    return (above * SCALE // total + 1).astype(np.int64)


def _compare(block: pa.Table, sources: dict, top: int) -> tuple[dict, pa.Table]:
    """Sums of distances between the sources of each language over a block of terms, and the terms that stand out most."""
    pairs, best = {}, []
    for lang in np.unique(block["lang"].to_numpy()).tolist():
        keys, totals, terms, all_n = sources[lang]
        own = block.filter(pc.equal(block["lang"], lang)).sort_by("word").combine_chunks()
        lists = [_plain(own[c]) for c in ("source", "n")]
        row = np.repeat(np.arange(len(own)), np.diff(lists[0].offsets.to_numpy()))
        source, n = np.searchsorted(keys, lists[0].flatten().to_numpy()), lists[1].flatten().to_numpy()
        p = _share(n, totals[source] + terms)
        q = _share(np.add.reduceat(n, np.searchsorted(row, np.arange(len(own)))), all_n + terms)[row]
        value = np.where(p > q, (p - q) ** 2 // q, -1)
        order = np.lexsort((row, -value, source))
        place = np.arange(len(order)) - np.searchsorted(source[order], source[order])
        order = order[(place < top) & (value[order] >= 0)]
        best.append(pa.table({"source": keys[source[order]], "item": _plain(own["word"]).take(pa.array(row[order])), "value": value[order]}))
        lacking = _share(np.zeros(len(keys), np.int64), totals + terms)
        sums = np.zeros((len(keys), len(keys)), np.int64)
        step = max(1, BLOCK_CELLS // len(keys))
        for at in range(0, len(own), step):
            a, b = np.searchsorted(row, [at, at + step])
            shares = np.repeat(lacking[:, None], min(step, len(own) - at), 1)
            shares[source[a:b], row[a:b] - at] = p[a:b]
            for k, mine in enumerate(shares):
                sums[k] += ((mine - shares) ** 2 // shares).sum(1)
        pairs[lang] = sums
    return pairs, pa.concat_tables(best)


def _distances(kept: DataFrame, sources: dict, top: int) -> DataFrame:
    """(source, other, item, value): partial distances to other sources, and terms that stand out with ``other`` null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for block in _blocks(batches, BLOCK_BYTES):
            pairs, best = _compare(block, sources, top)
            for lang, sums in pairs.items():
                total[lang] = total.get(lang, 0) + sums
            best = best.append_column("other", pa.nulls(len(best), pa.int64())).select(["source", "other", "item", "value"])
            yield from best.combine_chunks().to_batches(max_chunksize=ROWS_OUT)
        for lang, sums in total.items():
            keys = sources[lang][0]
            for k, key in enumerate(keys):
                none = pa.nulls(len(keys), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), key)), pa.array(keys), none, pa.array(sums[k])], ["source", "other", "item", "value"])

    return map_batches(kept, run, "source long, other long, item string, value long")


def _source_totals(kept: DataFrame, groups: DataFrame) -> dict:
    """Per language: its sources in order, the occurrences of kept terms in each, the number of terms and all occurrences.

    These go to every task.  The result has a row for each pair of sources, so this table is about as long as the root of its size.
    """
    counted = kept.select("lang", F.inline(F.arrays_zip("source", "n"))).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    found = groups.select("lang_key", "source_key").join(counted, (F.col("source_key") == F.col("source")) & (F.col("lang_key") == F.col("lang")), "left")
    rows = found.select("lang_key", "source_key", F.coalesce("n", F.lit(0)).alias("n")).toArrow().sort_by([("lang_key", "ascending"), ("source_key", "ascending")])
    terms = {r["lang"]: r["terms"] for r in kept.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    lang, source, n = (rows[c].to_numpy() for c in ("lang_key", "source_key", "n"))
    return {k: (source[lang == k], n[lang == k], terms[k], int(n[lang == k].sum())) for k in terms}


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source is from the others of its language, and by which terms it stands out.

    Returns lang, source, part, item, value, rank.  Rows of part ``pair`` hold the distance to
    every other source of the language, over all its terms; those of part ``term`` the ``top_terms`` terms that the source uses
    more than its language does, by distance.  The largest value comes first, ties in the order of their items.

    A term's share in a source or language is smoothed by one occurrence and scaled to whole numbers, so that results are exact.
    Null texts, languages and sources count as empty; an empty table gives an empty result.  Rows that repeat a document count as
    documents of their own.  A source without terms has distances but no terms.  Other columns are ignored.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = docs.select(text("lang"), text("source"), text("text"))
    keys = {"lang_key": F.xxhash64("lang"), "source_key": F.xxhash64("lang", F.lit("/"), "source")}
    groups = columns.stage(rows.select("lang", "source").distinct().withColumns(keys), "sources")
    numbered = rows.withColumns(keys).select(F.col("lang_key").alias("lang"), F.col("source_key").alias("source"), F.monotonically_increasing_id().alias("doc"), "text")
    kept = columns.stage(term_counts(numbered, min_docs), "kept_terms")
    found = columns.stage(_distances(kept, _source_totals(kept, groups), top_terms), "distances")

    named = groups.select("lang", F.col("source").alias("name"), F.col("source_key").alias("key"))
    terms = found.where("other is null").join(named, F.col("source") == F.col("key"))
    terms = terms.select("lang", F.col("name").alias("source"), F.lit("term").alias("part"), "item", "value")
    summed = found.where("other is not null").groupBy("source", "other").agg(F.sum("value").alias("value"))
    others = groups.select(F.col("lang_key").alias("of"), F.col("source_key").alias("other"), F.col("source").alias("item"))
    pairs = groups.withColumnRenamed("source", "name").join(others, F.col("lang_key") == F.col("of")).where("source_key <> other")
    pairs = pairs.join(summed.withColumnRenamed("other", "to"), (F.col("source_key") == F.col("source")) & (F.col("other") == F.col("to")), "left")
    pairs = pairs.select("lang", F.col("name").alias("source"), F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
