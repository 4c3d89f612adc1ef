"""Removal of passages that repeat across documents.

Texts are broken into lines at line breaks and after sentences, since a passage
pasted into running text brings no line breaks of its own.  A rolling hash over
the hashes of two neighbouring lines decides where a chunk ends, so chunk
boundaries depend on the content around them only and shift along with a pasted
passage.  Chunks found in several documents are removed everywhere but in the first
one, after their bytes are compared.

A passage can begin and end within a chunk, so every window of ``MIN_WORDS`` words
counts as well.  To keep their number small, each has an anchor, the smallest
hash of the short word sequences in it.  Neighbouring windows mostly share their anchor, and equal
windows always do.  So only windows whose anchor stands in several documents are looked up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm import columns
from greenledger.llm.shipping import map_batches

LINES_PER_CHUNK = 2
#: Shorter chunks are no passages and stay, however often they repeat.
MIN_BYTES = 50
MIN_WORDS = 50
ANCHOR_WORDS = 12

_U = np.uint64
#: The last two bits of a hash tell what it stands for.
_WINDOW, _CHUNK, _COPY = _U(0), _U(1), _U(2)
_KIND = _U(3)
_FOUND = "hash long, check long, doc long"


class _Text(NamedTuple):
    """The words of some documents, and their chunks and windows as ranges of words."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hashes: np.ndarray
    chunks: tuple[np.ndarray, np.ndarray, np.ndarray]
    windows: tuple[np.ndarray, np.ndarray]


def _sequences(hashes: np.ndarray, size: int, first: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Hashes of the ``size``-word sequences that begin at the words ``first``."""
    scale, inverse = columns.powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, _U)
    np.cumsum(hashes * scale[:-1], out=sums[1:])
    count = max(0, len(hashes) - size + 1)
    return columns.mix((sums[size:][:count][first] - sums[:count][first]) * inverse[:count][first])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _chunk_ranges(data: np.ndarray, prefix: np.ndarray, start: np.ndarray, end: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, word after the last, and hash of every chunk of at least MIN_BYTES."""
    closing = np.append(doc[1:] != doc[:-1], True)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    broken = np.append(breaks[start[1:]] > breaks[end[:-1]], True)
    last = np.flatnonzero(closing | broken | np.isin(data[end - 1], list(b".!?")))
    first = np.append(0, last[:-1] + 1)
    lines = columns.span_hashes(prefix, start[first], end[last])
    before = np.append(_U(0), lines[:-1])
    before[np.append(True, closing[last][:-1])] = 0
    ends = np.flatnonzero(closing[last] | (columns.mix(before * _U(31) + lines) % _U(LINES_PER_CHUNK) == 0))
    first, last = first[np.append(0, ends[:-1] + 1)], last[ends]
    long = end[last] - start[first] >= MIN_BYTES
    first, last = first[long], last[long]
    return first, last + 1, columns.span_hashes(prefix, start[first], end[last]) & ~_KIND | _CHUNK


def _read(data: np.ndarray, offsets: np.ndarray) -> _Text | None:
    """The texts' words, chunks and windows; None if there are no words."""
    start, end, doc = columns.word_spans(data, offsets)
    if not len(start):
        return None
    prefix = columns.prefix_hashes(data)
    hashes = columns.span_hashes(prefix, start, end)
    first, anchors = np.zeros(0, np.int64), np.zeros(0, _U)
    if len(hashes) >= MIN_WORDS:
        first = np.flatnonzero(doc[: 1 - MIN_WORDS] == doc[MIN_WORDS - 1 :])
        anchors = _smallest(_sequences(hashes, ANCHOR_WORDS), MIN_WORDS - ANCHOR_WORDS + 1)[first] & ~_KIND
    return _Text(data, offsets, start, end, doc, hashes, _chunk_ranges(data, prefix, start, end, doc), (first, anchors))


def _texts(column: pa.Array) -> Iterator[tuple[int, int, _Text]]:
    """The texts of a column in ranges of whole documents."""
    data, offsets = columns.utf8(column)
    for a, b in columns.slices(offsets):
        text = _read(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        if text:
            yield a, b, text


def _rows(hashes: np.ndarray, check: np.ndarray, doc: np.ndarray) -> list[pa.Array]:
    return [pa.array(hashes.view(np.int64)), pa.array(check.view(np.int64)), pa.array(doc)]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors and chunks of every document, and a digest of its whole text if it is long enough to be a passage."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for a, _, text in _texts(batch.column(1)):
            first, anchors = text.windows
            doc = text.doc[first]
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1]))[: len(anchors)]
            chunk_first, _, chunks = text.chunks
            long = np.unique(doc)
            whole = [hashlib.blake2b(text.data[text.offsets[d] : text.offsets[d + 1]], digest_size=16).digest() for d in long]
            digests = np.frombuffer(b"".join(whole), _U).reshape(-1, 2)
            hashes = np.concatenate([anchors[new], chunks, digests[:, 0] & ~_KIND | _COPY])
            check = np.concatenate([np.zeros(new.sum() + len(chunks), _U), digests[:, 1]])
            docs = ids[a + np.concatenate([doc[new], text.doc[chunk_first], long])]
            yield pa.RecordBatch.from_arrays(_rows(hashes, check, docs), ["hash", "check", "doc"])


def _own(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one document."""
    return (hashes ^ doc.astype(_U) << _U(2)) * _U(0x9E3779B97F4A7C15) + doc.astype(_U)


def _among(values: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Whether each value is in a list, which is short as a rule."""
    if not len(listed):
        return np.zeros(len(values), bool)
    listed = np.sort(listed)
    return listed[np.minimum(np.searchsorted(listed, values), len(listed) - 1)] == values


def _listed(hashes: np.ndarray, doc: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each hash is in the list of its document."""
    size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    found = np.zeros(len(hashes), bool)
    some = np.flatnonzero((size > 0)[doc])
    listed = _own(lists.flatten().to_numpy().view(_U), np.repeat(np.arange(len(lists)), size))
    found[some] = _among(_own(hashes[some], doc[some]), listed)
    return found


def _again(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each hash stands further ahead in its document too."""
    own = _own(hashes, doc)
    ordered = np.sort(own)
    twice = np.flatnonzero(_among(own, ordered[1:][ordered[1:] == ordered[:-1]]))
    order = twice[np.argsort(own[twice], kind="stable")]
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = own[order[1:]] == own[order[:-1]]
    return again


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows whose anchor, and the chunks whose hash, other documents hold too; chunks with their bytes."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for a, b, text in _texts(batch.column(1)):
            marks = batch.column(2).slice(a, b - a)
            first, anchors = text.windows
            first = first[_listed(anchors, text.doc[first], marks)]
            begin, after, chunks = text.chunks
            shared = _listed(chunks, text.doc[begin], marks)
            begin, after, chunks = begin[shared], after[shared], chunks[shared]
            hashes = np.concatenate([_sequences(text.hashes, MIN_WORDS, first) & ~_KIND | _WINDOW, chunks])
            # With 16 bits more, even a trillion windows hardly ever agree by chance.
            more = _sequences(columns.mix(text.hashes + _U(1)), MIN_WORDS, first) >> _U(48)
            check = np.concatenate([more, np.zeros(len(chunks), _U)])
            raw = text.data.tobytes()
            held = [None] * len(first) + [raw[s:e] for s, e in zip(text.start[begin], text.end[after - 1], strict=True)]
            found = _rows(hashes, check, ids[a + text.doc[np.concatenate([first, begin])]])
            yield pa.RecordBatch.from_arrays([*found, pa.array(held, pa.binary())], ["hash", "check", "doc", "chunk"])


def _repeated(text: _Text, cuts: pa.Array) -> np.ndarray:
    """Which words stand in a window or chunk that is listed for the document, or that it holds before."""
    first, _ = text.windows
    chunk_first, chunk_after, chunks = text.chunks
    begin, after = np.concatenate([first, chunk_first]), np.concatenate([first + MIN_WORDS, chunk_after])
    hashes = np.concatenate([_sequences(text.hashes, MIN_WORDS, first) & ~_KIND | _WINDOW, chunks])
    doc = text.doc[begin]
    cut = _again(hashes, doc) | _listed(hashes, doc, cuts)
    n = len(text.start) + 1
    inside = np.cumsum(np.bincount(begin[cut], minlength=n) - np.bincount(after[cut], minlength=n))[:-1] > 0
    return inside | _listed(np.full(len(text.doc), _COPY), text.doc, cuts)


def _without(text: _Text, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges of bytes that go with the words: their own, the blanks after them, and those at the text's beginning."""
    opening = np.append(True, text.doc[1:] != text.doc[:-1])
    begin = np.where(opening, text.offsets[text.doc], text.start)
    after = np.where(np.append(opening[1:], True), text.offsets[text.doc + 1], np.append(begin[1:], 0))
    gone = np.flatnonzero(words)
    new = opening[gone] | np.append(True, begin[gone[1:]] != after[gone[:-1]])
    return begin[gone[new]], after[gone[np.append(new[1:], True)]]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with the repeated words cut from its text, and the number of characters cut."""
    for batch in batches:
        texts = batch.column(1)
        data, offsets = columns.utf8(texts)
        ranges = [np.zeros((0, 2), np.int64)]
        for a, b, text in _texts(texts):
            words = _repeated(text, batch.column(2).slice(a, b - a))
            if words.any():
                ranges.append(np.stack(_without(text, words), 1) + offsets[a])
        begin, after = np.concatenate(ranges).T
        removed = np.zeros(len(batch), np.int64)
        if len(begin):
            doc = np.searchsorted(offsets, begin, "right") - 1
            np.add.at(removed, doc, [np.count_nonzero(data[b:a] & 0xC0 != 0x80) for b, a in zip(begin, after, strict=True)])
            lost = np.bincount(doc, after - begin, len(batch)).astype(np.int64)
            ends = offsets - np.append(0, np.cumsum(lost))
            rest = np.concatenate([data[a:b] for a, b in zip(np.append(0, after), np.append(begin, len(data)), strict=True)])
            kept = pa.Array.from_buffers(pa.large_string(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(rest)])
            texts = pc.if_else(pc.is_null(texts), pa.scalar(None, pa.large_string()), kept).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), texts, pa.array(removed)], ["_doc", "_text", "_removed"])


def _elsewhere(found: DataFrame) -> DataFrame:
    """The rows whose hash stands in several documents, with the smallest of these as ``first``."""
    shared = found.groupBy("hash", "check").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return found.join(shared.drop("last"), ["hash", "check"])


def _cuts(texts: DataFrame) -> DataFrame:
    """(doc, cuts): the hashes of what each document has to lose because an earlier one holds it."""
    features = columns.stage(map_batches(texts, _features, _FOUND), "passage_features")
    copied = (F.col("hash").bitwiseAND(int(_KIND)) == int(_COPY)) & (F.col("doc") > F.col("first"))
    marks = _elsewhere(features).groupBy("doc").agg(F.max(copied).alias("copied"), F.collect_list("hash").alias("marks"))
    marks = columns.stage(marks.select("doc", "copied", F.when(~F.col("copied"), F.col("marks")).alias("marks")), "shared_features")
    columns.remove_staged(texts.sparkSession, "passage_features")
    # A copy's passages all stand in the first document with its text, so only that one is looked at further.
    marked = texts.join(marks.where("not copied"), "doc").select("doc", "text", "marks")
    places = columns.stage(map_batches(marked, _places, f"{_FOUND}, chunk binary"), "shared_places")
    unequal = places.where("chunk is not null").select("hash", "chunk").distinct().groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    later = _elsewhere(places.drop("chunk")).where("doc > first").join(unequal, "hash", "left_anti")
    copies = marks.where("copied").select("doc", F.array(F.lit(int(_COPY)).cast("long")).alias("cuts"))
    cuts = columns.stage(later.groupBy("doc").agg(F.collect_list("hash").alias("cuts")).union(copies), "passages_to_cut")
    columns.remove_staged(texts.sparkSession, "shared_features", "shared_places")
    return cuts


def dedup_lines(docs: DataFrame) -> DataFrame:
    """All documents with repeated passages cut from ``text``, and ``n_removed``, the characters cut.

    A word goes if it stands in a run of ``MIN_WORDS`` words, or in a chunk of at least ``MIN_BYTES`` bytes, that also
    stands in a document with a smaller doc_id or further ahead in its own.  Blanks do not count in the comparison of runs;
    chunks are compared byte by byte.  The blanks after a cut word go with it.  A document of at least ``MIN_WORDS`` words that
    copies an earlier one is left without text.  Documents that lose nothing keep
    their text as it is, null and empty texts included, and an empty table gives an empty result.  Rows that repeat a doc_id count
    as one document, and a null doc_id as 0.  Other columns pass through; an ``n_removed`` in the input is replaced.  A text takes about 60
    bytes of memory for each of its own.
    """
    names = [c for c in docs.columns if c != "n_removed"]
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc")
    cuts = _cuts(docs.select(doc, F.col("text").cast("string").alias("text")))
    others = F.struct(*[docs[f"`{c}`"] for c in names if c != "text"]).alias("_doc")
    rows = docs.select(doc, others, F.col("text").alias("_text")).join(cuts, "doc", "left").select("_doc", "_text", "cuts")
    schema = rows.drop("cuts").schema.add("_removed", "long")
    kept = map_batches(rows, _cut, schema)
    return kept.select(*[F.col("_text" if c == "text" else f"_doc.`{c}`").alias(c) for c in names], F.col("_removed").alias("n_removed"))
