"""Toxicity scores of texts whose words may be disguised.

Writers hide words behind look-alike signs, repeated letters and blanks between
letters.  Such spellings are taken as a word sent through a noisy channel: a
Viterbi search through the letters each sign may stand for finds the reading that
a letter model of the corpus likes best.  The restored text is then scored with word
beginnings learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm import columns
from greenledger.llm.shipping import map_batches

#: Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
_EDGE = ".,;:?\"'()[]{}#%&~^=/\\<>"
#: Signs that may part the letters of one word.
_GAPS = " .-_"
_APART = re.compile(r"(?<!\S)(?:(?:[^\W_]|[@$!|+(€*])[ .\-_*]){2,}(?:[^\W_]|[@$!|+(€*])(?!\S)")
_TRIPLE = re.compile(r"([^\W\d_])\1\1")
_WORDS = re.compile(r"[^\W\d_]{3,}")
_LETTERS = 28
_CODE = np.full(256, 27, np.int64)
_CODE[np.arange(97, 123)] = np.arange(1, 27)
_CODE[list(columns.SPACES)] = 0

SAMPLE = 10_000
CACHE_WORDS = 500_000
STEMS = (4, 5, 6)
MIN_DOCS = 5
MIN_SUPPORT = 0.01
MIN_PRECISION = 0.98


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after two others, counted over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_LETTERS**3, np.int64)
        for batch in batches:
            data, offsets = columns.utf8(batch.column(0))
            for i, j in columns.slices(offsets):
                code = _CODE[columns.lower_ascii(data[offsets[i] : offsets[j]])]
                if len(code) > 2:
                    total += np.bincount((code[:-2] * _LETTERS + code[1:-1]) * _LETTERS + code[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = map_batches(docs.select("text"), run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    model = np.full(_LETTERS**3, 0.5)
    model[counts["gram"].to_numpy()] += counts["n"].to_numpy()
    model = model.reshape(_LETTERS, _LETTERS, _LETTERS)
    return np.log(model / model.sum(2, keepdims=True))


class Restorer:
    """Finds the likeliest plain spelling of disguised words."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    def word(self, word: str) -> str:
        """Viterbi search over the letters of a word, or of words spelled with gaps; the state is the last two letters.

        A gap stands for nothing or, where the letters around it hardly go together, for the end of a word.
        """
        best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        before = ""
        for sign in word:
            found: dict[tuple[int, int], tuple[float, tuple]] = {}
            gap = sign in _GAPS
            # What it costs to read the sign as nothing; a repeated letter may do so too.
            skip = 0.0 if gap else 1.0 if sign in ("*", before) else None
            for (a, b), (score, path) in best.items():
                for letter in " " if gap else LOOKALIKES.get(sign, sign):
                    code = 0 if gap else ord(letter) - 96 if "a" <= letter <= "z" else 27
                    new = score + self.model[a][b][code] - (2.0 if gap else 0.5 if letter != sign else 0.0)
                    if new > found.get((b, code), (-math.inf,))[0]:
                        found[b, code] = (new, (path, letter))
                if skip is not None and score - skip > found.get((a, b), (-math.inf,))[0]:
                    found[a, b] = (score - skip, path)
            best, before = found, before if gap else sign
        _, path = max(((score + self.model[a][b][0], path) for (a, b), (score, path) in best.items()), key=lambda end: end[0])
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))

    def readings(self, word: str) -> set[str]:
        """The plain words that one blank-free piece of text may stand for."""
        core = word.strip(_EDGE)
        if core.isalpha() and not _TRIPLE.search(core):
            return {core} if len(core) > 2 else set()
        found = set(_WORDS.findall(core))
        if sum(map(str.isalpha, core)) > 1 and all(c.isalpha() or c in LOOKALIKES for c in core):
            found.add(self.word(core))
        return found


def _features(word: str) -> set[str]:
    return {f"{word} ", *(word[:k] for k in STEMS if len(word) >= k)}


def _pieces(text: str, restorer: Restorer) -> set[str]:
    """Distinct blank-free pieces of a text in lower case; words spelled with gaps are restored."""
    text = text.lower()
    pieces = set(text.split())
    for run in _APART.finditer(text):
        if sum(map(str.isalpha, run[0])) > 1:
            pieces.update(restorer.word(run[0]).split())
    return pieces


def train(docs: DataFrame, labels: DataFrame, model: np.ndarray) -> dict[str, float]:
    """Words and word beginnings that mark toxic texts, with the share of toxic texts among those that hold them.

    A mark must occur in ``MIN_SUPPORT`` of the toxic texts, so that the words of one copied text do not count.

    Learns from at most ``SAMPLE`` labelled documents of each class, chosen by hash.
    """
    usable = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)").distinct()
    some = [usable.where(F.col("toxic") == t).orderBy(F.xxhash64("id"), "id").limit(SAMPLE) for t in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), F.col("doc_id") == F.col("id")).select("text", "toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, counts = Restorer(model), {}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = {w for piece in _pieces(text or "", restorer) for w in restorer.readings(piece)}
                for f in {f for w in words for f in _features(w)}:
                    counts.setdefault(f, [0, 0])[toxic] += 1
        names = list(counts)
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([counts[f][t] for f in names], pa.int64()) for t in (0, 1))], ["feature", "clean", "toxic"])

    counted = map_batches(sample, run, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    least = max(MIN_DOCS, MIN_SUPPORT * some[1].count())
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean") + 0.1)
    marks = counted.select("feature", "toxic", precision.alias("p")).where((F.col("toxic") >= least) & (F.col("p") >= MIN_PRECISION))
    return {r["feature"]: r["p"] for r in marks.collect()}


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score, from 0 to 1, of every document; higher means likelier toxic.

    A text scores as the strongest toxic mark it holds, raised a little by each
    further one; texts without any, empty and null ones included, share a low score.
    Without labels of both classes every text scores below one half.
    """
    model = letter_model(docs)
    marks = train(docs, labels, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, known = Restorer(model), {}

        for batch in batches:
            scores = []
            if len(known) > CACHE_WORDS:
                known.clear()
            for text in batch.column(1):
                pieces = _pieces(text.as_py() or "", restorer)
                for piece in pieces.difference(known):
                    own = (marks.get(f, 0.0) for w in restorer.readings(piece) for f in _features(w))
                    known[piece] = max(own, default=0.0)
                hits = sorted(filter(None, map(known.__getitem__, pieces)), reverse=True)
                rest = 1 - hits[0] if hits else 0.98
                scores.append(1 - rest * 0.98 ** max(0, len(hits) - 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, score double")
