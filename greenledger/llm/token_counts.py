"""Word-piece lengths of texts in one pass over the letters, without building the pieces.

A greedy longest-match tokenizer would start over after every piece.  The
vocabulary trie gets failure links instead: when no vocabulary entry continues
with the next letter, the link of the current node says how many pieces are
certain by now and where matching goes on.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm.shipping import map_batches

CACHE_WORDS = 600_000
_WORDS = re.compile(r"[^\W_]+|[\W_]")
_counters: dict[str, PieceCounter] = {}


class PieceCounter:
    """Counts the pieces of words over a vocabulary whose entries may stand anywhere in a word."""

    def __init__(self, vocabulary: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        ends = [False]
        for entry in sorted(set(vocabulary) - {""}):
            node = 0
            for letter in entry:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = self.next[node][letter]
            ends[node] = True
        self.link = [-1] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            deeper = []
            for parent in level:
                for letter, node in self.next[parent].items():
                    deeper.append(node)
                    if ends[node]:
                        self.link[node], self.popped[node] = 0, 1
                        continue
                    at, count = self.link[parent], self.popped[parent]
                    while at >= 0 and letter not in self.next[at]:
                        count += self.popped[at]
                        at = self.link[at]
                    if at >= 0:
                        self.link[node], self.popped[node] = self.next[at][letter], count
            level = deeper
        self.known: dict[str, tuple[int, int]] = {}

    def word(self, word: str) -> int:
        """Pieces of one word; a word that cannot be spelled is one unknown piece."""
        node = count = 0
        for letter in word:
            while letter not in self.next[node]:
                if self.link[node] < 0:
                    return 1
                count += self.popped[node]
                node = self.link[node]
            node = self.next[node][letter]
        while node:
            if self.link[node] < 0:
                return 1
            count += self.popped[node]
            node = self.link[node]
        return count

    def text(self, text: str | None) -> tuple[int, int]:
        """Words and pieces of a text in lower case; punctuation marks are words of their own."""
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        words = pieces = 0
        for part in (text or "").split():
            found = self.known.get(part)
            if found is None:
                own = _WORDS.findall(part.lower())
                found = self.known[part] = len(own), sum(map(self.word, own))
            words += found[0]
            pieces += found[1]
        return words, pieces


def vocabulary(path: str) -> set[str]:
    """Entries of a tokenizer file, without its mark for word ends and its special tokens."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    suffix = spec["model"].get("end_of_word_suffix") or ""
    special = {t["content"] for t in spec["added_tokens"]}
    return {entry.removesuffix(suffix) for entry in spec["model"]["vocab"] if entry not in special}


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every document; null and empty texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary_path not in _counters:
            _counters[vocabulary_path] = PieceCounter(vocabulary(vocabulary_path))
        count = _counters[vocabulary_path].text
        for batch in batches:
            found = [count(t.as_py()) for t in batch.column(1)]
            own = [pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *own], ["doc_id", "n_words", "n_tokens"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, n_words long, n_tokens long")
