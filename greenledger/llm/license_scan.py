"""Licences that texts name, in notices and in identifier tags.

An Aho-Corasick automaton finds all notice phrases and tags of a text in one pass
over its words.  What follows a tag is a licence expression such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``; a
shunting-yard parser evaluates it to the obligation that is left when the licensee
picks the most lenient alternative.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.llm import columns
from greenledger.llm.shipping import map_batches

#: Phrases of notices, as lower-case words, and the label of the licence.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "isc license": "isc",
    "cc0": "cc0",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"

#: What a licence asks of those who pass the text on, from nothing much to a ban.
OBLIGATIONS = ("permissive", "weak copyleft", "copyleft", "restricted")
LEVELS = {
    "mit": 0, "apache": 0, "bsd": 0, "isc": 0, "zlib": 0, "cc0": 0, "unlicense": 0, "cc-by": 0,
    "lgpl": 1, "mpl": 1, "epl": 1,
    "gpl": 2, "agpl": 2, "cc-by-sa": 2,
    "cc-by-nd": 3, "cc-by-nc": 3, "proprietary": 3,
}
#: Words shortly before a phrase that make it a notice and not a mention.
GRANTS = {"licensed", "released", "distributed", "published", "available", "under", "lizenziert", "licencia", "licence", "sous", "bajo", "unter"}
GRANT_REACH = 6

#: Certainty that the text states its own licence, by kind of find.
TAGGED, GRANTED, MENTIONED = 0.95, 0.9, 0.4

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9.+-]+)")
_BINDING = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str | None:
    """The label of a licence identifier such as ``GPL-2.0-or-later``, or None for an unknown one."""
    parts = identifier.lower().rstrip("+").split("-")
    return next((name for n in range(len(parts), 0, -1) if (name := "-".join(parts[:n])) in LEVELS), None)


def evaluate(text: str, at: int = 0) -> tuple[int | None, set[str]]:
    """Obligation level and labels of the licence expression that starts at ``at``.

    ``or`` leaves the more lenient level, ``and`` the stricter one, and ``with`` an exception turns
    copyleft into weak copyleft.  The expression ends at the line's end or where the text
    no longer fits it; the level is None if no known licence comes first.
    """
    values: list[int] = []
    operators: list[str] = []
    labels: set[str] = set()

    def reduce(binding: int) -> None:
        while operators and operators[-1] != "(" and _BINDING[operators[-1]] >= binding:
            operator, right, left = operators.pop(), values.pop(), values.pop()
            values.append(min(left, 1) if operator == "with" else min(left, right) if operator == "or" else max(left, right))

    operand_next = True
    while token := _TOKEN.match(text, at):
        word = token[1].lower()
        if operand_next:
            label = family(word)
            if word == "(":
                operators.append(word)
            elif operators and operators[-1] == "with":
                if "exception" not in word:
                    break
                values.append(0)
                operand_next = False
            elif label:
                labels.add(label)
                values.append(LEVELS[label])
                operand_next = False
            else:
                break
        elif word in _BINDING:
            reduce(_BINDING[word])
            operators.append(word)
            operand_next = True
        elif word == ")" and "(" in operators:
            reduce(0)
            operators.pop()
        else:
            break
        at = token.end()
    while operand_next and operators:  # an operator without its right side belongs to the prose that follows
        operators.pop()
        operand_next = bool(operators) and len([o for o in operators if o != "("]) >= len(values)
    operators[:] = [o for o in operators if o != "("]
    reduce(0)
    return (values[0] if values else None), labels


def automaton() -> ahocorasick.Automaton:
    """Finds every phrase and the tag in a text whose words stand between single blanks."""
    found = ahocorasick.Automaton()
    for phrase in [*PHRASES, TAG]:
        found.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
    found.make_automaton()
    return found


def scan_text(raw: bytes, finder: ahocorasick.Automaton) -> tuple[int, list[tuple[str, str, int]], int | None, float]:
    """Number of words, finds (phrase, label, first word), obligation level and certainty of one UTF-8 text."""
    words = raw.translate(_WORD_BYTES).split()
    line = (b" " + b" ".join(words) + b" ").decode(errors="replace")
    finds: list[tuple[str, str, int]] = []
    level, doubt, before, passed = None, 1.0, 0, 0
    text, spans = "", []
    for end, (phrase, size) in finder.iter(line):
        before += line.count(" ", passed, end)
        passed = end
        start = before - size
        if phrase == TAG:
            if not spans:
                text = raw.decode(errors="replace")
                spans = [m.end() for m in _WORD.finditer(text)]
            colon = re.compile(r"[ \t]*:").match(text, spans[start + size - 1])
            own, labels = evaluate(text, colon.end()) if colon else (None, set())
            finds += [(phrase, label, start) for label in sorted(labels)]
            doubt *= 1 - TAGGED if labels else 1
        else:
            own = LEVELS[PHRASES[phrase]]
            finds.append((phrase, PHRASES[phrase], start))
            granted = GRANTS.intersection(w.decode(errors="replace") for w in words[max(0, start - GRANT_REACH) : start])
            doubt *= 1 - (GRANTED if granted else MENTIONED)
        level = max((x for x in (level, own) if x is not None), default=None)
    return len(words), finds, level, 1 - doubt


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, finds, obligation, score.

    ``finds`` lists every place where a phrase of :data:`PHRASES` or an identifier tag names a
    licence (phrase, label, word: the number of its first word, from 0).  ``obligation`` is
    the strictest of all finds, null without any.  ``score``, from 0 to 1, says how certain it is that the text
    states its own licence: notices and tags count more than mentions.  Null and empty texts have no words and
    score 0.  Rows are treated one by one, repeated ones too; other columns are ignored, an empty
    table gives an empty result, and a text may be as long as one Spark row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = automaton()
        for batch in batches:
            data, offsets = columns.utf8(batch.column(1))
            rows = [scan_text(data[a:b].tobytes(), finder) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            finds = [f for row in rows for f in row[1]]
            listed = pa.StructArray.from_arrays(
                [pa.array([f[0] for f in finds], pa.string()), pa.array([f[1] for f in finds], pa.string()), pa.array([f[2] for f in finds], pa.int64())],
                ["phrase", "label", "word"],
            )
            ends = np.cumsum([0, *(len(row[1]) for row in rows)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([row[0] for row in rows], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), listed),
                    pa.array([None if row[2] is None else OBLIGATIONS[row[2]] for row in rows], pa.string()),
                    pa.array([row[3] for row in rows], pa.float64()),
                ],
                ["doc_id", "n_words", "finds", "obligation", "score"],
            )

    schema = "doc_id long, n_words long, finds array<struct<phrase:string,label:string,word:long>>, obligation string, score double"
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, schema)
