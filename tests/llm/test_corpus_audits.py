"""Licence scan, filter audit and source divergence against brute-force versions on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from greenledger.llm import filter_audit, license_scan, source_divergence

LOWER = {k: k + 32 for k in range(65, 91)}
DOCS = "doc_id long, text string, lang string, source string, mask int, n long"


def documents() -> list[tuple]:
    """Copies, nulls, empty texts, signs, capitals and a long text, over two languages and four sources."""
    pick = random.Random(11)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 3))) for _ in range(60)]
    rows = []
    for k in range(120):
        text = " ".join(pick.choices(words, k=pick.choice([0, 3, 40, 230])))
        text = pick.choice([text, text.upper(), text.title() + " #", f"{text},{text}"])
        rows.append((k, text, pick.choice(["en", "de", None]), pick.choice(["a", "b", "c", None])))
    rows += [(200 + k, rows[3 * k][1], "de", "a") for k in range(30)] + [(300, None, "en", None), (301, "", "fr", "a"), (302, "x" * 50_000 + " y", "en", "a")]
    return [(*row, 1, 2) for row in rows]


@pytest.mark.parametrize(
    ("text", "level", "labels"),
    [
        ("MIT", 0, {"mit"}),
        ("(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0", 1, {"mit", "apache", "gpl"}),
        ("MIT AND GPL-3.0-or-later OR BSD-3-Clause", 0, {"mit", "gpl", "bsd"}),
        ("MIT AND (GPL-3.0+ OR CC-BY-NC-4.0)", 2, {"mit", "gpl", "cc-by-nc"}),
        ("GPL-2.0 and it is old", 2, {"gpl"}),
        ("MIT or", 0, {"mit"}),
        ("(MIT", 0, {"mit"}),
        ("((MIT) and", 0, {"mit"}),
        ("see the file", None, set()),
        (") or (", None, set()),
        ("", None, set()),
    ],
)
def test_licence_expressions(text, level, labels):
    assert license_scan.evaluate(text) == (level, labels)


def test_licence_finds_equal_a_search_of_the_words(spark):
    pick = random.Random(2)
    parts = ["MIT License", "mit-license", "CC  BY", "cc by-nc", "GNU\nGeneral Public License", "gnu", "general", "é", "Apache (License)", "x1"]
    texts = {k: " ".join(pick.choices(parts, k=pick.randint(0, 12))) for k in range(200)}
    texts |= {500: None, 501: "// SPDX-License-Identifier: MIT OR GPL-2.0\nrest", 502: "Released under the MIT License.", 503: "SPDX-License-Identifier"}
    frame = spark.createDataFrame([(k, t, "s") for k, t in texts.items()], "doc_id long, text string, score string")
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(frame).collect()}
    for k, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = {(p, i) for p in license_scan.PHRASES for i in range(len(words)) if words[i : i + p.count(" ") + 1] == p.split()}
        assert rows[k]["n_words"] == len(words)
        assert {(f["phrase"], f["word"]) for f in rows[k]["finds"] if f["phrase"] != license_scan.TAG} == places
    assert {f["label"] for f in rows[501]["finds"]} == {"mit", "gpl"} and rows[501]["obligation"] == "permissive"
    assert rows[502]["score"] > 0.5 > rows[503]["score"] == rows[500]["score"] == 0


def test_filter_audit_equals_brute_force(spark, tmp_path):
    rows = documents()
    labels = {k: (k % 2, k % 3 == 0) for k in range(0, 120, 2)}
    for part in range(4):  # later files hold smaller ids, so earlier originals turn into copies
        own = [r for k, r in enumerate(rows) if k % 4 == 3 - part]
        spark.createDataFrame(own, DOCS).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    frame = spark.createDataFrame([(k, a, int(b)) for k, (a, b) in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(spark, str(tmp_path / "docs"), frame, files_per_batch=1).collect()

    first: dict[str, int] = {}
    for row in rows:
        first[row[1] or ""] = min(first.get(row[1] or "", 999), row[0])
    fails = []
    for i, text, lang, *_ in rows:
        words = (text := text or "").split()
        checks = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search("[#$%&*|]", text)), first[text] < i]
        fails.append((lang or "", {f for f, failed in zip("ABCDE", checks, strict=True) if failed}, labels.get(i, (0, 0))))
    expected, all_orders = {}, Counter()
    for part in {f[0] for f in fails}:
        for order in permutations("ABCDE"):
            for step, own in enumerate(order, 1):
                mine = [f for f in fails if f[0] == part]
                reached = [f for f in mine if not f[1] & set(order[: step - 1])]
                gone = [f for f in reached if own in f[1]]
                all_orders[part, own] += len(gone)
                expected[part, "".join(order), step] = [
                    len(reached) - len(gone), len(gone), sum(own in f[1] for f in mine) - len(gone), sum(f[1] == {own} for f in mine),
                    sum(f[2][0] == 1 for f in gone), sum(bool(f[2][1]) for f in gone),
                ]
    for (part, order, step), row in expected.items():
        row.append(all_orders[part, order[step - 1]])
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == expected
    assert len(found) == len(expected)


def test_source_divergence_equals_brute_force(spark, monkeypatch):
    rows = documents()
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        lang, source = lang or "", source or ""
        sources[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    expected = {}
    for lang in sources:
        terms = [t for t, n in docs[lang].items() if n >= 3]
        total = {s: sum(counts[lang, s][t] for t in terms) for s in sources[lang]}
        share = lambda n, all_n: 1 + 10**9 * (n + 1) // (all_n + len(terms))
        p = {s: {t: share(counts[lang, s][t], total[s]) for t in terms} for s in sources[lang]}
        q = {t: share(sum(counts[lang, s][t] for s in sources[lang]), sum(total.values())) for t in terms}
        for s in sources[lang]:
            pairs = sorted((-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in terms), o) for o in sources[lang] - {s})
            best = sorted((-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in terms if counts[lang, s][t] and p[s][t] > q[t])[:9]
            expected |= {(lang, s, "pair", k): (o, -v) for k, (v, o) in enumerate(pairs, 1)}
            expected |= {(lang, s, "term", k): (t.decode(), -v) for k, (v, t) in enumerate(best, 1)}
    frame = spark.createDataFrame(rows, DOCS)
    for block in (source_divergence.BLOCK_BYTES, 2000):
        monkeypatch.setattr(source_divergence, "BLOCK_BYTES", block)
        found = source_divergence.divergence(frame, top_terms=9).collect()
        assert {(r["lang"], r["source"], r["part"], r["rank"]): (r["item"], r["value"]) for r in found} == expected
        assert len(found) == len(expected)


def test_counts_beyond_64_bits_stay_exact():
    import numpy as np

    n = np.array([3, 10**13])
    assert source_divergence._share(n, np.array([7, 3 * 10**13])).tolist() == [1 + 10**9 * 4 // 7, 1 + 10**9 * (10**13 + 1) // (3 * 10**13)]


def test_audits_of_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    empty.write.parquet(str(tmp_path / "docs"))
    assert license_scan.scan_licenses(empty).collect() == []
    assert source_divergence.divergence(empty).collect() == []
    assert filter_audit.audit_filters(spark, str(tmp_path / "docs"), labels).collect() == []
