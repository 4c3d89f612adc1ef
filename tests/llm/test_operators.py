"""Corpus operators against brute-force versions and exact round trips, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from greenledger.llm import (
    decontamination,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    personal_data,
    substring_dedup,
    token_counts,
    token_store,
    toxicity,
)
from greenledger.llm.suffixes import common_prefixes, prefix_ranks, suffix_array
from greenledger.llm.tokens import Encoder, tokenizer_file

DOCS = "doc_id long, text string, _id string, hash int"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abdeiklmnorstu") for _ in range(pick.randint(2, 8))) for _ in range(n))


def table(spark, texts: dict):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], DOCS)


def corpus() -> dict:
    """Made-up texts: copies, near copies, a shared passage, nulls, empties, one word, a very long text."""
    base, shared = words(1, 120).split(), words(2, 80)
    texts = {0: None, 1: "", 2: " \n\t ", 3: "single", 4: " ".join(base), 5: " ".join(base), 6: words(3, 60000)}
    for k in range(12):
        near = base[:]
        near[5 + 9 * k] = f"edit{k}"
        texts[10 + k] = " ".join(near)
        texts[40 + k] = f"{words(50 + k, 40)} {shared} {words(90 + k, 40)}"
    texts[60] = "A" * 3000
    texts[61] = "naïve Straße\nÀ la carte " + shared
    return texts


def test_near_duplicates_equal_brute_force(spark):
    texts = corpus()

    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({k: k + 32 for k in range(65, 91)}))
        return {tuple(own[k : k + 2]) for k in range(len(own) - 1)} or ({tuple(own)} if own else set())

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_dedup.near_duplicates(table(spark, texts), words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in texts
    }


def test_compared_texts_are_picked_without_a_shuffle(spark, monkeypatch):
    docs, ids = table(spark, {k: words(k, 20) for k in range(9)}), spark.createDataFrame([(2,), (5,)], "id long")
    monkeypatch.setattr(near_dedup, "map_batches", lambda texts, *_: texts)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for limit, join in ((2, "BroadcastHashJoin"), (1, "SortMergeJoin")):
            monkeypatch.setattr(near_dedup, "SENT_IDS", limit)
            picked = near_dedup._full_sets(docs, ids, 2)
            assert join in picked._jdf.queryExecution().executedPlan().toString()
            assert sorted(r["id"] for r in picked.collect()) == [2, 5]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repeated_strings_equal_brute_force(spark):
    texts, length = corpus(), 100
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen: dict[bytes, int] = {}
    for b in raw.values():
        for k in range(len(b) - length + 1):
            seen[b[k : k + length]] = seen.get(b[k : k + length], 0) + 1
    expected = {}
    for i, b in raw.items():
        cut = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                cut[k : k + length] = True
        runs = int(np.sum(np.diff(np.concatenate([[0], cut.astype(int)])) == 1))
        expected[i] = (len(b), int(cut.sum()), runs, np.frombuffer(b, np.uint8)[~cut].tobytes())
    found = substring_dedup.remove_repeats(table(spark, texts), length).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected


def test_strings_are_found_across_split_shards(spark, monkeypatch):
    shared = words(7, 60)
    texts = {k: f"{words(100 + k, 30)} {shared} {words(200 + k, 30)}" for k in range(8)}
    whole = substring_dedup.remove_repeats(table(spark, texts), 100).collect()
    monkeypatch.setattr(substring_dedup, "SPLIT_RUNS", 1)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 500)
    split = substring_dedup.remove_repeats(table(spark, texts), 100).collect()
    assert sorted(whole) == sorted(split)
    assert all(r["n_removed"] >= len(shared) for r in split)


def test_suffix_array_and_prefixes():
    for text in (b"banana", b"a" * 50, b"\0\0\0", b"abcabcabc" * 5, b"x"):
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:])
        for at, found in enumerate(common_prefixes(data, order, 20, 4)[1:], 1):
            a, b = text[order[at - 1] :], text[order[at] :]
            same = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            assert min(found, 20) == min(same, 20)


def test_prefix_ranks_stop_at_the_wanted_depth():
    text = words(3, 40).encode() * 3 + b"a" * 60
    for depth in (8, 11, 16, 45, 100):
        ranks = prefix_ranks(np.frombuffer(text, np.uint8), depth).tolist()
        places = range(len(text) - depth + 1)
        order = sorted(places, key=lambda k: ranks[k])
        assert [text[k : k + depth] for k in order] == sorted(text[k : k + depth] for k in places)
        assert len({ranks[k] for k in places}) == len({text[k : k + depth] for k in places})


def test_line_dedup_cuts_shared_passages_once(spark):
    passage = " ".join(f"{words(k, 9)}." for k in range(300, 312))
    texts = {k: f"{words(400 + k, 12)}. {passage} {words(500 + k, 12)}." for k in range(1, 5)}
    texts |= {8: None, 9: "", 10: words(600, 100), 11: f"{words(700, 9)}.\n" * 3}
    rows = {r["doc_id"]: r for r in line_dedup.dedup_lines(table(spark, texts)).collect()}
    assert rows[1]["text"] == texts[1] and rows[8]["text"] is None and rows[9]["text"] == "" and rows[10]["text"] == texts[10]
    for k in (2, 3, 4):
        assert len(passage) / 2 < rows[k]["n_removed"] <= len(passage) + 1
        assert rows[k]["text"].startswith(words(400 + k, 12)) and rows[k]["text"].endswith(f"{words(500 + k, 12)}.")
    assert rows[1].asDict().keys() == {"doc_id", "text", "_id", "hash", "n_removed"}


def test_line_dedup_cuts_passages_without_whole_sentences(spark):
    texts, left = {}, {}
    for n, passage in enumerate((words(800, 60), f"{words(801, 30)}. {words(802, 30)}", words(803, 30) + ".\n" + words(804, 40), words(805, 400))):
        for k in range(3):
            begin, end = words(810 + 10 * n + k, 20), words(850 + 10 * n + k, 20)
            texts[10 * n + k] = f"{begin}\n\n {passage} {end}\n"
            left[10 * n + k] = f"{begin}\n\n {end}\n" if k else texts[10 * n + k]
    texts[90] = f"{words(900, 9)} {words(901, 70)} {words(902, 9)} {words(901, 70)} {words(903, 9)}"
    left[90] = f"{words(900, 9)} {words(901, 70)} {words(902, 9)} {words(903, 9)}"
    rows = line_dedup.dedup_lines(table(spark, texts)).collect()
    assert {r["doc_id"]: r["text"].split() for r in rows} == {i: t.split() for i, t in left.items()}
    assert all(r["n_removed"] == len(texts[r["doc_id"]]) - len(r["text"]) for r in rows)


def test_line_dedup_cuts_every_long_run_that_stands_earlier(spark):
    halves = [words(700, 40), words(701, 40)]
    texts = {
        1: f"{words(710, 20)} {halves[0]} {words(711, 9)}", 2: f"{words(712, 20)} {halves[1]} {words(713, 9)}",
        3: f"{words(714, 11)} {halves[0]} {halves[1]} {words(715, 60)}", 4: f"{words(716, 30)}  {halves[0]}\n{halves[1]} {words(717, 30)}",
        5: " ".join(["ha"] * 120), 6: None, 7: "", 8: " \n", 9: f"é{words(718, 3)} {words(715, 60)}",
    }
    pick = random.Random(3)
    pool = [words(720 + k, 30) for k in range(12)]  # without sentence ends, so that a text is one chunk
    texts |= {20 + k: " ".join([f"x{k}", *pick.choices(pool, k=6)]) for k in range(40)}
    size, seen, left = line_dedup.MIN_WORDS, set(), {}
    for i, text in sorted(texts.items()):
        own = (text or "").split()
        gone = set()
        for k in range(len(own) - size + 1):
            run = tuple(own[k : k + size])
            if run in seen:
                gone.update(range(k, k + size))
            seen.add(run)
        left[i] = [w for k, w in enumerate(own) if k not in gone]
    rows = {r["doc_id"]: r for r in line_dedup.dedup_lines(table(spark, texts)).collect()}
    assert {i: (r["text"] or "").split() for i, r in rows.items()} == left
    assert all(r["n_removed"] == len(texts[i] or "") - len(r["text"] or "") for i, r in rows.items())
    assert rows[6]["text"] is None and rows[8]["text"] == " \n" and len(left[4]) == 60


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(k, rng.normal(size=8).astype(np.float32).tolist()) for k in range(300)]
    rows[7] = (7, rows[40][1])
    usable = dict(rows)
    odd = [(900, None), (920, [0.0] * 8), (940, [float("nan")] * 8), (960, [None] + [1.0] * 7)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors, 5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 20):
        near = sorted((-float(np.dot(np.float64(usable[q]), np.float64(v))), k) for k, v in usable.items() if k != q)[:5]
        expected += [(q, r, k, -s) for r, (s, k) in enumerate(near, 1)]
    assert [tuple(r)[:3] for r in found] == [e[:3] for e in expected]
    assert np.allclose([r["score"] for r in found], [e[3] for e in expected], rtol=1e-12)


def test_base_spans_equal_regular_expressions(spark):
    # All personal data here is made up for the test.
    texts = {
        1: "é mail a.b+c@x-1.example.org, x@y z@w.co_m@n.de 10.0.0.1 300.1.1.1 1.2.3.4.5.6.7.8",
        2: "card 4111 1111-1111 1111 and 4111111111111112 or +1 (212) 555-0100, +12 3",
        3: None, 4: "", 5: "9" * 20000, 6: "phone (212) 555-0100 now",
    }
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, hit):
        digits = re.sub("[^0-9]", "", hit)
        doubled = sum(int(d) * (1 + k % 2) - 9 * (int(d) * (1 + k % 2) > 9) for k, d in enumerate(reversed(digits)))
        return {"email": True, "ip": all(int(p) < 256 for p in hit.split(".")) if kind == "ip" else False, "card": 16 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]

    for row in personal_data.find_personal_data(table(spark, texts)).collect():
        expected = [(k, m.start(), m.end()) for k, (kind, p) in enumerate(kinds.items()) for m in re.finditer(p, texts[row["doc_id"]] or "") if valid(kind, m[0])]
        assert [tuple(s) for s in row["base"]] == expected
        assert set(row["base"]) <= set(row["spans"])


def test_reliabilities_follow_agreement():
    truth = personal_data.estimate([((1, 1, 1), 50), ((1, 1, 0), 10), ((0, 0, 1), 40), ((0, 0, 0), 60)])
    assert truth[0] > 0.9 > 0.1 > truth[3]


def test_toxicity_on_held_out_texts(spark):
    # "grobian" and "flegel" stand in for insults; the texts are made up for the test.
    def text(k, bad):
        own = words(1000 + k, 30).split()
        return " ".join([*own[:9], bad, *own[9:]])

    train = {k: text(k, ("grobian", "flegel")[k % 4 // 2] if k % 2 else "garten") for k in range(80)}
    test = {100: text(100, "gr0b1an"), 101: text(101, "fleeegel"), 102: text(102, "garten"), 103: None, 104: "", 105: text(105, "f l e g e l"),
            106: text(106, "g r 0 b 1 a n"), 107: text(107, "f-l-3-g-e-l"), 108: text(108, "1 2 3 4"), 109: text(109, "g a r t e n")}
    labels = spark.createDataFrame([(k, k % 2) for k in train], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(table(spark, train | test), labels).collect()}
    assert {k for k in test if scores[k] >= 0.5} == {100, 101, 105, 106, 107}


def test_word_piece_counts_equal_the_library(spark):
    entries = {"a", "b", "c", "ab", "abc", "bcd", "cab", "d", "abcdab", "ß"}
    counter = token_counts.PieceCounter(entries)
    library = Tokenizer(models.WordPiece({p: k for k, p in enumerate([*entries, *("##" + e for e in entries), "[UNK]"])}, unk_token="[UNK]"))
    library.pre_tokenizer = pre_tokenizers.Whitespace()
    pick = random.Random(3)
    for _ in range(500):
        word = "".join(pick.choice("abcdße") for _ in range(pick.randint(1, 12)))
        assert counter.word(word) == len(library.encode(word).ids), word
    rows = token_counts.count_tokens(table(spark, {1: None, 2: "", 3: "a b"}), tokenizer_file("word_bpe_49k.json")).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 0, 0), (2, 0, 0), (3, 2, 2)]


@pytest.mark.parametrize("lengths", [[], [1], [4096], [5000, 1, 1], [700] * 50, list(range(1, 900, 7))])
def test_packing_holds_every_token_once(lengths):
    pieces = packing.pack_lengths(lengths, 4096)
    held = [np.zeros(n, int) for n in lengths]
    windows: dict[int, list] = {}
    for k, start, n, window, offset in pieces:
        held[k][start : start + n] += 1
        windows.setdefault(window, []).append((offset, n))
    assert all((h == 1).all() for h in held)
    for own in windows.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist() and sum(n for _, n in own) <= 4096
    assert len(windows) <= -(-sum(lengths) // 4096) + 1


def test_packed_and_stored_ids_are_the_tokenizers(spark, tmp_path):
    texts = corpus() | {70: "  two   blanks \n and\n\nbreaks's ", 71: "tab\tİ ΑΣ <|endoftext|>\x00 x"}
    for name, end in (("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 0)):
        library = Tokenizer.from_file(tokenizer_file(name))
        library.encode_special_tokens = True
        ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, end], "<u4") for i, t in texts.items()}
        rows = packing.pack(table(spark, texts), tokenizer_file(name), end).orderBy("doc_id", "start").collect()
        joined = {i: b"".join(bytes(r["ids"]) for r in rows if r["doc_id"] == i) for i in texts}
        assert joined == {i: x.tobytes() for i, x in ids.items()}
        path = str(tmp_path / name)
        token_store.write_store(table(spark, texts), path, tokenizer_file(name), end)
        start = 0
        for row in token_store.read_store(spark, path).orderBy("doc_id").collect():
            own = ids[row["doc_id"]]
            assert (row["start"], row["n_tokens"], zlib.crc32(bytes(row["ids"]))) == (start, len(own), zlib.crc32(own.tobytes()))
            start += len(own)
        asked = [(i, k) for i, own in ids.items() for k in (-1, 0, len(own) // 2, len(own) - 1, len(own))] + [(999, 0), (None, 0), (70, None)]
        found = token_store.read_tokens(spark, path, spark.createDataFrame(asked, "doc_id long, index long")).collect()
        expected = {(i, k, int(ids[i][k])) for i, k in asked if i in ids and k is not None and 0 <= k < len(ids[i])}
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoded_words_equal_whole_texts(name, monkeypatch):
    """Texts of random signs, made up for the test, also when the encoder forgets the words it knows."""
    monkeypatch.setattr("greenledger.llm.tokens.CACHE_WORDS", 500)
    encoder, rng = Encoder(tokenizer_file(name)), random.Random(3)
    signs = "aB é.,!\n\n  \t\r's17-&*$#\"()É<|>ā/@~+=%`_"
    texts = ["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(3000)]
    texts += [None, "", "<|endoftext|> it's.'s", "end.\nNext,\n\nlast &&&"]
    for at in range(0, len(texts), 100):
        for text, ids in zip(texts[at : at + 100], encoder.encode(texts[at : at + 100]), strict=True):
            assert np.frombuffer(ids, encoder.dtype).tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_codes_give_any_token_without_decoding():
    ids = np.random.default_rng(1).integers(0, 70000, 3000)
    ids[:700] = 5
    codes = token_store.TokenCodes(token_store.encode_ids(ids))
    assert codes.all().tolist() == ids.tolist()
    assert [codes[k] for k in range(0, 3000, 37)] == ids[::37].tolist()
    assert len(token_store.TokenCodes(token_store.encode_ids(np.zeros(0, int)))) == 0


def test_reparameterised_questions_are_found(spark):
    question = "A train leaves the old station with 40 crates of apples and arrives after 3 hours in Leeds where Anna unloads 12 crates before lunch"
    other = question.replace("40", "75").replace("Leeds", "Bonn").replace("12", "9").replace("Anna", "Marie")
    torn = question.replace("12 crates", "40 crates").replace("40 crates of", "8 crates of")
    texts = {1: words(1, 50), 2: f"{words(2, 30)}. {question}. {words(3, 30)}", 3: f"{words(4, 30)}. {other}. {words(5, 9)}", 4: None, 5: "", 6: torn}
    items = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["changed"]) for r in decontamination.contaminated(table(spark, texts), items).collect()}
    assert found == {2: (7, False), 3: (7, True), 6: (7, True)}
    clean = decontamination.decontaminate(table(spark, texts), items)
    assert clean.columns == ["doc_id", "text", "_id", "hash"]
    assert {r["doc_id"] for r in clean.collect()} == {1, 4, 5}


def test_questions_asked_twice_with_other_numbers_are_found(spark):
    question = "A baker fills 40 trays with rolls and sells 12 of them before noon so how many trays are left for the evening"
    other, third = question.replace("40", "75"), question.replace("40", "31").replace("12", "8")
    texts = {1: f"{question}. {words(1, 30)}. {other}", 2: f"{other}. {third}.", 3: words(2, 60)}
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    found = {r["doc_id"]: (r["share"], r["changed"]) for r in decontamination.contaminated(table(spark, texts), items).collect()}
    assert found == {1: (1.0, False), 2: (1.0, True)}


def test_empty_tables_and_repeated_rows(spark):
    empty = table(spark, {1: "x"}).where("doc_id = 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    path = tokenizer_file("word_bpe_49k.json")
    for result in (
        near_dedup.near_duplicates(empty), substring_dedup.remove_repeats(empty), line_dedup.dedup_lines(empty), packing.pack(empty, path, 2),
        personal_data.find_personal_data(empty), toxicity.score_documents(empty, labels), token_counts.count_tokens(empty, path),
        decontamination.contaminated(empty, items), token_store.encode_documents(empty, path, 0),
    ):
        assert result.collect() == []
    twice = table(spark, {1: words(1, 90), 2: words(1, 90)}).union(table(spark, {1: words(1, 90)})).union(spark.createDataFrame([(None, words(1, 90), "", 0)], DOCS))
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_dedup.near_duplicates(twice).collect()) == [(0, 0), (1, 1), (1, 1), (2, 1)]
    assert all(r["n_removed"] == r["n_bytes"] for r in substring_dedup.remove_repeats(twice, 100).collect())


def test_short_and_numeric_items_are_found_by_their_words(spark):
    sums = "7 + 5 = 12 and 9 + 8 = 17 and 3 + 4 = 7"
    texts = {1: f"{words(1, 30)} Name three rivers. {words(2, 9)}", 2: f"{words(3, 9)}. {sums}.", 3: "Name three lakes. 7 + 5 = 13 and 1 + 8 = 9", 4: "rivers three name"}
    items = spark.createDataFrame([(1, "Name three rivers"), (2, sums), (3, "No"), (4, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["changed"]) for r in decontamination.contaminated(table(spark, texts), items).collect()}
    assert found == {(1, 1, False), (2, 2, False)}


def test_many_short_texts_pack_in_bounded_memory():
    pieces = packing.pack_lengths([1] * 300_000, 4096)
    assert len(pieces) == 300_000 and len({p[3] for p in pieces}) == -(-300_000 // 4096)


def test_copied_documents_are_left_without_text(spark):
    text = words(5, 60)
    rows = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.dedup_lines(table(spark, {3: text, 1: text, 2: text, 4: "short", 5: "short"})).collect()}
    assert rows == {1: (text, 0), 2: ("", len(text)), 3: ("", len(text)), 4: ("short", 0), 5: ("short", 0)}
