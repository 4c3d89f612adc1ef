"""Personal data in texts, by weak supervision, in Spark's own functions.

Patterns with firm rules give the base spans.  Looser patterns propose further
spans, and three labelers vote on each: a format rule, a list of cue words before
the span, and the span's surroundings.  Expectation-maximisation estimates from
the vote counts alone how reliable each labeler is.  The spans' probabilities then
train a classifier on votes and kind, and what it accepts joins the base spans.

Votes are counted in Spark; only the few possible vote patterns reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: The base patterns.  Possessive repeats and look-behinds keep long runs of letters or digits linear.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Looser patterns, and the cue words that speak for them.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{2,64}(?: ?[\[(]at[\])] ?)[a-z0-9-]{2,63}(?: ?[\[(]dot[\])] ?|\.)[a-z]{2,10}(?![a-z])",
    "phone": r"(?<![0-9+(). -])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
CUES = {"email": "mail|contact|write", "phone": "phone|tel|call|mobile|fax|cell"}


def _found(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` as an array of (match, begin, end) in code points.

    The pieces between matches and the matches alternate, so their lengths add up
    to every match's place.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    step = lambda acc, x: F.struct(
        (acc["at"] + F.length(x["piece"]) + F.length(x["hit"])).alias("at"),
        F.concat(
            acc["out"],
            F.array(F.struct(x["hit"].alias("hit"), (acc["at"] + F.length(x["piece"])).alias("begin"), (acc["at"] + F.length(x["piece"]) + F.length(x["hit"])).alias("end"))),
        ).alias("out"),
    )
    empty = F.array().cast("array<struct<hit:string,begin:int,end:int>>")
    pairs = F.zip_with(hits, F.slice(pieces, 1, F.greatest(F.size(hits), F.lit(0))), lambda hit, piece: F.struct(hit.alias("hit"), piece.alias("piece")))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("out")), step, lambda acc: acc["out"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(hit, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (part.cast("decimal(38,0)") <= 255))
    if kind == "card":
        return F.length(_digits(hit)).between(16, 19) & F.call_function("luhn_check", _digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(8, 15)
    return F.lit(True)


#: What a text must contain before a pattern is tried.
_NEEDS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}


def _base_spans(text: Column, kind: str) -> Column:
    none = F.array().cast("array<struct<hit:string,begin:int,end:int>>")
    found = F.filter(_found(text, BASE[kind]), lambda m: _valid(kind, m["hit"]))
    return F.when(text.rlike(_NEEDS[kind]), found).otherwise(none)


def _candidates(text: Column) -> Column:
    """Spans proposed by the loose patterns, with the three votes on each."""

    def votes(kind: str) -> Column:
        def vote(m: Column) -> Column:
            before = F.lower(F.substring(text, F.greatest(m["begin"] - 24, F.lit(0)) + 1, F.least(m["begin"], F.lit(24))))
            around = F.concat(F.substring(text, F.greatest(m["begin"], F.lit(1)), F.lit(1)), F.substring(text, m["end"] + 1, F.lit(1)))
            plain = _digits(m["hit"])
            form = F.length(plain).between(10, 11) & ~plain.startswith("0") if kind == "phone" else ~m["hit"].rlike(r"\s{2}|\.\.")
            return F.struct(
                F.lit(kind).alias("kind"), m["begin"].alias("begin"), m["end"].alias("end"), form.alias("form"),
                before.rlike(CUES[kind]).alias("cue"), (~around.rlike(r"[=/_#&]")).alias("open"),
            )

        return F.transform(_found(text, LOOSE[kind]), vote)

    none = F.array().cast("array<struct<kind:string,begin:int,end:int,form:boolean,cue:boolean,open:boolean>>")
    likely = {"email": r"(?i)[\[(]at[\])]", "phone": r"[0-9]{3}[ .-][0-9]{4}"}
    return F.concat(*[F.when(text.rlike(likely[k]), votes(k)).otherwise(none) for k in LOOSE])


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that each vote pattern marks a true span, by expectation-maximisation.

    ``patterns`` holds (votes, count).  Labelers are taken as independent given the truth.
    """
    if not patterns:
        return []
    truth = [0.1 + 0.8 * sum(v) / len(v) for v, _ in patterns]
    for _ in range(rounds):
        true = sum(p * n for p, (_, n) in zip(truth, patterns, strict=True)) + 1
        false = sum((1 - p) * n for p, (_, n) in zip(truth, patterns, strict=True)) + 1
        hit = [(sum(p * n * v[k] for p, (v, n) in zip(truth, patterns, strict=True)) + 0.8) / true for k in range(len(patterns[0][0]))]
        slip = [(sum((1 - p) * n * v[k] for p, (v, n) in zip(truth, patterns, strict=True)) + 0.2) / false for k in range(len(hit))]
        hit, slip = ([min(max(x, 0.01), 0.99) for x in side] for side in (hit, slip))
        for i, (votes, _) in enumerate(patterns):
            odds = math.log(true / false) + sum(math.log(h / s) if v else math.log((1 - h) / (1 - s)) for v, h, s in zip(votes, hit, slip, strict=True))
            truth[i] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth


def fit(rows: list[tuple[tuple[float, ...], int, float]], steps: int = 2000) -> list[float]:
    """Logistic regression on (features, count, probability) rows; the first feature is constant."""
    weights = [0.0] * (len(rows[0][0]) if rows else 0)
    total = sum(n for _, n, _ in rows)
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for x, n, target in rows:
            p = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x, strict=True))))
            slope = [s + n / total * (p - target) * v for s, v in zip(slope, x, strict=True)]
        weights = [w - s for w, s in zip(weights, slope, strict=True)]
    return weights


def span_classifier(docs: DataFrame) -> list[float]:
    """Weights of (constant, form, cue, open, is phone) learned from the votes on all documents."""
    votes = docs.select(F.explode_outer(_candidates(F.coalesce("text", F.lit("")))).alias("c")).where("c is not null")
    counts = votes.groupBy("c.kind", "c.form", "c.cue", "c.open").count().collect()
    patterns = [((int(r["form"]), int(r["cue"]), int(r["open"])), r["count"]) for r in counts]
    truth = estimate(patterns)
    return fit([((1.0, *map(float, v), float(r["kind"] == "phone")), n, p) for r, (v, n), p in zip(counts, patterns, truth, strict=True)])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, base and spans: arrays of (kind, begin, end) in code points, by kind and then place.

    ``base`` holds what the firm patterns find, ``spans`` also what the classifier
    accepts.  Null and empty texts hold nothing.  Each row is judged by itself, so
    repeated rows repeat their result.
    """
    weights = span_classifier(docs)
    text = F.col("_text")
    place = lambda kind: lambda m: F.struct(F.lit(kind).alias("kind"), m["begin"].alias("begin"), m["end"].alias("end"))
    base = F.concat(*[F.transform(_base_spans(text, kind), place(i)) for i, kind in enumerate(KINDS)])
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).select("doc_id", "_text", base.alias("base"))
    if not weights:
        return rows.select("doc_id", "base", F.col("base").alias("spans"))

    def accepted(c: Column) -> Column:
        features = [F.lit(1), c["form"].cast("int"), c["cue"].cast("int"), c["open"].cast("int"), (c["kind"] == "phone").cast("int")]
        score = reduce(lambda a, b: a + b, [F.lit(w) * f for w, f in zip(weights, features, strict=True)])
        apart = ~F.exists("base", lambda b: (b["begin"] < c["end"]) & (c["begin"] < b["end"]))
        return (score > 0) & apart

    more = F.transform(
        F.filter(_candidates(text), accepted),
        lambda c: F.struct(F.when(c["kind"] == "phone", KINDS.index("phone")).otherwise(0).alias("kind"), c["begin"].alias("begin"), c["end"].alias("end")),
    )
    return rows.select("doc_id", "base", F.array_sort(F.concat("base", more)).alias("spans"))


def span_text(spans: str) -> Column:
    """The spans as kind:begin:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["begin"], s["end"])), ",")
