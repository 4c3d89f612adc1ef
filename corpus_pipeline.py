"""Turns a table of documents into training sequences.

The stages run in order, and each works on what the one before kept:

1. toxicity: documents scored as toxic go.
2. line dedup: passages that an earlier document already holds are cut; documents left without text go.
3. near duplicates: one document of every group stays.
4. decontamination: documents that hold benchmark items go.
5. packing: the texts become token sequences of near-equal length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from greenledger.llm.columns import read_table, remove_staged, stage
from greenledger.llm.tokens import tokenizer_file
from greenledger.session import written_copy


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The documents whose doc_id is among ``ids`` (left_semi) or not (left_anti)."""
    return docs.alias("d").join(ids.select(F.col("doc_id").cast("long")).alias("listed"), F.col("d.doc_id") == F.col("listed.doc_id"), how)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    scores = toxicity.score_documents(docs, read_table(spark, source_dir, "labels"))
    return _only(docs, stage(scores.where("score >= 0.5").select("doc_id"), "toxic_documents"), "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents without the passages that an earlier one holds; n_chars follows the text.

    A document that repeats earlier ones from beginning to end has nothing left, and goes.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_others")
    cut = line_dedup.dedup_lines(docs.select("doc_id", "text", others))
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("_others.n_chars"))
    changed = {"text": F.col("text"), "n_chars": n_chars}
    row = F.struct(*[changed.get(c, F.col(f"_others.`{c}`")).alias(c) for c in docs.columns])
    # As a generator and not as a filter, which Spark would move below the cutting and so cut every text again for it.
    left = (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    return cut.select(F.inline(F.when(left, F.array(row))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    groups = near_dedup.near_duplicates(docs)
    return _only(docs, groups.where(~F.col("kept")), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.decontaminate(docs, read_table(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token sequences of at most 4,096 ids, one row per piece of a document."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


def _after_written(apply: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage whose predecessors' results are written, so that the tables they worked with can go first."""

    def run_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        remove_staged(spark)
        return apply(spark, docs, source_dir)

    return run_stage


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", _after_written(cut_repeated_passages)),
    ("near duplicates", _after_written(drop_near_duplicates)),
    ("decontamination", _after_written(drop_benchmark_leaks)),
    ("packing", _after_written(pack_sequences)),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``source_dir``; each stage's result is written and read again."""
    docs = read_table(spark, source_dir, "documents")
    for name, apply in STAGES:
        docs = written_copy(apply(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
