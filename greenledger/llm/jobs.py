"""One job per corpus operator: each reads the stored tables under ``source_dir`` and applies one operator
of this package to the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenledger.llm import (
    decontamination,
    filter_audit,
    license_scan,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    personal_data,
    source_divergence,
    substring_dedup,
    token_counts,
    token_store,
    toxicity,
)
from greenledger.llm.columns import read_table
from greenledger.llm.tokens import tokenizer_file
from greenledger.session import work_dir


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose 2-word shingle sets are at least 80 % alike, with the one to keep."""
    return near_dedup.near_duplicates(read_table(spark, source_dir, "documents"), words=2)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 4,096 tokens, one row per piece with a
    checksum of its ids."""
    pieces = packing.pack(read_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids to a randomly addressable store and read them back, one row per
    document with its place in the store and a checksum of its ids."""
    path = work_dir(spark, "token_store")
    token_store.write_store(read_table(spark, source_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def line_deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the passages cut that an earlier document already holds."""
    return line_dedup.dedup_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))


def repeated_strings_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document loses when every 400-byte string that also starts elsewhere is removed."""
    cut = substring_dedup.remove_repeats(read_table(spark, source_dir, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose vec_id is divisible by 20."""
    vectors = read_table(spark, source_dir, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units."""
    return decontamination.contaminated(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = personal_data.find_personal_data(read_table(spark, source_dir, "documents"))
    counts = [
        (F.size("base") - F.size(F.array_remove("base.kind", i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)
    ]
    base = F.sha2(personal_data.span_text("base").cast("binary"), 256)
    return found.select("doc_id", *counts, base.alias("base_sha256"), personal_data.span_text("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document.  A fifth of the documents, by checksum of their id, never lends labels."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.score_documents(docs, read_table(spark, source_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


#: The notice phrases whose places are counted apart from what else the scan finds.
COUNTED_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in every document, where the counted notice phrases stand, and how certain the find is."""
    found = license_scan.scan_licenses(read_table(spark, source_dir, "documents"))
    found = found.withColumn("counted", F.filter("finds", lambda f: f["phrase"].isin(*COUNTED_PHRASES)))
    labels = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.col(f"{finds}.label"))), ",")
    return found.select(
        "doc_id", "n_words", F.size("counted").cast("long").alias("n_base"), F.array_min("counted.word").alias("first_word"),
        F.array_max("counted.word").alias("last_word"), labels("counted").alias("base_labels"), labels("finds").alias("labels"), "score", "obligation",
    )


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove from each language, at every step of every order."""
    return filter_audit.audit_filters(spark, f"{source_dir}/documents.parquet", read_table(spark, source_dir, "labels"))


def source_divergence_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms by which each stands out."""
    return source_divergence.divergence(read_table(spark, source_dir, "documents"))
