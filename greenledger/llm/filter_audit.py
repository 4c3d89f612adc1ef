"""What each text filter of a chain removes, in every order of the filters.

The files of a corpus are processed as a stream of micro-batches.  Each text gets
a mask of the filters that it fails.  Whether it copies a text with a smaller id
can change as files arrive: Spark's state store holds the smallest id of every distinct
text, and when a smaller one arrives, the earlier document is retracted from the
counters as an original and counted as a copy.  The counters, one per part and mask, then give the
effect of all orders without another look at the texts.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from greenledger.llm import columns
from greenledger.llm.shipping import map_batches, ship
from greenledger.session import work_dir

#: The filters and what makes a text fail.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "more than 3 % of the characters are capital letters A-Z",
    "D": "holds one of the signs # $ % & * |",
    "E": "copies a text with a smaller doc_id",
}
COPY = 1 << list(FILTERS).index("E")
FILES_PER_BATCH = 100_000
DOCS_PER_BUCKET = 5_000

_CAPITALS = bytes(range(65, 91))
_SIGNS = b"#$%&*|"
_PART = ["part", "good", "toxic"]
_TEXT = ["high", "low"]
_COUNTER = "part string, good boolean, toxic boolean, mask int, n long"


def text_mask(raw: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits."""
    words = raw.split()
    signs = len(raw) - len(raw.translate(None, _SIGNS))
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    points = len(raw.decode(errors="replace")) if capitals else 0
    return (len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1 | (100 * capitals > 3 * points) << 2 | (signs > 0) << 3


def masked(docs: DataFrame) -> DataFrame:
    """id, part, mask and a 128-bit digest of the text, as two numbers, for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = columns.utf8(batch.column(2))
            texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            digests = np.frombuffer(b"".join([hashlib.blake2b(t, digest_size=16).digest() for t in texts]), np.int64).reshape(-1, 2)
            masks = pa.array([text_mask(t) for t in texts], pa.int32())
            found = [batch.column(0), batch.column(1), masks, *(pa.array(np.ascontiguousarray(digests[:, k])) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(found, ["id", "part", "mask", *_TEXT])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.coalesce("lang", F.lit("")), "text")
    return map_batches(rows, run, "id long, part string, mask int, high long, low long")


def _combined(rows: DataFrame) -> DataFrame:
    """Rows of one text, part and label in a batch become one with their smallest id and number.

    A text copied a million times so reaches its task as a few rows.
    """
    keys = [*_TEXT, "mask", *_PART]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                grouped = pa.Table.from_batches([batch]).group_by(keys).aggregate([("id", "min"), ("id", "count")])
                yield from grouped.select([*keys, "id_min", "id_count"]).rename_columns([*keys, "id", "n"]).combine_chunks().to_batches()

    return map_batches(rows.select(*keys, "id"), run, "high long, low long, mask int, part string, good boolean, toxic boolean, id long, n long")


def _copies_marked(rows: pd.DataFrame, sign: int) -> pd.DataFrame:
    """Counter changes that turn originals into copies (1) or copies into originals (-1)."""
    copy, original = rows[[*_PART, "mask"]].assign(n=sign), rows[[*_PART, "mask"]].assign(n=-sign)
    return pd.concat([copy.assign(mask=copy["mask"] | COPY), original])


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Counter changes for the new rows of one bucket; the state holds the smallest id of each of its texts."""
    new = pd.concat(frames)
    before = pickle.loads(state.get[0]) if state.exists else new[:0].drop(columns=["bucket", "n"])
    first = pd.concat([before, new[before.columns]]).sort_values([*_TEXT, "id", *_PART]).drop_duplicates(_TEXT)
    state.update((pickle.dumps(first),))
    arrived = new[[*_PART, "mask", "n"]].assign(mask=new["mask"] | COPY)
    changes = pd.concat([arrived, _copies_marked(before, 1), _copies_marked(first, -1)])
    changes = changes.groupby([*_PART, "mask"], as_index=False)["n"].sum()
    yield changes[changes["n"] != 0]


def count_masks(spark: SparkSession, path: str, labels: DataFrame, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """(part, good, toxic, mask, n): how many documents of each part fail exactly the filters in ``mask``.

    Reads the Parquet files under ``path`` as a stream and stops when all are processed.  A batch writes its
    counter changes under its own number, so one that is repeated after a failure counts once.
    """
    ship(spark)
    schema = spark.read.parquet(path).schema
    folder, _, name = path.rstrip("/").rpartition("/")
    # As a pattern, the path may also name a single file.
    docs = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/{{{name}}}")
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id"))
    marks = marks.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = masked(docs).join(marks, "id", "left")
    marked = marked.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    # A call per text would cost far more than its work, so the texts of a bucket share their state.
    buckets = spark.read.parquet(path).count() // DOCS_PER_BUCKET + 1
    dealt = _combined(marked).withColumn("bucket", F.pmod("high", F.lit(buckets)))
    changes = dealt.groupBy("bucket").applyInPandasWithState(_update, _COUNTER, "texts binary", "update", GroupStateTimeout.NoTimeout)
    counters = work_dir(spark, "filter_counters")

    def add(batch: DataFrame, number: int) -> None:
        total = batch.groupBy(*_PART, "mask").agg(F.sum("n").alias("n"))
        total.write.mode("overwrite").parquet(f"{counters}/batch={number}")

    writer = changes.writeStream.outputMode("update").foreachBatch(add).trigger(availableNow=True)
    writer.option("checkpointLocation", work_dir(spark, "filter_stream")).start().awaitTermination()
    if not _written(spark, counters):
        return spark.createDataFrame([], _COUNTER)
    return spark.read.schema(_COUNTER).parquet(counters).groupBy(*_PART, "mask").agg(F.sum("n").alias("n")).where("n > 0")


def _written(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def _steps() -> Column:
    """Every step of every order: the order's name, the step's number and filter, and the filters before it."""
    steps = []
    for order in permutations(FILTERS):
        bits = [1 << list(FILTERS).index(f) for f in order]
        steps += [("".join(order), k + 1, bits[k], sum(bits[:k])) for k in range(len(bits))]
    return F.from_json(
        F.lit(str([{"filter_order": o, "step": k, "own": b, "earlier": e} for o, k, b, e in steps]).replace("'", '"')),
        "array<struct<filter_order:string,step:int,own:int,earlier:int>>",
    )


def filter_effects(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the counters of :func:`count_masks`.

    kept and removed count the documents left and removed by the step; redundant those that fail its filter but were
    removed before; unique_fails those that fail no other filter; good_lost and toxic_lost the labelled ones among the removed;
    shapley the documents that the step's filter removes, summed over all orders.
    """
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("good", "toxic", "mask", "n")).alias("groups"))
    rows = parts.select("part", "groups", F.explode(_steps()).alias("s")).select("part", "groups", "s.*")
    # A filter comes first among the k filters that a document fails in a k-th of all orders.
    orders = len(list(permutations(FILTERS)))

    def total(of, weight=lambda g: F.lit(1)) -> Column:
        return F.aggregate("groups", F.lit(0).cast("long"), lambda acc, g: acc + F.when(of(g), g["n"] * weight(g)).otherwise(0))

    fails = lambda g: g["mask"].bitwiseAND(F.col("own")) != 0
    reached = lambda g: g["mask"].bitwiseAND(F.col("earlier")) == 0
    removed = lambda g: fails(g) & reached(g)
    return rows.select(
        "part", "filter_order", "step",
        total(lambda g: reached(g) & ~fails(g)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda g: fails(g) & ~reached(g)).alias("redundant"),
        total(lambda g: g["mask"] == F.col("own")).alias("unique_fails"),
        total(lambda g: removed(g) & g["good"]).alias("good_lost"),
        total(lambda g: removed(g) & g["toxic"]).alias("toxic_lost"),
        total(fails, lambda g: (F.lit(orders) / F.bit_count(g["mask"])).cast("long")).alias("shapley"),
    )


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The effect of every order of the filters on the documents under ``path``, per language.

    Null texts and languages count as empty.  Of rows that repeat a doc_id and its text, all but one count as copies; a
    null doc_id counts as 0.  Labels that repeat a doc_id hold if any of them does.  An empty table gives an empty result.
    """
    return filter_effects(count_masks(spark, path, labels, files_per_batch))
