"""Reading the stored tables.

Tables are stored as Parquet, one folder or file per table, named after the
table under a common root.  Reads are lazy: Catalyst prunes the columns a query
does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from greenledger.sources import storage


def resolve(spark: SparkSession, path: str) -> str:
    """A Parquet location to read: the newest committed version of a versioned folder,
    otherwise ``path`` itself."""
    if storage.is_dir(spark, path) and storage.is_versioned(spark, path):
        current = storage.current_version(spark, path)
        if current is None:
            raise FileNotFoundError(f"no committed version under {path}")
        return current
    return path


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when ``root`` holds table ``name`` as a file, a folder or a committed version."""
    for path in (f"{root.rstrip('/')}/{name}.parquet", f"{root.rstrip('/')}/{name}"):
        if storage.exists(spark, path):
            if storage.is_dir(spark, path) and storage.is_versioned(spark, path):
                return storage.current_version(spark, path) is not None
            return True
    return False


def locate(spark: SparkSession, root: str, name: str) -> str:
    """Readable location of table ``name`` under ``root``."""
    plain = f"{root.rstrip('/')}/{name}"
    if storage.exists(spark, f"{plain}.parquet"):
        return f"{plain}.parquet"
    if storage.exists(spark, plain):
        return resolve(spark, plain)
    return f"{plain}.parquet"


_SCHEMAS: dict[tuple, T.StructType] = {}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, inferring its schema from the file footers only once per version.

    Schema inference runs a Spark job over the footers; the inferred schema is
    kept per (path, modification time, length), so a replaced file or a new
    version folder is inferred again.
    """
    key = storage.fingerprint(spark, path)
    schema = _SCHEMAS.get(key) if key else None
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    if key:
        _SCHEMAS[key] = df.schema
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored under ``root``."""
    return read_parquet(spark, locate(spark, root, name))


ROWS_PER_TASK = 500_000


def dealt_out(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """``rows``, made from the stored ``table``, dealt out by ``keys`` to as many tasks as the table's size asks for.

    Sorts and aggregates by these keys then need no more memory a task when the table grows.
    """
    tasks = math.ceil(table.count() / ROWS_PER_TASK)
    return rows.repartition(max(tasks, table.sparkSession.sparkContext.defaultParallelism), *keys)


class Tables(Mapping[str, DataFrame]):
    """The ESG tables stored under one root folder, read on first use.

    Tables are attributes (``tables.company``) and mapping entries
    (``tables["company"]``).
    """

    NAMES = (
        "company",
        "scope_emissions",
        "pillar_score",
        "supplier_audit",
        "risk_matrix",
        "opportunity",
        "sasb_weights",
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in Tables.NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in Tables.NAMES:
            raise KeyError(name)
        return getattr(self, name)

    def __iter__(self) -> Iterator[str]:
        return iter(Tables.NAMES)

    def __len__(self) -> int:
        return len(Tables.NAMES)
