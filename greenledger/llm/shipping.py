"""Arrow functions on executors that need no installed copy of this package."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, GroupedData, SparkSession

_shipped: set[str] = set()


def ship(spark: SparkSession) -> None:
    """Send the package's modules to the executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="greenledger-code-")) / "greenledger_code.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(package.rglob("*.py")):
            out.write(module, module.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _shipped.add(sc.applicationId)


def map_batches(df: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with the package at hand on every executor."""
    ship(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_groups(groups: GroupedData, run: Callable, schema: str) -> DataFrame:
    """``groups.applyInArrow`` with the package at hand on every executor."""
    ship(groups._df.sparkSession)
    return groups.applyInArrow(run, schema)
