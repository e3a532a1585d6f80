"""Intermediate tables and inputs shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import work_path


PACKAGE = Path(__file__).resolve().parents[1]
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once a session, as ``--py-files`` would: their
    Python workers import it, and it need not be installed there."""
    context = spark.sparkContext
    if context.applicationId not in _shipped and PACKAGE.is_dir():
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the table folder ``root``."""
    ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the table instead of recomputing the plan, also after executors
    are lost, and see the same rows each time.
    """
    path = work_path(df.sparkSession, "corpus", label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_bucket(key: F.Column | str, modulus: int) -> F.Column:
    """CRC-32 of the key written as text, modulo ``modulus``; null keys fall in bucket 0."""
    column = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % modulus, F.lit(0))


def sample_below(wanted: int, total: int) -> int:
    """The largest 63-bit hash that is drawn so that about ``wanted`` of ``total`` rows are."""
    return ((1 << 63) - 1) * min(wanted, total) // max(total, 1)
