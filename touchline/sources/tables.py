"""Scans and sinks for the stored tables.

A *table folder* holds one Parquet table per name (``<root>/<name>.parquet``). Reads
always use a declared schema, so a scan never infers types and only the columns a plan
touches are read (Catalyst prunes the rest and pushes filters into the scan).
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources.schemas import SCHEMAS, UTC_COLUMNS


def utc_instant(col: F.Column) -> F.Column:
    """A zone-less UTC wall-clock value as a timestamp, whatever the session zone.

    The value is taken apart into microseconds since 1970, so hours that a local clock
    change skips or repeats stay apart.
    """
    since = col - F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    whole = F.extract(F.lit("DAY"), since) * 86_400 + F.extract(F.lit("HOUR"), since) * 3_600 \
        + F.extract(F.lit("MINUTE"), since) * 60
    micros = whole.cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), since) * 1_000_000).cast("long")
    return F.timestamp_micros(micros)


def utc_wallclock(col: F.Column) -> F.Column:
    """The inverse of :func:`utc_instant`: a timestamp as a zone-less UTC value."""
    seconds = (F.unix_micros(col).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)


def scan_table(spark: SparkSession, path: str, schema: T.StructType,
               utc_columns: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Read a whole stored table with a declared schema."""
    df = spark.read.schema(schema).parquet(path)
    for name in utc_columns:
        df = df.withColumn(name, utc_instant(F.col(name)))
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the table folder ``root``."""
    return scan_table(spark, f"{root.rstrip('/')}/{name}.parquet", SCHEMAS[name],
                      UTC_COLUMNS.get(name, ()))


def to_stored_layout(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` to the stored column order and types of table ``name``."""
    out = []
    for field in SCHEMAS[name].fields:
        col = F.col(field.name)
        if field.name in UTC_COLUMNS.get(name, ()):
            col = utc_wallclock(col)
        out.append(col.cast(field.dataType).alias(field.name))
    return df.select(*out)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows; the table is created when absent. One job commit per call, so a
    failed run leaves no partial rows behind."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` and keep all others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def clear_partition(spark: SparkSession, path: str, partition: dict, schema: T.StructType) -> None:
    """Replace one partition of the table at ``path`` with no rows. ``schema`` has the
    columns that the table is not partitioned by."""
    folder = "/".join(f"{name}={quote(str(value), safe=' ')}" for name, value in partition.items())
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new table and return a scan of what was written."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)
