"""An upsert table kept as a log of micro-batch outputs.

Each micro-batch writes the rows it changed into its own ``batch_id=N`` partition,
replacing that partition if the batch is replayed after a failure, so a replay never
adds rows twice. The table's current content is, per key, the row of the highest batch
that touched it; a row whose ``_deleted`` flag is set removes the key.

``compact`` writes the current content (delete markers kept) as a snapshot covering all
batches so far, in a sibling folder; reads then scan the newest snapshot and only the
batches after it, so read cost stays proportional to the table, not to its history.
Nothing is deleted: older batches and snapshots stay readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.session import cut_lineage

BATCH = "batch_id"
DELETED = "_deleted"
UPTO = "upto_batch"
SNAPSHOTS = "__snapshots"


def log_schema(row_schema: T.StructType) -> T.StructType:
    return T.StructType(list(row_schema.fields) + [T.StructField(DELETED, T.BooleanType()),
                                                   T.StructField(BATCH, T.LongType())])


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's changed rows (idempotent per ``batch_id``)."""
    if DELETED not in rows.columns:
        rows = rows.withColumn(DELETED, F.lit(False))
    (rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(path))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_log(spark: SparkSession, path: str, row_schema: T.StructType) -> DataFrame:
    """Rows still needed to know the current content: the newest snapshot (as if it
    were batch ``upto``) and every batch after it."""
    log = _read(spark, path, log_schema(row_schema))
    snap_schema = T.StructType(list(log_schema(row_schema).fields)[:-1] + [T.StructField(UPTO, T.LongType())])
    snaps = _read(spark, path.rstrip("/") + SNAPSHOTS, snap_schema)
    upto = snaps.agg(F.max(UPTO).alias("u")).first()["u"]
    if upto is None:
        return log
    base = snaps.filter(F.col(UPTO) == upto).withColumnRenamed(UPTO, BATCH)
    return base.unionByName(log.filter(F.col(BATCH) > upto))


def current(spark: SparkSession, path: str, row_schema: T.StructType, keys: Sequence[str],
            keep_deleted: bool = False) -> DataFrame:
    """Per key, the row of the latest batch that touched it."""
    log = read_log(spark, path, row_schema)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = (log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_r"))
              .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values]))
    if not keep_deleted:
        latest = latest.filter(~F.col(DELETED)).drop(DELETED)
    return latest


def compact(spark: SparkSession, path: str, row_schema: T.StructType, keys: Sequence[str],
            upto: int) -> None:
    """Snapshot the content after batch ``upto`` (idempotent per ``upto``)."""
    rows = read_log(spark, path, row_schema)
    newest = rows.agg(F.max(BATCH).alias("b")).first()["b"]
    if newest is None or newest > upto:
        return
    # Materialised first: the snapshot folder is both read (older snapshot) and written.
    latest = cut_lineage(current(spark, path, row_schema, keys, keep_deleted=True))
    (latest.withColumn(UPTO, F.lit(upto).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(UPTO).parquet(path.rstrip("/") + SNAPSHOTS))


def sink(path: str, row_schema: T.StructType, keys: Sequence[str], compact_every: int = 10):
    """A ``foreachBatch`` function writing each batch and compacting every
    ``compact_every`` batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
        maybe_compact(batch.sparkSession, path, row_schema, keys, batch_id, compact_every)

    return write


def maybe_compact(spark: SparkSession, path: str, row_schema: T.StructType, keys: Sequence[str],
                  batch_id: int, compact_every: int) -> None:
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(spark, path, row_schema, keys, batch_id)
