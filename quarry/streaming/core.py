"""Stream sources and checkpointed sinks.

Every writer takes a stable checkpoint folder of its own: restarting on the
same folder resumes from the last committed offsets, so nothing is lost or
written twice. Triggers are plain dicts for ``DataStreamWriter.trigger``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

EVERY_5_SECONDS = {"processingTime": "5 seconds"}
AVAILABLE_NOW = {"availableNow": True}

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off the JVM heap) unless a provider is already configured.

    The provider is recorded in each query's checkpoint, so a query that was
    started with another provider keeps using it after a restart.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


FILES_PER_BATCH = 1000  # unless a stream is given another limit


def read_stream_rate(spark: SparkSession, rows_per_second: int = 100) -> DataFrame:
    """Source of ``(timestamp, value)`` rows at a fixed rate."""
    return spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()


def stream_path(path: str) -> str:
    """A path the file stream source can watch.

    The source watches folders; a single file is turned into a one-name glob
    (``dir/{name}``) so it is read as the only file of the stream.
    """
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, "{" + tail + "}")
    return path


def read_stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New files under ``path`` (a folder, or one file) as they arrive, with a declared schema.

    A batch, also the first one over a long history, takes ``max_files_per_trigger`` files at most.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    return reader.load(stream_path(path))


def align_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Narrow ``df`` to a target's columns, in the target's order and types.

    Streams appending to an existing table must match it column for column;
    this keeps the target's names and casts each value to the target's type
    (a column the target lacks is dropped, one ``df`` lacks is an error).
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the target: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_stream_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table's existing rows, then its new ones."""
    return spark.readStream.table(name)


def stream_to_table(
    stream: DataFrame,
    name: str,
    checkpoint: str,
    path: str | None = None,
    fmt: str = "parquet",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append micro-batches to catalog table ``name``; returns the stoppable handle.

    ``path`` stores the table at a chosen location (one folder per writer);
    the table is created on first start.
    """
    w = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or EVERY_5_SECONDS))
    if path is not None:
        w = w.option("path", path)
    if query_name:
        w = w.queryName(query_name)
    return w.toTable(name)


def running_count(
    stream: DataFrame,
    keys: Sequence[str],
    out_path: str,
    checkpoint: str,
    count_name: str = "count",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Continuously updated row count per key, kept in checkpointed state.

    Complete mode re-emits the whole (small, one row per key) result each
    batch, which replaces ``out_path``; a replayed batch writes the same totals
    again. During the short replacement a reader may find the folder empty.
    """
    prefer_rocksdb_state(stream.sparkSession)
    counts = stream.groupBy(*keys).count()
    if count_name != "count":
        counts = counts.withColumnRenamed("count", count_name)

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or EVERY_5_SECONDS))
        .foreachBatch(publish)
        .start()
    )


def drain(queries: Iterable[StreamingQuery]) -> None:
    """Wait until every query has committed all input available now, then stop them all."""
    queries = list(queries)
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        stop_all(queries)


def stop_all(queries: Iterable[StreamingQuery]) -> None:
    """Stop every given stream that is still running; committed batches stay committed."""
    for q in queries:
        if q.isActive:
            q.stop()
