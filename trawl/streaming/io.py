"""Stream sources and sinks.

Transforms never depend on the transport: a stream of envelopes from a message bus and
a stream of the same envelopes from Parquet files have the same schema, so jobs are
tested on files and deployed on the bus. Sinks are idempotent per micro-batch: a
replayed batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import threading
from collections import Counter, defaultdict
from typing import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from trawl.sources.files import read_table


EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def table_pattern(base: str, name: str) -> str:
    """A path pattern matching exactly the files of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}[.]parquet"


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream, with the schema taken from the table itself."""
    schema = read_table(spark, base, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(table_pattern(base, name))
    return df.select(*[F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, T.TimestampNTZType)
                       else F.col(f.name) for f in schema.fields])


def kafka_options(servers: str, topics: Sequence[str] | None = None, pattern: str | None = None,
                  assign: Mapping[str, Sequence[int]] | None = None,
                  starting: str | Mapping[tuple[str, int], int] = "earliest",
                  security: Mapping[str, str] | None = None, max_offsets_per_trigger: int | None = None
                  ) -> dict[str, str]:
    """Options for Spark's Kafka source: subscribe by list, pattern or assignment; start at
    earliest, latest or per-partition offsets. Security settings (``kafka.*``) pass through
    unchanged."""
    import json
    modes = [m for m in (topics, pattern, assign) if m]
    if len(modes) != 1:
        raise ValueError("give exactly one of topics, pattern or assign")
    opts = {"kafka.bootstrap.servers": servers}
    if topics:
        opts["subscribe"] = ",".join(topics)
    elif pattern:
        opts["subscribePattern"] = pattern
    else:
        opts["assign"] = json.dumps({t: list(p) for t, p in assign.items()})
    if isinstance(starting, str):
        opts["startingOffsets"] = starting
    else:
        by_topic: dict[str, dict[str, int]] = {}
        for (topic, part), off in starting.items():
            by_topic.setdefault(topic, {})[str(part)] = int(off)
        opts["startingOffsets"] = json.dumps(by_topic)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    for k, v in (security or {}).items():
        opts[k if k.startswith("kafka.") else "kafka." + k] = v
    return opts


def socket_stream(spark: SparkSession, host: str, port: int, include_timestamp: bool = False) -> DataFrame:
    """Text lines from a TCP socket (a client of an existing server), optionally with arrival time.

    Meant for demonstrations: the socket source keeps no offsets, so it cannot recover
    after a failure. Production jobs read a message bus or files.
    """
    reader = spark.readStream.format("socket").option("host", host).option("port", str(port))
    if include_timestamp:
        reader = reader.option("includeTimestamp", "true")
    return reader.load().withColumnRenamed("value", "line")


def kafka_stream(spark: SparkSession, **kwargs) -> DataFrame:
    """Envelope stream from Kafka (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_options(**kwargs)).load()


def kafka_write(df: DataFrame, servers: str, topic: str, checkpoint: str, mode: str = "update",
                security: Mapping[str, str] | None = None) -> StreamingQuery:
    """Publish ``key``/``value`` columns to a Kafka topic."""
    opts = {"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint}
    for k, v in (security or {}).items():
        opts[k if k.startswith("kafka.") else "kafka." + k] = v
    return df.writeStream.format("kafka").outputMode(mode).options(**opts).start()


def run_available(df: DataFrame, checkpoint: str, mode: str = "append",
                  batch_fn: Callable[[DataFrame, int], None] | None = None,
                  path: str | None = None, fmt: str = "parquet", empty_batches: bool = True) -> StreamingQuery:
    """Run a streaming query over everything available now, then stop.

    Output goes to ``batch_fn`` (``foreachBatch``) or to a file sink at ``path``.
    Restarting with the same checkpoint resumes after the last committed batch. Queries whose state
    expires by processing time need ``empty_batches`` off: Spark would run batches without data for
    ever, waiting for the next timeout. Such state then expires with the next batch that has data.
    """
    conf = df.sparkSession.conf
    before = conf.get(EMPTY_BATCHES)
    conf.set(EMPTY_BATCHES, str(empty_batches).lower())
    try:  # a query keeps the settings that it was started with
        q = start_stream(df, checkpoint, mode, batch_fn=batch_fn, path=path, fmt=fmt, available_now=True)
    finally:
        conf.set(EMPTY_BATCHES, before)
    q.awaitTermination()
    return q


class DroppedRows(StreamingQueryListener):
    """Adds up, for each run of a query, the rows that its watermark dropped over all batches."""

    def __init__(self) -> None:
        self.rows: Counter[str] = Counter()
        self.ended: defaultdict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.rows[str(event.progress.runId)] += sum(max(0, op.numRowsDroppedByWatermark) for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


def run_counting_drops(df: DataFrame, checkpoint: str, path: str, mode: str = "append") -> int:
    """As ``run_available`` with a file sink; returns how many rows the watermark dropped.

    Other queries may run in the same session; their rows aren't counted.
    """
    spark, counter = df.sparkSession, DroppedRows()
    spark.streams.addListener(counter)
    try:
        run = str(run_available(df, checkpoint, mode=mode, path=path).runId)
        if not counter.ended[run].wait(60):
            raise TimeoutError("the stream's last progress report did not arrive")
    finally:
        spark.streams.removeListener(counter)
    return counter.rows[run]


def start_stream(df: DataFrame, checkpoint: str, mode: str = "append",
                 batch_fn: Callable[[DataFrame, int], None] | None = None, path: str | None = None,
                 fmt: str = "parquet", processing_time: str | None = None, available_now: bool = False
                 ) -> StreamingQuery:
    """Start a checkpointed streaming query with a timed trigger (``processing_time``, for
    example ``"5 seconds"``) or over what is available now; returns the running query."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    if fmt == "memory":
        # the in-memory table is named by ``path``
        return writer.format("memory").queryName(path or "stream").start()
    if fmt == "console":
        return writer.format("console").start()
    return writer.format(fmt).option("path", path).start()


def batch_log_writer(root: str, extra: Callable[[DataFrame, int], None] | None = None
                     ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``root/batch_id=<n>``, overwriting on replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        if extra is not None:
            extra(batch, batch_id)
    return write


def read_batch_log(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """All batches written by :func:`batch_log_writer`, with their ``batch_id``."""
    import os
    from trawl.session import local_path
    if schema is not None and not os.path.exists(local_path(root)) and "://" not in root.replace("file://", ""):
        return spark.createDataFrame([], schema.add("batch_id", T.LongType()))
    return spark.read.option("basePath", root).parquet(root)


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from its latest batch: the final state of an update-mode stream."""
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("__r"))
    return latest.select(*keys, *[F.col("__r." + c).alias(c) for c in cols])
