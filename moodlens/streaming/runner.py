"""Sources, sinks and run control for the streaming jobs.

Sources: the message feed as a replayable file stream (Parquet files landed by
the collector, picked up in file order) or a line-oriented socket, as a simple
collector offers. A socket cannot replay after a failure, so production jobs
should read files (or a log such as Kafka) and keep a checkpoint.

Sinks: Spark's file sinks (exactly-once through their commit log), or
``foreachBatch`` writers that put each micro-batch in its own folder
``run_id=<id>/batch_id=<n>``. The run id is kept in the checkpoint: a restart has
the same one, a run with a new checkpoint has a new one and so adds its batches
to those of others. A batch is written to a fresh folder under ``_staging`` (which
readers ignore) and then renamed into place; a batch that is already in place
is not written again. A batch re-run after a failure or a restart therefore
adds nothing, a half-written attempt is never read, and nothing is deleted.
Spark's file sinks can't tell runs apart, so ``require_own_output`` stops a new
checkpoint from writing to an output that another one began.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodlens.session import path_exists
from moodlens.sources.tables import STREAM_MESSAGES, table_path

#: files read by one micro-batch unless the caller says otherwise
FILES_PER_TRIGGER = 1000


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(p).isDirectory())


def parquet_stream(spark: SparkSession, path: str,
                   max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A file stream over a Parquet table (a folder of files, or one file)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def feed_stream(spark: SparkSession, folder: str,
                max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The message feed table read as a stream."""
    return parquet_stream(spark, table_path(folder, STREAM_MESSAGES), max_files_per_trigger)


def land_in_arrival_order(feed: DataFrame, folder: str, pieces: int = 8,
                          time_col: str = "arrived_at") -> str:
    """Write a stored feed as ``pieces`` Parquet files of consecutive arrival ranges.

    The files get modification times in arrival order, so a file stream with
    ``maxFilesPerTrigger=1`` over ``folder`` replays the feed in arrival order,
    one range per micro-batch, as a collector landing files would deliver it.
    ``folder`` must be new; only files written here are touched.
    """
    spark = feed.sparkSession
    feed.repartitionByRange(pieces, time_col).write.mode("errorifexists").parquet(folder)
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted(
        (st.getPath() for st in fs.listStatus(root)
         if st.getPath().getName().startswith("part-")),
        key=lambda p: p.getName(),
    )
    start = int(time.time() * 1000) - 1000 * len(parts)
    for i, path in enumerate(parts):
        fs.setTimes(path, start + 1000 * i, -1)
    return folder


def replayed_feed(feed: DataFrame, folder: str, pieces: int = 8, files_per_trigger: int = 1) -> DataFrame:
    """A stored feed landed in arrival order and read back as a file stream.

    Each micro-batch takes the next ``files_per_trigger`` of the ``pieces``.
    """
    land_in_arrival_order(feed, folder, pieces)
    return parquet_stream(feed.sparkSession, folder, max_files_per_trigger=files_per_trigger)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP feed as a stream with one column ``value``."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def text_line_stream(spark: SparkSession, folder: str,
                     max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Lines of text files landed in ``folder`` as a stream with one column ``value``.

    Only line feeds end a line, so carriage returns stay part of it.
    """
    return (spark.readStream.option("lineSep", "\n")
            .option("maxFilesPerTrigger", max_files_per_trigger).text(folder))


def _ends_or_idles(query: StreamingQuery, seconds: float | None) -> None:
    """Wait until a query has read all that its source holds, at most ``seconds``."""
    end = None if seconds is None else time.monotonic() + seconds
    while not query.awaitTermination(0.1):
        status = query.status
        # Without new data the first progress report takes some seconds.
        if query.lastProgress and not status["isDataAvailable"] and not status["isTriggerActive"]:
            return
        if end is not None and time.monotonic() >= end:
            return


def run(writer: DataStreamWriter, checkpoint: str, run_ms: int | None = None,
        processing_time: str | None = None, stop_when_idle: bool = False) -> StreamingQuery:
    """Start a checkpointed query and stop it cleanly.

    With neither ``run_ms`` nor ``processing_time`` the query processes what is
    available and ends (``availableNow``). Otherwise it runs on a
    ``processing_time`` trigger (by default one batch after another) for
    ``run_ms`` milliseconds (by default until it is stopped). With
    ``stop_when_idle`` it ends earlier when a trigger finds nothing new, which suits
    replays.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time or run_ms is not None:
        writer = writer.trigger(processingTime=processing_time or "0 seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    try:
        if stop_when_idle:
            _ends_or_idles(query, None if run_ms is None else run_ms / 1000.0)
        elif run_ms is None:
            query.awaitTermination()
        else:
            query.awaitTermination(run_ms / 1000.0)
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def require_own_output(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Fail where ``output`` exists but ``checkpoint`` has not begun.

    Batches are numbered from 0 under a new checkpoint, and an output that
    already holds those numbers would silently leave the new rows out.
    """
    if path_exists(spark, output) and not path_exists(spark, f"{checkpoint}/metadata"):
        raise ValueError(f"{output} was written under another checkpoint than {checkpoint}: "
                         "continue with that one, or name a new output folder")


def _rename(spark: SparkSession, src: str, dst: str) -> bool:
    jvm = spark.sparkContext._jvm
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def stage(base: str) -> str:
    """A new folder below ``base`` that readers ignore, for rows not yet committed."""
    return f"{base}/_staging/{uuid.uuid4().hex}"


def commit(spark: SparkSession, staged: str, place: str) -> None:
    """Move a completely written folder to its final place, where readers see it."""
    if not _rename(spark, staged, place) and not path_exists(spark, place):
        raise RuntimeError(f"could not commit {staged} to {place}")


def batch_folder_writer(base: str, write: Callable[[DataFrame, str], None],
                        skip_empty: bool = True,
                        more: list[tuple[str, Callable[[DataFrame, str], None]]] | None = None
                        ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function committing each micro-batch to its own folder.

    ``write(batch, path)`` must write to the new ``path`` it is given. ``more``
    adds further (base, write) outputs for the same batch, each committed on
    its own; the batch is cached while several outputs are written.
    """
    outputs = [(base, write)] + list(more or [])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Spark keeps the query's id in its checkpoint.
        run_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not run_id:
            raise RuntimeError("micro-batches can be written by a streaming query only")
        place = f"run_id={run_id}/batch_id={batch_id}"
        todo = [(b, w) for b, w in outputs if not path_exists(spark, f"{b}/{place}")]
        if not todo:
            return
        if len(todo) > 1:
            batch = batch.persist()
        try:
            if skip_empty and batch.isEmpty():
                return
            for b, w in todo:
                staged = stage(b)
                w(batch, staged)
                commit(spark, staged, f"{b}/{place}")
        finally:
            if len(todo) > 1:
                batch.unpersist()

    return handle


def read_batches(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """Everything committed under ``base`` (empty when nothing was)."""
    if not path_exists(spark, base):
        return spark.createDataFrame([], schema + ", batch_id bigint")
    # The schema is given, as there may be nothing but the remains of a first attempt.
    return spark.read.schema(f"{schema}, run_id string, batch_id bigint").parquet(base).drop("run_id")
