"""Stream sources under declared schemas, checkpointed sinks and the end-of-input drain.

Streams read Parquet files arriving in a folder, oldest first.  A bounded input is processed with the
``availableNow`` trigger; a restart from the same checkpoint resumes after the last
committed batch.

End of input: event-time windows are released when the watermark passes them, and the
watermark only moves with data.  :func:`drain` appends one control row with a far-future
event time to the job's own control folder, which every windowed job unions with its
input; the control row has its own grouping key and never reaches a sink.  After a
drain the checkpoint is finished: any later row would be late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riverbed.sources.paths import path_exists

CONTROL = "_control"
# Event time of the drain row: far beyond any event, yet inside the range pandas can hold
# (stateful user functions see event times as pandas timestamps).
FAR_FUTURE = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)

CLICK_SCHEMA = T.StructType([
    T.StructField("click_id", T.LongType()), T.StructField("user_name", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("clicks", T.IntegerType()),
    T.StructField("page", T.StringType()), T.StructField("arrival_ts", T.TimestampType())])
READING_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()), T.StructField("sensor_id", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("value", T.DoubleType()),
    T.StructField("arrival_ts", T.TimestampType())])
LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType())])
NUMBER_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()), T.StructField("arrival_ts", T.TimestampType())])
PERSON_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line", T.StringType())])
ACCOUNT_FEED_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType())])


def table_files(data_dir: str, name: str) -> str:
    """Path of table ``name`` for a stream, whether it is one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def stream_files(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source`` (a folder or pattern), oldest first.

    ``files_per_batch`` limits a micro-batch where results depend on which files come together.
    """
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(source)


def control_folder(work: str) -> str:
    return f"{work}/control"


def with_control(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """``stream`` plus the job's control rows, flagged by the ``_control`` column."""
    schema = stream.schema
    folder = control_folder(work)
    if not path_exists(spark, folder):
        spark.createDataFrame([], schema).write.mode("append").parquet(folder)
    ctl = spark.readStream.schema(schema).parquet(folder).withColumn(CONTROL, F.lit(True))
    return stream.withColumn(CONTROL, F.lit(False)).unionByName(ctl)


def drain(spark: SparkSession, work: str, schema: T.StructType, ts: str = "ts") -> None:
    """Append the control row that moves event time past every open window."""
    row = {f.name: None for f in schema.fields}
    row[ts] = FAR_FUTURE
    spark.createDataFrame([row], schema).write.mode("append").parquet(control_folder(work))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def start(df: DataFrame, work: str, mode: str = "append", foreach=None, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``df`` with its checkpoint in ``work``: a Parquet file sink (exactly-once) or ``foreach`` batches."""
    w = df.writeStream.option("checkpointLocation", f"{work}/checkpoint").outputMode(mode)
    w = w.foreachBatch(foreach) if foreach else w.format("parquet").option("path", f"{work}/out")
    w = w.trigger(**(trigger or {"availableNow": True}))
    if name:
        w = w.queryName(name)
    return w.start()


def sink_rows(spark: SparkSession, work: str) -> DataFrame:
    """The committed rows of a file sink started by :func:`start`."""
    return spark.read.parquet(f"{work}/out")
