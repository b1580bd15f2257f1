"""Call-log streams: rep-day call counts and zero-second alerts.

The call log is append-only and at-least-once: rows arrive days after they
happened, and some arrive twice. Each micro-batch is appended to a copy of the
log that is partitioned by call day and has the columns that counts use. The
counts of the days it touches are then computed again from that copy and replace
the stored ones.

So no row comes too late to count, no state grows with the busiest rep, and a
batch that Spark repeats after a restart changes nothing, as repeated calls
count once.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telesight.functions.exprs import count_if, is_zero_second, lit_date
from telesight.sources.store import SnapshotStore
from telesight.sources.tables import CALL_FACTS, SCHEMAS

DAY = "call_day"
NO_DAY = dt.date(1900, 1, 1)  # of calls without a time


def call_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed call log (Parquet files under ``path``) read as a stream."""
    reader = spark.readStream.schema(SCHEMAS["calls"]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def rep_hourly_calls(unique_calls: DataFrame) -> DataFrame:
    """Calls and zero-second calls per rep and clock hour."""
    hour = F.date_trunc("hour", "call_timestamp").cast("timestamp_ntz")
    return (
        unique_calls.filter(F.col("bd_id").isNotNull())
        .groupBy("bd_id", hour.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("calls"), count_if(is_zero_second()).alias("zero_sec_calls"))
    )


def zero_second_alerts(counts: DataFrame, min_calls: int = 10, share: float = 0.60) -> DataFrame:
    """Rep-hours with at least ``min_calls`` calls of which more than
    ``share`` were zero-second."""
    return counts.filter(
        (F.col("calls") >= min_calls) & (F.col("zero_sec_calls") > F.col("calls") * share)
    )


def _day_of(time: str) -> F.Column:
    return F.coalesce(F.to_date(time), lit_date(NO_DAY))


def recount_days(
    store: SnapshotStore, name: str, counts: Callable[[DataFrame], DataFrame], time: str, batch: DataFrame
) -> None:
    """Add a batch of calls to the store's copy of the log and publish ``name``
    with ``counts`` of the days in it; ``time`` is the column of ``counts`` that
    holds the day or hour."""
    log = os.path.join(store.root, "_calls", name)
    dated = batch.select(*CALL_FACTS, _day_of("call_timestamp").alias(DAY))
    # A landed file of an append-only log has calls of few days, so its task writes few
    # files, and neither a shuffle nor a sample of the batch is needed to lay it out.
    dated.write.mode("append").partitionBy(DAY).parquet(log)
    days = [r[0] for r in dated.select(DAY).distinct().collect()]  # calendar days, which prune the scan
    calls = store.spark.read.schema(dated.schema).parquet(log)
    fresh = counts(calls.filter(F.col(DAY).isin(days)).select(*CALL_FACTS).distinct())
    if store.has(name):
        fresh = store.read(name).filter(~_day_of(time).isin(days)).unionByName(fresh)
    store.publish({name: fresh})


def start_counts_stream(
    calls: DataFrame,
    counts: Callable[[DataFrame], DataFrame],
    time: str,
    store: SnapshotStore,
    name: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Keep the stored table ``name`` equal to ``counts`` of all calls so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            recount_days(store, name, counts, time, batch)

    w = calls.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()
