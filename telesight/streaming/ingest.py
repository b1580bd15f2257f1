"""Feed streams: every newly landed CRM or payment file merged as it arrives.

Landed feed rows (file_name, pos, landed_at, payload) are read as a stream
of Parquet files; each micro-batch runs the same load as the batch job
(parse, normalise, merge, publish, refresh the derived tables) with a fixed
ingest time. Merges are idempotent, so the batch Spark replays after a
restart changes nothing, and batches taken in landing order give the same
tables as one load of everything. The stream's checkpoint records which
files were consumed, so none is applied twice or skipped.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from telesight.functions.constants import DEFAULT_AS_OF, DEFAULT_INGEST_TS
from telesight.plans import loads as L
from telesight.sources.store import SnapshotStore
from telesight.sources.tables import SCHEMAS, Tables


def feed_stream(spark: SparkSession, path: str, kind: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Landed feed rows under ``path`` as a stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[f"{kind}_feed"]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_feed_ingest(
    spark: SparkSession,
    path: str,
    kind: str,
    store: SnapshotStore,
    base: Tables,
    checkpoint: str,
    ingest_ts: dt.datetime = DEFAULT_INGEST_TS,
    as_of: dt.date = DEFAULT_AS_OF,
    available_now: bool = True,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Start merging each newly landed ``kind`` ('crm' or 'txn') file into
    the store, refreshing the derived tables after every batch."""
    load = L.load_crm if kind == "crm" else L.load_txn
    stream = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex  # a stream is known by its checkpoint

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        load(store, base, batch, ingest_ts, as_of, load_id=f"{stream}-{batch_id}")

    w = (
        feed_stream(spark, path, kind, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
