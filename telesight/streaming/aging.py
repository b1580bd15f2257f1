"""Ageing of open leads kept current from the call stream and the calendar.

The stream notes on which days each lead was spoken with, in one folder per day.
At the end of a day the ageing table is made from the leads and the last 15
folders, so every map moves on by a day, whether or not its lead was called, and
the call log itself is never read again.

A day that is noted twice says the same as once. So late and repeated calls need
no care, and a batch that Spark repeats after a restart changes nothing. A call
dated in the future waits in the folder of its day.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telesight.functions.constants import DAYWISE_DAYS
from telesight.functions.exprs import is_connected, lit_date
from telesight.operators.derived import aging_rows, day_mask
from telesight.sources.store import SnapshotStore, path_exists

_SCHEMA = "lead_id string, day date"


def _folder(store: SnapshotStore) -> str:
    return os.path.join(store.root, "_contact_days")


def note_contacts(store: SnapshotStore, calls: DataFrame) -> None:
    """Note the days on which the leads of these calls were spoken with."""
    days = calls.filter(is_connected() & F.col("lead_id").isNotNull()).select("lead_id", F.to_date("call_timestamp").alias("day")).distinct()
    days.repartitionByRange("day", "lead_id").write.mode("append").partitionBy("day").parquet(_folder(store))


def start_contact_stream(calls: DataFrame, store: SnapshotStore, checkpoint: str, available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Note the contacts of a stream of calls as they arrive."""
    w = calls.writeStream.foreachBatch(lambda batch, _: note_contacts(store, batch)).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)).start()


def close_day(store: SnapshotStore, leads: DataFrame, day: dt.date) -> DataFrame:
    """Publish the ageing table as of the end of ``day`` and return it."""
    contacts = store.spark.createDataFrame([], _SCHEMA)
    if path_exists(store.spark, _folder(store)):
        contacts = store.spark.read.schema(_SCHEMA).parquet(_folder(store))
    since = lit_date(day - dt.timedelta(days=DAYWISE_DAYS - 1))
    recent = contacts.filter((F.col("day") >= since) & (F.col("day") <= lit_date(day)))  # prunes the folders
    store.publish({"uncalled_leads": aging_rows(leads, day_mask(recent, day), day)})
    return store.read("uncalled_leads")
