"""Key/value settings: reading the sheet, merging it, and typed values.

The settings sheet is tiny, so once merged it is read to the driver as a
handful of typed parameters; every report then folds them in as literals.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesight.functions.constants import DEFAULT_AS_OF, DEFAULT_SETTINGS
from telesight.functions.exprs import strip


def sheet_is_valid(sheet: DataFrame) -> bool:
    """A sheet is used only when its header names key and value, in any case."""
    names = [c.lower() for c in sheet.columns]
    return "key" in names and "value" in names


def read_settings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a key,value CSV sheet with standard quoting.

    Returns rows (line_no, key, value) with the header as line 1, or no rows
    when the header is not ``key,value`` in any case.
    """
    # A settings sheet is a single small file, read as one partition, so the
    # row id is the line order.
    raw = spark.read.schema("key string, value string").option("header", "false").csv(path).coalesce(1)
    numbered = raw.withColumn("line_no", (F.monotonically_increasing_id() + 1).cast("int"))
    header = numbered.filter(F.col("line_no") == 1).first()
    ok = header is not None and all(
        (v or "").strip().lower() == want for v, want in ((header["key"], "key"), (header["value"], "value"))
    )
    body = numbered.filter(F.col("line_no") > 1).select("line_no", "key", "value")
    return body if ok else body.limit(0)


def defaults_frame(spark: SparkSession) -> DataFrame:
    rows = [(k, v, 0) for k, v in DEFAULT_SETTINGS.items()]
    return spark.createDataFrame(rows, "key string, value string, line_no int")


def load_settings(sheet: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge the sheet into the stored settings; the last line wins per key.

    Keys and values are trimmed of any edge white space, empty keys skipped,
    and keys compared exactly after trimming. Stored settings start from the
    seeded defaults at line 0.
    """
    spark = sheet.sparkSession
    base = stored if stored is not None else defaults_frame(spark)
    if not sheet_is_valid(sheet):
        return base
    rows = sheet.select(
        strip("key").alias("key"),
        strip("value").alias("value"),
        F.col("line_no").cast("int").alias("line_no"),
    ).filter(F.col("key").isNotNull() & (F.col("key") != ""))
    both = base.select("key", "value", "line_no").unionByName(rows)
    last = both.groupBy("key").agg(F.max_by(F.struct("value", "line_no"), "line_no").alias("w"))
    return last.select("key", F.col("w.value").alias("value"), F.col("w.line_no").alias("line_no"))


def config_values(settings: DataFrame) -> DataFrame:
    """One row of typed reporting settings, defaults where missing or unparseable."""

    def pick(key: str) -> F.Column:
        return F.max(F.when(F.col("key") == key, F.col("value")))

    agg = settings.agg(
        pick("revenue_target_mtd").alias("t"),
        pick("month_days").alias("m"),
        pick("historical_collection_rate").alias("r"),
        pick("current_date").alias("d"),
    )
    return agg.select(
        F.coalesce(F.col("t").try_cast("double"), F.lit(28000000.0)).alias("revenue_target_mtd"),
        F.coalesce(F.col("m").try_cast("int"), F.lit(30)).alias("month_days"),
        F.coalesce(F.col("r").try_cast("double"), F.lit(0.84)).alias("historical_collection_rate"),
        F.coalesce(F.col("d").try_cast("date"), F.lit(DEFAULT_AS_OF)).alias("as_of"),
    )


@dataclass(frozen=True)
class Config:
    """Typed reporting settings used as literals by the reports."""

    revenue_target_mtd: float = 28000000.0
    month_days: int = 30
    historical_collection_rate: float = 0.84
    as_of: dt.date = DEFAULT_AS_OF


def read_config(sheet: DataFrame) -> Config:
    """Merge the sheet with the defaults and read the typed values (one tiny row)."""
    return stored_config(load_settings(sheet))


def stored_config(settings: DataFrame) -> Config:
    """The typed values of merged settings."""
    row = config_values(settings).first()
    return Config(
        revenue_target_mtd=float(row["revenue_target_mtd"]),
        month_days=int(row["month_days"]),
        historical_collection_rate=float(row["historical_collection_rate"]),
        as_of=row["as_of"],
    )


SETTINGS_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType()), T.StructField("line_no", T.IntegerType())]
)
