"""Spark session defaults for the jobs.

Reports rely on a UTC session zone (timestamps are zone-less) and on
adaptive execution, which coalesces small shuffle partitions, turns joins
with a measured-small side into broadcast joins and splits skewed join
partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "telesight", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the reports depend on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
