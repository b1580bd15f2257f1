"""Tables as they stood on past days, from snapshots that store only changes.

A snapshot row holds from its day until the day of the record's next row. A
measure over any number of days then takes one pass: each row adds to its first
day and takes away on the day after its last, and sums that run over the days
give the level of every day. No record is repeated for the days it stands.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telesight.functions.exprs import lit_date


def with_validity(snapshots: DataFrame, key: str) -> DataFrame:
    """Snapshot rows with ``valid_from`` and ``valid_to``, the first day they no
    longer hold (null for the latest). Of repeated rows one holds, the others for no day."""
    following = F.lead("snapshot_date").over(Window.partitionBy(key).orderBy("snapshot_date"))
    return snapshots.withColumns({"valid_from": F.col("snapshot_date"), "valid_to": following})


def standing(spans: DataFrame, day: dt.date) -> DataFrame:
    """The rows that hold on ``day``: the table as it stood when that day ended."""
    return spans.where((F.col("valid_from") <= lit_date(day)) & F.coalesce(F.col("valid_to") > lit_date(day), F.lit(True)))


def held_within(spans: DataFrame, first: Column, after: Column) -> DataFrame:
    """Spans cut to the days from ``first`` up to but without ``after``."""
    return spans.withColumns({"valid_from": F.greatest("valid_from", first), "valid_to": F.least("valid_to", after)})


def changes(spans: DataFrame, by: dict[str, Column], measures: dict[str, Column]) -> DataFrame:
    """Rows (*by, day, *measures) by which the measures' sums change."""
    edge = lambda day, sign: F.struct(F.col(day).alias("day"), F.lit(sign).alias("sign"))
    rows = spans.where("valid_to is null or valid_to > valid_from").select(
        *[c.alias(n) for n, c in by.items()], *[c.alias(n) for n, c in measures.items()],
        F.explode(F.array(edge("valid_from", 1), edge("valid_to", -1))).alias("edge"),
    )
    signed = [(F.col(n) * F.col("edge.sign")).alias(n) for n in measures]
    return rows.where("edge.day is not null").select(*by, "edge.day", *signed)


def days_between(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row (day) for each day of a period."""
    return spark.range(1).select(F.explode(F.sequence(lit_date(first), lit_date(last))).alias("day"))


def levels(parts: list[DataFrame], days: DataFrame, by: list[str], measures: list[str], first: dt.date) -> DataFrame:
    """``days`` (*by, day, from ``first`` on) with the level of each measure on
    that day, from parts that each hold changes of some of the measures."""
    total = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = total.groupBy(*by, F.greatest("day", lit_date(first)).alias("day")).agg(*[F.sum(m).alias(m) for m in measures])
    upto = Window.partitionBy(*by).orderBy("day")
    level = {m: F.coalesce(F.sum(m).over(upto), F.lit(0)) for m in measures}
    return days.join(total, [*by, "day"], "left").withColumns(level)
