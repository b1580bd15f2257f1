"""Conversion propensity of open leads, learned from closed leads.

Features come from the lead's own columns (not its status) and from its
calls and follow-ups up to the reporting date, each aggregated per lead
before joining. A logistic regression (Spark ML) is trained on closed
leads: Converted is 1, Lost is 0. Leads whose id ends in 0 or 1 are held
out for evaluation; the model scores every open lead and every held-out
lead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.functions.constants import DEFAULT_AS_OF
from telesight.functions.exprs import count_if, is_connected, is_open_status, is_zero_second
from telesight.sources.store import materialize
from telesight.sources.tables import Tables

CATEGORICAL = ["temperature", "category", "source"]
NUMERIC = [
    "n_calls", "n_connected", "n_zero", "log_talk", "n_recent_calls", "days_to_first_call", "days_since_assigned",
    "days_since_last_call", "n_followups", "n_done", "n_missed", "n_pending", "has_phone", "has_email",
]


def lead_features(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per lead with its label (null for open leads) and features."""
    end = F.lit(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    recent = F.lit(dt.datetime.combine(as_of - dt.timedelta(days=14), dt.time())).cast("timestamp_ntz")
    calls = (
        t.unique_calls.filter(F.col("lead_id").isNotNull() & (F.col("call_timestamp") < end))
        .groupBy("lead_id")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            count_if(is_connected()).alias("n_connected"),
            count_if(is_zero_second()).alias("n_zero"),
            F.log1p(F.coalesce(F.sum("duration_seconds"), F.lit(0))).alias("log_talk"),
            count_if(F.col("call_timestamp") >= recent).alias("n_recent_calls"),
            F.min("call_timestamp").alias("first_call"),
        )
    )
    fus = (
        t.followups.filter(F.col("lead_id").isNotNull() & (F.col("scheduled_date") < end))
        .groupBy("lead_id")
        .agg(
            F.count(F.lit(1)).alias("n_followups"),
            count_if(F.col("status") == "Done").alias("n_done"),
            count_if(F.col("status") == "Missed").alias("n_missed"),
            count_if(F.col("status") == "Pending").alias("n_pending"),
        )
    )
    as_of_c = F.lit(as_of).cast("date")
    leads = t.leads.select(
        "lead_id", "status", "temperature", "category", "source", "assigned_date", "last_call_date",
        "phone_normalized", "email",
    )
    f = leads.join(calls, "lead_id", "left").join(fus, "lead_id", "left")
    f = f.select(
        "lead_id",
        F.when(F.col("status") == "Converted", 1.0).when(F.col("status") == "Lost", 0.0).alias("label"),
        is_open_status().alias("is_open"),
        (F.col("status").isin("Converted", "Lost") & F.col("lead_id").rlike("[01]$")).alias("held_out"),
        *[F.coalesce(F.col(c), F.lit("none")).alias(c) for c in CATEGORICAL],
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in
          ["n_calls", "n_connected", "n_zero", "log_talk", "n_recent_calls", "n_followups", "n_done", "n_missed",
           "n_pending"]],
        F.coalesce(F.datediff(F.to_date("first_call"), F.to_date("assigned_date")), F.lit(-1)).cast("double").alias(
            "days_to_first_call"
        ),
        F.coalesce(F.datediff(as_of_c, F.to_date("assigned_date")), F.lit(0)).cast("double").alias("days_since_assigned"),
        F.coalesce(F.datediff(as_of_c, F.to_date("last_call_date")), F.lit(-1)).cast("double").alias(
            "days_since_last_call"
        ),
        F.col("phone_normalized").isNotNull().cast("double").alias("has_phone"),
        F.col("email").isNotNull().cast("double").alias("has_email"),
    )
    return f


def propensity_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    numeric = VectorAssembler(inputCols=NUMERIC, outputCol="num_raw")
    scaler = StandardScaler(inputCol="num_raw", outputCol="num", withMean=True, withStd=True)
    assembler = VectorAssembler(inputCols=["num", *[f"{c}_oh" for c in CATEGORICAL]], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, numeric, scaler, assembler, lr])


def lead_conversion_propensity(t: Tables, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Probability of converting for every open lead and every held-out
    closed lead (flagged ``held_out``)."""
    f = materialize(t.leads.sparkSession, lead_features(t, as_of), "lead-features")  # each stage of the fit reads them
    train = f.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    model = propensity_pipeline().fit(train)
    scored = model.transform(f.filter(F.col("is_open") | F.col("held_out")))
    return scored.select(
        "lead_id",
        vector_to_array("probability")[1].alias("probability"),
        F.col("held_out"),
    )
