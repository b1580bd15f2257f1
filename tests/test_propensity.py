"""The conversion propensity model beats ranking by temperature on held-out leads."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from telesight.plans.propensity import lead_conversion_propensity
from telesight.sources.tables import load_tables


def test_held_out_auc(spark, sf01):
    t = load_tables(spark, sf01)
    scored = lead_conversion_propensity(t)
    leads = t.leads.select("lead_id", "status", "temperature")
    held = scored.filter("held_out").join(leads, "lead_id").withColumns({
        "label": F.when(F.col("status") == "Converted", 1.0).otherwise(0.0),
        "by_temperature": F.when(F.col("temperature") == "Hot", 3.0).when(F.col("temperature") == "Warm", 2.0)
        .when(F.col("temperature") == "Cold", 1.0).otherwise(0.0),
    })
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability").evaluate(held)
    base = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="by_temperature").evaluate(held)
    assert auc >= 0.65 and auc > base
    open_leads = t.leads.filter("status is not null and status not in ('Converted', 'Lost')").count()
    assert scored.filter(~F.col("held_out")).count() == open_leads
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
