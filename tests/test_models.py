import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from portolan import jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_no_departure_auc_on_held_out(spark, root):
    scored = jobs.no_departure_model(spark, root, seed=42)
    labels = jobs.fact_immigration(spark, root).select(
        "cic_id", F.col("departure_date").isNull().cast("double").alias("label"))
    held = scored.join(labels, "cic_id").where("held_out")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_no_departure", labelCol="label").evaluate(held)
    assert auc >= 0.58
    assert scored.count() == labels.count()
    assert scored.where((F.col("p_no_departure") < 0) | (F.col("p_no_departure") > 1)).count() == 0


def test_visatype_model_beats_majority_class(spark, root):
    out = jobs.visatype_model(spark, root).where("held_out AND visatype IS NOT NULL")
    accuracy = out.agg(F.avg((F.col("visatype") == F.col("predicted_visatype")).cast("double"))).first()[0]
    majority = out.groupBy("visatype").count().agg(F.max("count")).first()[0] / out.count()
    assert accuracy > majority + 0.2
