"""Learned models: held-out quality for churn, settled clusters, a full forecast horizon."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from vitrine.operators import layers, models
from vitrine.sources.lake import read_raw_table


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return layers.silver_sales(read_raw_table(spark, os.path.join(data_root, "sf0.01"), "vendas"))


def test_churn_model_beats_chance_on_held_out_buyers(silver):
    training, _ = models.churn_training_set(silver)
    train, test = training.randomSplit([0.7, 0.3], seed=5)
    model = models.churn_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    assert auc > 0.6
    scored = models.customer_churn_model(silver)
    probs = scored.agg(F.min("prob_churn"), F.max("prob_churn"), F.count("*")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    assert probs[2] == silver.where(F.col("id_cliente").isNotNull() & F.col("data_venda_date").isNotNull()).select("id_cliente").distinct().count()


def test_clusters_cover_every_buyer(silver):
    clusters = models.customer_clusters(silver, k=4)
    assert clusters.select("cluster").distinct().count() == 4
    assert clusters.count() == clusters.select("id_cliente").distinct().count()


def test_forecast_covers_the_horizon(silver):
    forecast = models.daily_revenue_forecast(silver, horizon=90).collect()
    assert len(forecast) == 90
    last = silver.agg(F.max("data_venda_date")).first()[0]
    assert (forecast[0].data - last).days == 1 and (forecast[-1].data - last).days == 90
    assert all(r.receita_prevista >= 0 for r in forecast)


def test_forecast_of_held_out_days_beats_last_year(silver):
    last = silver.agg(F.max("data_venda_date")).first()[0]
    cut = last - timedelta(days=90)
    days = {r[0]: float(r[1] or 0) for r in silver.where("data_venda_date is not null").groupBy("data_venda_date").agg(F.sum("receita_total")).collect()}
    forecast = models.daily_revenue_forecast(silver.where(F.col("data_venda_date") <= F.lit(cut)), horizon=90).collect()
    error = sum(abs(r.receita_prevista - days.get(r.data, 0)) for r in forecast)
    same_weekday_last_year = sum(abs(days.get(r.data - timedelta(days=364), 0) - days.get(r.data, 0)) for r in forecast)
    assert error < same_weekday_last_year
