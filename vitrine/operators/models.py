"""Learned models on purchase history, trained and applied with Spark ML.

* `customer_churn_model`: logistic regression giving each buyer the probability of not
  buying within the next `horizon` days. Features are measured as of a cutoff `horizon`
  days before the last sale date and labelled by what happened after it; the fitted model
  is then applied to features measured as of the last sale date.
* `customer_clusters`: k-means on standardised log recency, frequency and value,
  iterated until assignments settle.
* `daily_revenue_forecast`: linear regression of daily revenue on a trend, yearly
  Fourier terms, the month and the weekday, projected over the next `horizon` days.

Features are built with DataFrame aggregations over all sales; Spark ML fits on the
per-buyer (or per-day) tables the aggregations produce.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.plans.distinct import group_with_distinct
from vitrine.sources.storage import shared_root

CHURN_FEATURES = ("recencia_dias", "frequencia", "log_valor", "antiguidade_dias", "dias_ativos", "log_ticket")


def _fixed(df: DataFrame) -> DataFrame:
    """Materialise a per-buyer or per-day table once; iterative fits then read it, not the sales."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _last_sale_date(silver: DataFrame) -> date | None:
    return silver.agg(F.max("data_venda_date")).first()[0]


def buyer_features(silver: DataFrame, as_of: date, sales: int | None = None) -> DataFrame:
    """Per buyer, from sales on or before `as_of`: recency, frequency, value, tenure, active days.

    `sales`, about how many there are, keeps the memory of each task within bounds.
    """
    past = silver.where(F.col("id_cliente").isNotNull() & (F.col("data_venda_date") <= F.lit(as_of)))
    measures = [
        F.max("data_venda_date").alias("_ultima"),
        F.min("data_venda_date").alias("_primeira"),
        F.coalesce(F.sum("receita_total"), F.lit(0)).cast("double").alias("valor"),
    ]
    per = group_with_distinct(past, ["id_cliente"], measures, {"frequencia": "id_venda", "dias_ativos": "data_venda_date"}, sales)
    return per.select(
        "id_cliente",
        F.datediff(F.lit(as_of), "_ultima").cast("double").alias("recencia_dias"),
        F.col("frequencia").cast("double").alias("frequencia"),
        "valor",
        F.log1p(F.greatest(F.col("valor"), F.lit(0.0))).alias("log_valor"),
        F.datediff(F.lit(as_of), "_primeira").cast("double").alias("antiguidade_dias"),
        F.col("dias_ativos").cast("double").alias("dias_ativos"),
        F.log1p(F.greatest(F.col("valor") / F.col("frequencia"), F.lit(0.0))).alias("log_ticket"),
    )


def churn_training_set(silver: DataFrame, horizon: int = 90) -> tuple[DataFrame, date]:
    """Buyers as of `horizon` days before the last sale, labelled 1 when they did not buy after."""
    last = _last_sale_date(silver)
    cutoff = date.fromordinal(last.toordinal() - horizon)
    feats = buyer_features(silver, cutoff)
    later = (
        silver.where(
            F.col("id_cliente").isNotNull()
            & (F.col("data_venda_date") > F.lit(cutoff))
            & (F.col("data_venda_date") <= F.lit(last))
        )
        .select("id_cliente")
        .distinct()
        .withColumn("_voltou", F.lit(1))
    )
    labelled = feats.join(later, "id_cliente", "left").withColumn(
        "label", F.when(F.col("_voltou").isNull(), 1.0).otherwise(0.0)
    )
    return _fixed(labelled.drop("_voltou")), last


def churn_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )


def customer_churn_model(silver: DataFrame, horizon: int = 90) -> DataFrame:
    """Probability that each buyer makes no purchase in the `horizon` days after the last sale date."""
    if _last_sale_date(silver) is None:
        return silver.sparkSession.createDataFrame([], "id_cliente bigint, recencia_dias double, frequencia double, valor double, prob_churn double")
    training, last = churn_training_set(silver, horizon)
    _, scaler, regression = churn_pipeline().fit(training).stages
    # Scored with plain columns: the model is a weighted sum of a few standardised features.
    margin = F.lit(float(regression.intercept))
    for name, weight, mean, spread in zip(CHURN_FEATURES, regression.coefficients, scaler.mean, scaler.std):
        if spread:
            margin = margin + (F.col(name) - float(mean)) * float(weight / spread)
    scored = _fixed(buyer_features(silver, last))
    return scored.select("id_cliente", "recencia_dias", "frequencia", "valor", (1 / (1 + F.exp(-margin))).alias("prob_churn"))


def customer_clusters(silver: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 100) -> DataFrame:
    """k-means clusters of buyers on log recency, frequency and value, numbered by mean value.

    The relabelling window runs over the k cluster rows only.
    """
    last, sales = silver.agg(F.max("data_venda_date"), F.count("*")).first()
    if last is None:
        return silver.sparkSession.createDataFrame([], "id_cliente bigint, recencia_dias double, frequencia double, valor double, cluster int")
    feats = _fixed(buyer_features(silver, last, sales)).select(
        "id_cliente",
        "recencia_dias",
        "frequencia",
        "valor",
        F.log1p("recencia_dias").alias("_r"),
        F.log1p("frequencia").alias("_f"),
        F.col("log_valor").alias("_m"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter, tol=1e-6),
        ]
    )
    assigned = pipeline.fit(feats).transform(feats)
    # Relabel clusters 0..k-1 by ascending mean value, so labels read the same across refits.
    order = assigned.groupBy("cluster").agg(F.avg("valor").alias("_v"))
    labels = order.select("cluster", (F.rank().over(Window.orderBy("_v", "cluster")) - 1).cast("int").alias("_rotulo"))
    return assigned.join(F.broadcast(labels), "cluster").select(
        "id_cliente", "recencia_dias", "frequencia", "valor", F.col("_rotulo").alias("cluster")
    )


def _calendar_features(day_col: str, origin: date) -> list:
    d = F.col(day_col)
    t = F.datediff(d, F.lit(origin)).cast("double")
    year_phase = 2 * math.pi * F.dayofyear(d).cast("double") / 365.25
    cols = [t.alias("_t")]
    for k in (1, 2, 3):
        cols += [F.sin(year_phase * k).alias(f"_s{k}"), F.cos(year_phase * k).alias(f"_c{k}")]
    cols += [(F.month(d) - 1).cast("double").alias("_mes"), (F.dayofweek(d) - 1).cast("double").alias("_dow")]
    return cols


def daily_revenue_forecast(silver: DataFrame, horizon: int = 90) -> DataFrame:
    """Forecast daily silver revenue for the `horizon` days after the last sale date.

    Sales on 1970-01-01, the placeholder for an unknown date, are left out.
    """
    daily = (
        silver.where(F.col("data_venda_date") > F.lit(date(1970, 1, 1)))
        .groupBy(F.col("data_venda_date").alias("data"))
        .agg(F.coalesce(F.sum("receita_total"), F.lit(0)).cast("double").alias("label"))
    )
    bounds = daily.agg(F.min("data"), F.max("data")).first()
    origin = bounds[0]
    if origin is None:
        return silver.sparkSession.createDataFrame([], "data date, receita_prevista double")
    train = _fixed(daily.select("data", "label", *_calendar_features("data", origin)))
    future = (
        daily.agg(F.max("data").alias("_last"))
        .select(F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("data"))
        .select("data", *_calendar_features("data", origin))
    )
    numeric = ["_t", "_s1", "_c1", "_s2", "_c2", "_s3", "_c3"]
    pipeline = Pipeline(
        stages=[
            OneHotEncoder(inputCols=["_mes", "_dow"], outputCols=["_mes_v", "_dow_v"], dropLast=True),
            VectorAssembler(inputCols=numeric + ["_mes_v", "_dow_v"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(train)
    predicted = model.transform(future)
    return predicted.select(
        "data", F.greatest(F.col("prediction"), F.lit(0.0)).alias("receita_prevista")
    ).orderBy("data")


# What a product sold in one, three and thirteen spans before the forecast, by weight; how much of it to expect; and
# whether to round to the most likely whole number, which suits products that rarely sell.
DEMAND_MIXES = [(a / 4, b / 4, 1 - (a + b) / 4, level / 10, whole) for a in range(5) for b in range(5 - a) for level in (6, 7, 8, 9, 10, 11) for whole in (0, 1)]


def _demand(sales: DataFrame, after: date, days: int) -> DataFrame:
    """Per product its units in the last one, three and thirteen spans up to `after`, and in the span that follows."""
    age = F.datediff(F.lit(after), F.to_date("data_venda"))
    spans = [F.sum(F.when((age >= 0) & (age < days * n), F.col("quantidade")).otherwise(0)).alias(f"u{n}") for n in (1, 3, 13)]
    sold = F.sum(F.when((age < 0) & (age >= -days), F.col("quantidade")).otherwise(0)).alias("vendidas")
    return sales.groupBy("id_produto").agg(*spans, sold, F.max(age).alias("_z")).where("_z >= 0")


def _season(sales: DataFrame, after: date, days: int) -> float:
    """How all sales changed a year ago from the span before this day to the one after it; 1 if unknown."""
    age = F.datediff(F.lit(after - timedelta(days=364)), F.to_date("data_venda"))
    row = sales.agg(F.sum(F.when((age >= 0) & (age < days), F.col("quantidade"))), F.sum(F.when((age < 0) & (age >= -days), F.col("quantidade")))).first()
    return float(row[1] / row[0]) if row[0] and row[1] else 1.0


def _expected(season: float, mix: tuple[float, ...]) -> Column:
    a, b, c, level, whole = mix
    units = season * level * (a * F.col("u1") + b * F.col("u3") / 3 + c * F.col("u13") / 13)
    return F.floor(units + 1 / 3).cast("double") if whole else units.cast("double")


def product_demand_forecast(sales: DataFrame, after: date | None = None, days: int = 28) -> DataFrame:
    """Units that each product will sell in the `days` days after the date `after`, by default the latest sale's.

    Sales after that date have no influence. The forecast mixes recent and long-run sales, scaled by how the season
    went a year ago; the mix is the one that would have been closest, over all products, for the span just before. `sales` has
    one row per sale; those without time or product, returns and the placeholder date 1970-01-01 don't count.
    """
    known = sales.where("data_venda >= '1970-01-02' and id_produto is not null and quantidade > 0").select("id_produto", "data_venda", "quantidade")
    after = after or known.agg(F.max(F.to_date("data_venda"))).first()[0]
    if after is None:
        return known.select("id_produto", F.lit(0.0).alias("unidades_previstas"))
    known = known.where(F.to_date("data_venda") <= F.lit(after))
    before = after - timedelta(days=days)
    season = _season(known, before, days)
    misses = _demand(known, before, days).agg(*[F.sum(F.abs(_expected(season, m) - F.col("vendidas"))).alias(str(i)) for i, m in enumerate(DEMAND_MIXES)]).first()
    best = min(range(len(DEMAND_MIXES)), key=lambda i: misses[i] if misses[i] is not None else 0)
    return _demand(known, after, days).select("id_produto", _expected(_season(known, after, days), DEMAND_MIXES[best]).alias("unidades_previstas"))
