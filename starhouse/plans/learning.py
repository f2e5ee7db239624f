"""Forecasts, scores and clusters built on the warehouse tables.

The heavy lifting (aggregation, zero-filling, feature assembly, model
fitting) is distributed Spark work. The only Python step is the per-port
forecast fit, which runs in ``applyInPandas`` over one small aggregated
series per port (one row per training day), never over raw rows.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR_DAYS = 365.25


def daily_port_series(fact: DataFrame, ports: DataFrame, first: date, last: date) -> DataFrame:
    """``(port_of_entry, arrival_date, arrivals)`` for each given port and
    every day from ``first`` to ``last``, days without arrivals as 0. The
    day grid is generated per port with ``sequence``, so no cross join."""
    daily = (
        fact.where(F.col("port_of_entry").isNotNull() & F.col("arrival_date").between(F.lit(first), F.lit(last)))
        .groupBy("port_of_entry", "arrival_date")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    grid = ports.select("port_of_entry", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("arrival_date"))
    return grid.join(daily, ["port_of_entry", "arrival_date"], "left").select(
        "port_of_entry", "arrival_date", F.coalesce("arrivals", F.lit(0)).cast("double").alias("arrivals")
    )


def busiest_ports(fact: DataFrame, first: date, last: date, n: int) -> DataFrame:
    """The ``n`` ports with most fact rows in the period (ties by code)."""
    return (
        fact.where(F.col("port_of_entry").isNotNull() & F.col("arrival_date").between(F.lit(first), F.lit(last)))
        .groupBy("port_of_entry")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("port_of_entry").asc())
        .limit(n)
        .select("port_of_entry")
    )


def _seasonal_fit(first: date, horizon_first: date, horizon_last: date):
    """A per-port fit: least squares on a yearly harmonic (level, sine and
    cosine of the day of the year), scaled by a day-of-week profile, clipped
    at zero."""
    origin = pd.Timestamp(first)
    horizon = pd.date_range(horizon_first, horizon_last)

    def design(days: pd.DatetimeIndex) -> np.ndarray:
        t = (days - origin).days.to_numpy(dtype=float)
        w = 2 * np.pi * t / YEAR_DAYS
        return np.c_[np.ones_like(t), np.sin(w), np.cos(w)]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("arrival_date")
        days = pd.DatetimeIndex(pd.to_datetime(pdf["arrival_date"]))
        y = pdf["arrivals"].to_numpy(dtype=float)
        coef = np.linalg.lstsq(design(days), y, rcond=None)[0]
        mean = y.mean()
        dow = pd.Series(y).groupby(days.dayofweek.to_numpy()).mean() / mean if mean > 0 else pd.Series(1.0, index=range(7))
        factor = dow.reindex(horizon.dayofweek.to_numpy()).fillna(1.0).to_numpy()
        forecast = np.clip(design(horizon) @ coef * factor, 0.0, None)
        return pd.DataFrame(
            {"port_of_entry": pdf["port_of_entry"].iloc[0], "arrival_date": horizon.date, "forecast": forecast}
        )

    return fit


def forecast_port_daily_arrivals(
    fact: DataFrame,
    train_first: date = date(2016, 1, 1),
    train_last: date = date(2016, 10, 31),
    horizon_first: date = date(2016, 11, 1),
    horizon_last: date = date(2016, 12, 31),
    ports: int = 5,
) -> DataFrame:
    """Daily arrivals forecast for the busiest ports over a horizon, fitted
    only on the training days: yearly seasonality times a weekly profile."""
    top = busiest_ports(fact, train_first, train_last, ports)
    series = daily_port_series(fact, top, train_first, train_last)
    return series.groupBy("port_of_entry").applyInPandas(
        _seasonal_fit(train_first, horizon_first, horizon_last),
        "port_of_entry string, arrival_date date, forecast double",
    )


def predict_departure_recorded(
    fact: DataFrame, train_months=(1, 9), score_months=(10, 12), keep=()
) -> DataFrame:
    """Probability that a departure will be recorded, from a logistic
    regression trained on earlier months and applied to later ones.

    Features: visa category, visa class, gender, port, destination state,
    residence and citizenship countries (indexed and one-hot encoded), age
    band and month. Training and scoring are
    distributed MLlib stages. ``keep`` names further fact columns to return
    beside the score (for example the label, to evaluate the model).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from starhouse.plans.marts import age_band

    cats = ["visa_category", "visatype", "gender", "port_of_entry", "state", "origin_country", "cit_country"]
    df = fact.withColumns(
        {
            "__label": F.col("departure_date").isNotNull().cast("double"),
            "__age_band": F.coalesce(age_band(F.col("age")).cast("string"), F.lit("none")),
            "__month": F.coalesce(F.col("month"), F.lit(0)).cast("double"),
            **{f"__{c}": F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in cats},
        }
    )
    feats = [f"__{c}" for c in cats] + ["__age_band"]
    indexer = StringIndexer(inputCols=feats, outputCols=[f"{c}_ix" for c in feats], handleInvalid="keep", stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in feats], outputCols=[f"{c}_oh" for c in feats], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in feats] + ["__month"], outputCol="__features")
    lr = LogisticRegression(featuresCol="__features", labelCol="__label", regParam=0.01, maxIter=50)
    train = df.where(F.col("month").between(*train_months))
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)
    scored = model.transform(df.where(F.col("month").between(*score_months)))
    return scored.select(
        "cic_id",
        "arrival_date",
        "visa_category",
        "age",
        "port_of_entry",
        "month",
        vector_to_array("probability")[1].alias("p_departure"),
        *keep,
    )


def cluster_cities_by_climate(profiles: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Group cities into ``k`` climate types by k-means on their twelve
    monthly mean temperatures (``m1..m12``). Returns each city with its
    cluster, annual mean and annual range."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    months = [f"m{m}" for m in range(1, 13)]
    vec = VectorAssembler(inputCols=months, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    out = model.transform(vec)
    return out.select(
        "City",
        "Latitude",
        "Longitude",
        F.col("cluster").cast("int").alias("cluster"),
        (sum(F.col(m) for m in months) / F.lit(12.0)).alias("annual_mean"),
        (F.greatest(*[F.col(m) for m in months]) - F.least(*[F.col(m) for m in months])).alias("annual_range"),
    )
