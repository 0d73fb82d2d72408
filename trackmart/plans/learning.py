"""Learned views of the catalogue, trained with Spark MLlib on the cluster."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, functions as F

from trackmart.functions.text import split_tokens, strip_spaces
from trackmart.functions.values import complete_date, parse_date, year_of
from trackmart.plans.sketches import seeded_fraction

HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 20240101
# Release years count from here.
YEAR = 2000
# Hashed features for genres and labels together.
TOKEN_FEATURES = 1024


def _features(df: DataFrame, genres: Column, minutes: Column, year: Column) -> DataFrame:
    """Model inputs; a missing value gets a code of its own, so rows with gaps stay."""
    label = F.when(F.col("label") != "", F.concat(F.lit("label:"), "label")).otherwise("no label")
    return df.select(
        "track_uri", "popularity",
        F.array_append(F.coalesce(F.filter(genres, lambda t: t != ""), F.array().cast("array<string>")), label).alias("tokens"),
        F.coalesce(minutes, F.lit(0.0)).alias("duration"), minutes.isNull().cast("double").alias("no_duration"),
        F.coalesce(F.col("explicit").cast("double"), F.lit(0.0)).alias("explicit_f"),
        F.col("explicit").isNull().cast("double").alias("no_explicit"),
        F.coalesce(year.cast("double") - YEAR, F.lit(0.0)).alias("year"), year.isNull().cast("double").alias("no_year"))


def track_features(tracks: DataFrame) -> DataFrame:
    """Model inputs of canonical track rows."""
    return _features(tracks, split_tokens("artist_genres"), F.col("duration_min"), year_of("release_date"))


def release_features(feed: DataFrame) -> DataFrame:
    """Model inputs of the labels' release feed."""
    return _features(feed, F.col("genres"), F.col("duration_ms") / 60000,
                     year_of(parse_date(complete_date(strip_spaces(F.col("release_date"))))))


def split_holdout(rows: DataFrame):
    """Rows with a popularity, split by a seeded hash of the URI into (train, held out)."""
    rows = rows.where(F.col("popularity").isNotNull() & F.col("track_uri").isNotNull())
    held = seeded_fraction([F.col("track_uri")], HOLDOUT_SEED, HOLDOUT_FRACTION)
    return rows.where(~held), rows.where(held)


def popularity_model(labelled: DataFrame, others: DataFrame) -> DataFrame:
    """Predict popularity of the held-out labelled rows and of the others that lack one.

    Both take columns of ``release_features`` or ``track_features``.  A ridge
    regression is fitted by distributed aggregation on the labelled rows that
    are not held out.  Genres and labels are hashed into a fixed number of
    features, so the model's width does not grow with the catalogue.
    Predictions are clipped to [0, 100].
    """
    train, held = split_holdout(labelled)
    target = F.col("popularity").cast("double")
    numbers = ["duration", "no_duration", "explicit_f", "no_explicit", "year", "no_year"]
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="token_vec", numFeatures=TOKEN_FEATURES),
        VectorAssembler(inputCols=["token_vec", *numbers], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="target", regParam=0.1, solver="normal"),
    ])
    model = pipeline.fit(train.withColumn("target", target))
    scored = model.transform(held.unionByName(others.where("popularity is null")))
    return scored.select("track_uri", "popularity", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(100.0)).alias("prediction"))
