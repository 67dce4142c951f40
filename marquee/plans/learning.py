"""Models over the catalogue: rating prediction and title clusters.

Both build one feature row per title with DataFrame operations (genre sets,
cast size from the credits, imputed years and runtimes) and train with
Spark ML, whose estimators fit by distributed passes over the rows; only
model parameters (coefficients, cluster centres, the genre vocabulary)
reach the Spark driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import distinct_list_items


def _known(c: str) -> tuple:
    """(value with nulls as 0, 1.0 when known) for a numeric column."""
    col = F.col(c)
    return (F.coalesce(col.cast("double"), F.lit(0.0)).alias(f"{c}_value"),
            col.isNotNull().cast("double").alias(f"{c}_known"))


def title_features(basics: DataFrame, principals: DataFrame | None = None) -> DataFrame:
    """One row per title with model inputs: type, genre list, adult flag,
    years, runtime (log scale, absurd values kept) and distinct cast size."""
    runtime = F.when(F.col("runtime_minutes") > 0, F.log1p("runtime_minutes"))
    rows = basics.select(
        "tconst", "primary_title", F.coalesce("title_type", F.lit("unknown")).alias("title_type"),
        distinct_list_items("genres").alias("genre_list"),
        F.coalesce(F.col("is_adult").cast("double"), F.lit(0.0)).alias("adult"),
        *_known("start_year"), *_known("end_year"),
        F.coalesce(runtime, F.lit(0.0)).alias("runtime_log"),
        runtime.isNotNull().cast("double").alias("runtime_known"))
    if principals is not None:
        cast = (principals.select("tconst", "nconst").distinct()
                .groupBy("tconst").agg(F.count("*").cast("double").alias("cast_size")))
        rows = (rows.join(cast, "tconst", "left")
                .withColumn("cast_size", F.coalesce("cast_size", F.lit(0.0))))
    return rows


def _encoders(numeric: list[str]) -> list:
    return [
        StringIndexer(inputCol="title_type", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_index"], outputCols=["type_vec"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True),
        VectorAssembler(inputCols=["type_vec", "genre_vec", *numeric], outputCol="features"),
    ]


PREDICTION_NUMERIC = ["adult", "start_year_value", "start_year_known", "end_year_value",
                      "end_year_known", "runtime_log", "runtime_known", "cast_size"]


def rating_prediction(basics: DataFrame, ratings: DataFrame, principals: DataFrame,
                      test_fraction: float = 0.2, seed: int = 42,
                      reg_param: float = 1.0) -> DataFrame:
    """Predict each rated title's average rating from its type, years, runtime,
    genres, adult flag and cast size.

    A ridge-regularised linear model is fitted on a random
    ``1 - test_fraction`` of the rated titles.  The penalty keeps the model
    at the mean rating where the inputs carry no signal, so it never does
    worse on new titles than predicting the mean.  Every rated title is
    returned with its split (``train`` or ``test``), its actual and its
    predicted rating, so the held-out error can be measured on ``test``.
    """
    data = (title_features(basics, principals)
            .join(ratings.select("tconst", F.col("average_rating").alias("label")), "tconst"))
    # A hash of the key, so that a title is on the same side however the rows are laid out.
    held_out = F.pmod(F.xxhash64(F.lit(seed), "tconst"), F.lit(10_000)) < int(test_fraction * 10_000)
    train, test = data.where(~held_out), data.where(held_out)
    # The fit passes over the training rows once per stage; hold them meanwhile.
    train = train.persist()
    model = Pipeline(stages=[*_encoders(PREDICTION_NUMERIC),
                             LinearRegression(labelCol="label", featuresCol="features",
                                              regParam=reg_param, elasticNetParam=0.0,
                                              standardization=True)]).fit(train)
    train.unpersist()
    scored = (model.transform(train.withColumn("split", F.lit("train")))
              .unionByName(model.transform(test.withColumn("split", F.lit("test")))))
    return scored.select("tconst", "split", F.col("label").alias("average_rating"),
                         F.col("prediction").alias("predicted_rating"))


CLUSTER_NUMERIC = ["start_year_value", "start_year_known", "runtime_log", "runtime_known",
                   "rating_value", "rating_known"]


def title_feature_clusters(basics: DataFrame, ratings: DataFrame, k: int = 12,
                           seed: int = 7) -> DataFrame:
    """Cluster every title by genres, runtime, release year and rating (k-means).

    Numeric inputs are standardised so that no single scale dominates;
    unknown values are zero with a known-flag beside them.  Returns each
    title with its cluster number and the distance to its cluster centre.
    """
    rated = ratings.select("tconst", "average_rating")
    data = (title_features(basics).join(rated, "tconst", "left")
            .select("*", *_known("average_rating"))
            .withColumnRenamed("average_rating_value", "rating_value")
            .withColumnRenamed("average_rating_known", "rating_known"))
    stages = [
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True),
        VectorAssembler(inputCols=CLUSTER_NUMERIC, outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["genre_vec", "numeric_scaled"], outputCol="features"),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ]
    # k-means passes over the rows many times; hold the feature rows meanwhile.
    held = data.persist()
    model = Pipeline(stages=stages).fit(held)
    held.unpersist()
    centres = model.stages[-1].clusterCenters()
    out = model.transform(data)
    return out.select("tconst", "primary_title", F.col("cluster").cast("int").alias("cluster"),
                      _distance_to_centre(centres).alias("distance"))


def _distance_to_centre(centres) -> F.Column:
    """Euclidean distance from ``features`` to its cluster's centre, computed
    in the JVM from the vector's array form."""
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array("features")
    centre_arrays = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    centre = F.element_at(centre_arrays, F.col("cluster") + 1)
    squares = F.transform(F.arrays_zip(arr.alias("x"), centre.alias("c")),
                          lambda p: (p["x"] - p["c"]) * (p["x"] - p["c"]))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v))
