"""The model reports checked on held-out data and against trivial baselines."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marquee.plans import learning
from marquee.sources.catalogue import Catalogue


def test_rating_prediction_is_no_worse_than_the_mean_on_held_out_titles(spark, sf001):
    c = Catalogue(spark, sf001)
    scored = learning.rating_prediction(c.title_basics, c.title_ratings, c.title_principals).cache()
    rated = c.title_ratings.join(c.title_basics.select("tconst"), "tconst").count()
    assert scored.count() == rated
    assert scored.select("tconst").distinct().count() == rated
    train_mean = scored.where("split = 'train'").agg(F.avg("average_rating")).first()[0]
    test = scored.where("split = 'test'")
    model_rmse, base_rmse = test.agg(
        F.sqrt(F.avg((F.col("average_rating") - F.col("predicted_rating")) ** 2)),
        F.sqrt(F.avg((F.col("average_rating") - F.lit(train_mean)) ** 2))).first()
    assert test.count() > 0
    assert model_rmse <= base_rmse * 1.02


def test_title_clusters_cover_every_title_and_beat_two_clusters(spark, sf001):
    c = Catalogue(spark, sf001)
    clustered = learning.title_feature_clusters(c.title_basics, c.title_ratings).cache()
    titles = c.title_basics.count()
    assert clustered.count() == titles
    assert clustered.select("tconst").distinct().count() == titles
    assert clustered.select("cluster").distinct().count() > 1
    coarse = learning.title_feature_clusters(c.title_basics, c.title_ratings, k=2)
    cost = clustered.agg(F.sum(F.col("distance") ** 2)).first()[0]
    coarse_cost = coarse.agg(F.sum(F.col("distance") ** 2)).first()[0]
    assert math.isfinite(cost) and cost < 0.8 * coarse_cost
