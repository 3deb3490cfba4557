"""Models: coverage of every user, held-out quality and the unplayed rule."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart import jobs


def test_churn_model_scores_everyone(spark, sf_mid):
    scored = jobs.churn_model(spark, sf_mid)
    users = jobs.churn_features(spark, sf_mid)
    assert scored.count() == users.count()
    bad = scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count()
    assert bad == 0
    test = scored.where(F.col("split") == "test").withColumn("label", F.col("label").cast("double"))
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(test)
        assert auc >= 0.5


def test_segments_cover_users(spark, sf_mid):
    seg = jobs.listener_segments(spark, sf_mid)
    assert seg.count() == jobs.churn_features(spark, sf_mid).count()
    assert seg.select("segment").distinct().count() > 1


def test_recommendations_are_unplayed_and_ranked(spark, sf_small):
    recs = jobs.song_recommendations(spark, sf_small)
    fact = jobs.fact_songplays(spark, sf_small).select("user_id", "song_id").distinct()
    assert recs.join(fact, ["user_id", "song_id"], "inner").count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top")).collect()
    songs = fact.select("song_id").distinct().count()
    played = {r.user_id: r.n for r in fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in per_user:
        assert r.n == min(10, songs - played[r.user_id]) and r.top == r.n
