"""The vote model as it would have been used: fitted on earlier deliveries, judged
on later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuelens.ml import models
from venuelens.operators.relational import materialize
from venuelens.plans.cleaning import fill_training, training_medians, training_parsed

TRAIN_SHARE = 0.8


def split_by_date(voted: DataFrame, share: float = TRAIN_SHARE) -> DataFrame:
    """Rows with ``is_train``: delivered up to the first date by which at least
    ``share`` of all rows had come.  One row per date goes through the window."""
    dates = voted.groupBy("delivered_on").count()
    upto = F.sum("count").over(Window.orderBy("delivered_on"))
    cut = dates.withColumn("upto", upto).crossJoin(F.broadcast(dates.agg(F.sum("count").alias("total")))).where(
        F.col("upto") >= share * F.col("total")).agg(F.min("delivered_on").alias("cut_off"))
    return voted.crossJoin(F.broadcast(cut)).withColumn("is_train", F.col("delivered_on") <= F.col("cut_off")).drop("cut_off")


def training_and_test(listings: DataFrame, dates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides prepared for the model; the medians that fill gaps come from the
    training side alone."""
    dated = dates.where("delivered_on is not null").select("listing_id", "delivered_on")
    parsed = training_parsed(listings.dropDuplicates(["listing_id"])).join(dated, "listing_id")
    rows = materialize(split_by_date(parsed))
    train = rows.where("is_train")
    filled = fill_training(rows.crossJoin(F.broadcast(training_medians(train))))
    return filled.where("is_train"), filled.where("not is_train")


def backtest_vote_model(listings: DataFrame, dates: DataFrame, **forest) -> DataFrame:
    """One row per later delivery: the model's error there, and that of always
    predicting the mean training label."""
    train, test = training_and_test(listings, dates)
    train = models.prepare_training(train)
    if test.isEmpty():
        scored, mean = test.withColumn("prediction", F.lit(0.0)), (0, 0.0)
    else:
        mean = train.agg(F.count(F.lit(1)), F.avg("label")).first()
        scored = models.train_deployed(train, **forest).transform(test)
    train.unpersist()
    rmse = lambda guess: F.sqrt(F.avg((F.col("label") - guess) ** 2))
    return scored.groupBy("delivered_on").agg(
        F.lit(mean[0]).cast("long").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"),
        F.avg("label").alias("mean_actual"), F.avg("prediction").alias("mean_predicted"),
        rmse(F.col("prediction")).alias("rmse"), rmse(F.lit(mean[1])).alias("baseline_rmse"))
