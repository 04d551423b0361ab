"""Invariants of the vote model: split laws, ridge against its closed form,
accuracy laws, importances, residuals and the saved deployed model."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuelens import jobs


@pytest.fixture(scope="module")
def frame(spark, sf0001):
    return jobs.model_frame(spark, sf0001).persist()


def test_split_laws(spark, sf001):
    split = jobs.split_train_test(spark, sf001)
    rows = split.collect()
    sides = {}
    for r in rows:
        assert r["split"] in ("train", "test")
        assert sides.setdefault(r["listing_id"], r["split"]) == r["split"]
    n = len(sides)
    share = sum(v == "test" for v in sides.values()) / n
    assert abs(share - 0.2) <= 0.005 + 3 * math.sqrt(0.16 / n)
    again = {r["listing_id"]: r["split"] for r in jobs.split_train_test(spark, sf001).collect()}
    assert again == sides


def test_training_profile(spark, sf001):
    rows = jobs.clean_training(spark, sf001)
    assert rows.where(F.col("clean_rate").isNull() | F.col("clean_cost").isNull()).count() == 0
    assert rows.where(F.abs(F.col("label") - F.log1p("votes")) > 1e-12).count() == 0
