"""Models of users and movies whose ids exceed 32 bits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from reelrank.operators.training import FitSettings, fit_factors
from reelrank.plans.modeling import holdout_split


def test_wide_ids_train_and_come_back(spark, small_dir):
    rows = holdout_split(spark, small_dir).withColumns(
        {c: F.col(c) * F.lit(2**32) + 7 for c in ("user_id", "item_id")}).select("user_id", "item_id", "rating").cache()
    model = fit_factors(rows, 4, FitSettings(max_iter=5, reg=0.01))
    users = {r.user_id: np.array(r.features) for r in model.user_factors.collect()}
    items = {r.item_id: np.array(r.features) for r in model.item_factors.collect()}
    rated = {}
    for r in rows.collect():
        rated.setdefault(r.user_id, []).append((items[r.item_id], r.rating))
    assert users.keys() == rated.keys()
    assert items.keys() == {r.item_id for r in rows.select("item_id").distinct().collect()}
    for user, pairs in rated.items():
        v, rating = np.array([p[0] for p in pairs]), np.array([p[1] for p in pairs])
        left = (v.T @ v + 0.01 * len(v) * np.eye(4)) @ users[user]
        assert np.linalg.norm(left - v.T @ rating) <= 1e-4 * np.linalg.norm(v.T @ rating)
