"""Jobs on model lists whose result no SQL states: checked against plain numpy and by invariants."""

from __future__ import annotations

import numpy as np
from reelrank.operators.catalog import valid_tag_rows
from reelrank.operators.stats import top_tags
from reelrank.plans import modeling


def test_backtest_trains_on_earlier_years_only(spark, small_dir):
    rows = sorted(modeling.backtest_by_year(spark, small_dir, rank=2).collect())
    assert len(rows) > 1
    for before, after in zip(rows, rows[1:]):
        assert after.n_train == before.n_train + before.n_test
    for r in rows:
        assert 0 <= r.n_scored <= r.n_test and (r.rmse is None) == (r.n_scored == 0)
