"""Model properties: probability laws, persistence, folds, beating the baseline."""

import tempfile

import numpy as np
from genocall.plans.study import study


def test_folds_hold_whole_people(spark, tiny):
    s = study(spark, tiny)
    folds = s.folds(7)
    assert folds.groupBy("sample_id").count().filter("count > 1").count() == 0
    train_ids = {r.sample_id for r in s.sides.filter("side = 'train'").collect()}
    assert {r.sample_id for r in folds.collect()} == train_ids
