"""The settings search and its learner on made-up rows with a planted signal."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from rollcast.plans import training


@pytest.fixture(scope="module")
def rows(spark):
    """Made up for the test: the label follows x with noise, z is noise, kind is a category with gaps."""
    rng = np.random.default_rng(2)
    x, z = rng.normal(size=400), rng.normal(size=400)
    y = (x + 0.5 * rng.normal(size=400) > 0).astype(int)
    data = [(str(i), i, float(x[i]) if i % 9 else None, float(z[i]), "ab"[i % 2] if i % 7 else None, int(y[i]))
            for i in range(400)]
    frame = spark.createDataFrame(data, "user_id string, loan_id long, x double, z double, kind string, "
                                        "target_risk_bucket_3d int")
    return frame.withColumn("cutoff_date", F.expr("date_add(date'2024-01-01', cast(loan_id div 4 AS int))"))


def test_search_tries_every_setting_and_prunes_the_worse_half(rows, monkeypatch):
    monkeypatch.setattr(training, "STAGES", (5, 20))
    table, best = training.tune_frame(rows, ["x", "z", "kind"], trials=24)
    trials = table.collect()
    assert len({(t.max_depth, t.step_size, t.subsampling_rate, t.min_instances_per_node) for t in trials}) == 24
    assert sorted(t.folds for t in trials) == [1] * 12 + [2] * 6 + [3] * 3 + [4] * 3
    assert all(t.pruned == (t.folds < 4) for t in trials)
    top = max((t for t in trials if not t.pruned), key=lambda t: t.mean_ks)
    assert top.mean_ks > 0.3 and {t.max_iter for t in trials} <= {5, 20}
    assert best.max_iter in {5, 20} and best.max_depth in {t.max_depth for t in trials if t.mean_ks == top.mean_ks}


def test_priors_find_the_signal_and_list_every_feature(rows):
    rows = rows.withColumn("constant", F.lit(1.0)).withColumn("empty", F.lit(None).cast("double"))
    priors = {r.feature: r for r in training.prior_importance_frame(rows, ["z", "x", "constant", "empty"]).collect()}
    assert priors["x"].gain > priors["z"].gain > 0 and priors["x"].splits > 0
    assert (priors["constant"].gain, priors["constant"].splits, priors["empty"].gain) == (0, 0, 0)
