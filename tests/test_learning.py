"""Learned models: held-out quality against trivial baselines."""

import pytest

from shopstar.plans import learning
from shopstar.plans.warehouse import Warehouse
from shopstar.sources.tables import RawExports
from tests.conftest import sf_dir


def test_product_types_learnt_from_names_beat_the_majority_guess(spark):
    wh = Warehouse(RawExports(spark, sf_dir("sf0.01")))
    scores = learning.evaluate_product_type_model(wh)
    assert scores["accuracy"] >= scores["majority_accuracy"]


def test_learning_queries_score_their_targets(spark):
    folder = sf_dir("sf0.01")
    delays = learning.delay_prediction(spark, folder)
    assert delays.where("predicted_delay_days < 0").count() == 0
    filled = learning.product_type_from_name(spark, folder)
    assert filled.count() > 0 and filled.where("predicted_type IS NULL").count() == 0
    forecast = learning.weekly_demand_forecast(spark, folder)
    assert forecast.where("forecast_units < 0").count() == 0
    propensity = learning.availed_propensity(spark, folder)
    assert propensity.where("availed_probability < 0 OR availed_probability > 1").count() == 0


def test_models_are_fitted_on_stored_features(spark, monkeypatch):
    wh = Warehouse(RawExports(spark, sf_dir("sf0.001")))
    fitted = [*learning.delay_training_set(wh)]

    class Recorder:
        def fit(self, rows):
            fitted.append(rows)
            raise InterruptedError

    monkeypatch.setattr(learning, "availed_pipeline", Recorder)
    with pytest.raises(InterruptedError):
        learning.availed_propensity(spark, sf_dir("sf0.001"))
    assert len(fitted) == 3
    assert not [rows for rows in fitted if "Join" in rows._jdf.queryExecution().optimizedPlan().toString()]
