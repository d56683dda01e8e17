"""The seat demand model must beat predicting the training mean on held-out flights."""

import os

from skyroster import jobs


def test_forecast_beats_mean_on_held_out_flights(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = jobs.seat_demand_forecast(spark, folder)
    assert scored.filter("held_out").count() > 100
    assert scored.filter("predicted_seats < 0").count() == 0
    error = jobs.seat_demand_model_error(spark, folder).first()
    assert error.held_out_flights > 100
    assert error.model_mae < error.mean_mae
