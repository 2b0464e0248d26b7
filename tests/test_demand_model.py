"""The learned forecast on made-up weekly trips."""

import datetime as dt

from tripmarts.operators import demand_model

FIRST = dt.date(2024, 1, 7)
ORIGINS = [FIRST + dt.timedelta(days=7 * w) for w in (6, 7, 8, 9)]


def test_every_week_is_scored_and_none_is_learned_from_before_it_ends(spark):
    rows = [(zone, FIRST + dt.timedelta(days=7 * week + day), day, hour) for week in range(10) for zone in (1, 2)
            for day in (0, 3) for hour in (8, 17) for _ in range(zone + hour % 3 + week % 2)]

    def scored(known):
        fact = spark.createDataFrame(known, "pickup_zone_id int, date_key date, pickup_day_of_week int, pickup_hour int")
        found = demand_model.zone_demand_backtest(spark, fact, ORIGINS[0], ORIGINS[-1], refit_weeks=2,
                                                  options=demand_model.ModelOptions(max_iter=2, max_depth=2))
        return {r["origin"]: r for r in found.collect()}

    everything = scored(rows)
    assert sorted(everything) == ORIGINS
    for i, origin in enumerate(ORIGINS):
        assert everything[origin]["cells"] == 2 * 168
        assert everything[origin]["actual_trips"] == sum(origin <= day < origin + dt.timedelta(days=7) for _, day, _, _ in rows)
        # Eight cells a week, from the fifth week to the one before the latest fit.
        assert everything[origin]["train_rows"] == 8 * (2 if i < 2 else 4)
    past = scored([r for r in rows if r[1] < ORIGINS[0]])
    assert past[ORIGINS[0]]["model_forecast_trips"] == everything[ORIGINS[0]]["model_forecast_trips"] > 0
