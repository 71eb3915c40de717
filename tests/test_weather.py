import datetime as dt

from pyspark.sql import functions as F

from stockroom.plans import weather, weather_sql
from stockroom.sources.weather import flatten_observations, quarantine
from tests.helpers import assert_same, duck, rows_of


def test_flatten_matches_expected_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same(weather.run_flatten_observations(spark, d), duck(d),
                    weather_sql.FLATTEN_OBSERVATIONS_SQL)


def test_daily_moving_average_matches_expected_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same(weather.run_weather_moving_average(spark, d), duck(d),
                    weather_sql.WEATHER_MOVING_AVERAGE_SQL)


# A made-up payload in the shape the API returns, plus an error object and broken text.
MOCK = ('{"request": {"type": "City", "query": "Tokyo, Japan"}, "location": {"name": "Tokyo", '
        '"localtime": "2025-08-03 17:07", "utc_offset": "9.0"}, "current": {"temperature": 35, '
        '"weather_descriptions": ["Partly cloudy"], "wind_speed": 21}}')
ERROR = '{"success": false, "error": {"code": 104, "type": "usage_limit_reached", "info": "x"}}'
EMPTY = ('{"location": {"name": "Å", "localtime": "2025-08-03 01:00", "utc_offset": "-3.5"}, '
         '"current": {"weather_descriptions": [], "wind_speed": null}}')


def payloads(spark):
    t = dt.datetime(2025, 8, 3, 8, 7)
    return spark.createDataFrame(
        [("r1", t, MOCK), ("r1", t, MOCK), ("r2", t, ERROR), ("r3", t, EMPTY), ("r4", t, "{")],
        "request_id string, received_at timestamp_ntz, payload string")


def test_flatten_edge_cases(spark):
    got = {r["request_id"]: r for r in flatten_observations(payloads(spark)).collect()}
    assert set(got) == {"r1", "r3"}
    r1 = got["r1"]
    assert (r1.city, r1.temperature, r1.weather_descriptions, r1.wind_speed, r1.utc_offset) == \
        ("Tokyo", 35.0, "Partly cloudy", 21.0, "9.0")
    assert r1.time == dt.datetime(2025, 8, 3, 17, 7)
    r3 = got["r3"]
    assert (r3.city, r3.temperature, r3.weather_descriptions, r3.wind_speed) == ("Å", None, None, None)
    assert sorted(r.request_id for r in quarantine(payloads(spark)).collect()) == ["r2", "r4"]


def test_append_continues_ids_and_keeps_repeats(spark, tmp_path):
    root = str(tmp_path / "obs")
    p = payloads(spark)
    now = dt.datetime(2026, 1, 5, 12, 0)
    assert weather.append_observations(spark, p, root, str(tmp_path / "q"), now, "a") == 3
    assert weather.append_observations(spark, p, root, str(tmp_path / "q"), now, "b") == 3
    assert weather.append_observations(spark, p, root, str(tmp_path / "q"), now, "b") == 0
    table = weather.read_observation_table(spark, root)
    assert sorted(r.id for r in table.collect()) == [1, 2, 3, 4, 5, 6]
    assert rows_of(table.select("city").where("id in (1, 2)")) == [("Tokyo",), ("Tokyo",)]


def test_impossible_local_time_is_null_and_error_runs_keep_their_quarantine(spark, tmp_path):
    def payload(rid, text):  # made-up responses
        return spark.createDataFrame([(rid, text)], "request_id string, payload string").withColumn(
            "received_at", F.lit("2025-01-01").cast("timestamp_ntz"))

    odd_time = payload("r", '{"location":{"name":"x","localtime":"2025-02-30 10:00"},"current":{"temperature":1}}')
    assert flatten_observations(odd_time).first()["time"] is None
    now = dt.datetime(2025, 1, 2)
    for run in ("1", "2"):
        assert weather.append_observations(spark, payload(f"e{run}", '{"success":false}'), str(tmp_path / "t"),
                                           str(tmp_path / "q"), now, run) == 0
    kept = spark.read.parquet(str(tmp_path / "q")).select("request_id").collect()
    assert {r.request_id for r in kept} == {"e1", "e2"}
