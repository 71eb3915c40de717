"""Expected-result SQL (DuckDB dialect) for the weather jobs, over weather_payloads."""

FLATTEN_OBSERVATIONS_SQL = """
SELECT DISTINCT request_id,
       json_extract_string(payload, '$.location.name') AS city,
       TRY_CAST(json_extract(payload, '$.current.temperature') AS DOUBLE) AS temperature,
       json_extract_string(payload, '$.current.weather_descriptions[0]') AS weather_descriptions,
       TRY_CAST(json_extract(payload, '$.current.wind_speed') AS DOUBLE) AS wind_speed,
       strptime(json_extract_string(payload, '$.location.localtime'), '%Y-%m-%d %H:%M') AS time,
       json_extract_string(payload, '$.location.utc_offset') AS utc_offset
FROM weather_payloads
WHERE json_type(payload, '$.current') = 'OBJECT'
"""

WEATHER_MOVING_AVERAGE_SQL = f"""
WITH o AS ({FLATTEN_OBSERVATIONS_SQL}),
d AS (SELECT city, CAST(time AS DATE) AS day, avg(temperature) AS daily_avg
      FROM o WHERE temperature IS NOT NULL AND time IS NOT NULL GROUP BY ALL)
SELECT city, day, daily_avg,
       avg(daily_avg) OVER (PARTITION BY city ORDER BY day
                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM d
"""

QUARANTINED_PAYLOADS_SQL = """
SELECT request_id, received_at, payload FROM weather_payloads
WHERE json_type(payload, '$.current') IS DISTINCT FROM 'OBJECT'
"""
