"""Weather API responses: parse JSON payloads into flat observation rows.

A success payload is a JSON object holding a ``current`` object; anything else (an error
object, ``success: false``, unparseable text) is an error payload, set aside with its
request id rather than dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Only the fields we keep are parsed; everything else in the payload is skipped.
PAYLOAD_SCHEMA = ("location struct<name: string, localtime: string, utc_offset: string>, "
                  "current struct<temperature: double, weather_descriptions: array<string>, "
                  "wind_speed: double>")

OBSERVATION_COLS = ["city", "temperature", "weather_descriptions", "wind_speed", "time",
                    "utc_offset"]


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add the parsed payload ``_p`` and the ``is_success`` flag."""
    return (payloads.withColumn("_p", F.from_json("payload", PAYLOAD_SCHEMA))
            .withColumn("is_success", F.col("_p.current").isNotNull()))


def observation_fields() -> list:
    """The flat columns; a local time that does not exist is NULL."""
    local = F.col("_p.location.localtime")
    well_formed = local.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$")
    return [F.col("_p.location.name").alias("city"),
            F.col("_p.current.temperature").alias("temperature"),
            F.get(F.col("_p.current.weather_descriptions"), 0).alias("weather_descriptions"),
            F.col("_p.current.wind_speed").alias("wind_speed"),
            F.when(well_formed, F.try_to_timestamp(local, F.lit("yyyy-MM-dd HH:mm")).cast("timestamp_ntz")).alias("time"),
            F.col("_p.location.utc_offset").alias("utc_offset")]


def flatten_payloads(payloads: DataFrame, keep: list[str] = ("request_id",)) -> DataFrame:
    """Success payloads as observation rows, one per input row (repeats included)."""
    parsed = parse_payloads(payloads)
    return parsed.where("is_success").select(*keep, *observation_fields())


def quarantine(payloads: DataFrame) -> DataFrame:
    """Error payloads with their request id, arrival time and raw text."""
    return (parse_payloads(payloads).where(~F.col("is_success"))
            .select("request_id", "received_at", "payload"))


def flatten_observations(payloads: DataFrame) -> DataFrame:
    """One observation per distinct request id with a success payload.

    Repeated deliveries share a request id and are identical. Payloads are parsed where
    they are read and only the small flat rows are shuffled for the duplicate drop, a
    hash aggregate with a map-side partial step.
    """
    return flatten_payloads(payloads).dropDuplicates(["request_id"])
