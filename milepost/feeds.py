"""The five telemetry feeds: their columns, message field names and expected values.

Every 30 to 60 seconds a device on a trip sends one record to each feed. Each such event, keyed by
``(device_id, ts)``, is called a *tick* throughout the library.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The timestamp comes first because Spark's sort prefix is the first eight bytes of the first
# key column, and device ids tend to share that prefix.
EVENT_KEY = ("ts", "device_id")

# How far a record may lag the latest event time in its stream before it counts as late.
WATERMARK_SECONDS = 120


@dataclass(frozen=True)
class Field:
    """A table column, its message field name and its valid values.

    ``bulky`` marks text that can be kilobytes long; jobs that only compare it shuffle its digest.
    """

    column: str
    wire_name: str
    data_type: DataType = StringType()
    allowed: tuple[str, ...] | None = None
    bounds: tuple[float, float] | None = None
    bulky: bool = False


@dataclass(frozen=True)
class Feed:
    """A telemetry record type. ``name`` is both its table name and its default topic."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.column, field.data_type) for field in self.fields]
        )

    def field(self, column: str) -> Field:
        return self.fields[self.columns.index(column)]


ID = Field("id", "id")
DEVICE_ID = Field("device_id", "deviceId")
TS = Field("ts", "timestamp", TimestampType())
LOCATION = Field("location", "location")
SPEED = Field("speed", "speed", DoubleType(), bounds=(10, 40))
DIRECTION = Field("direction", "direction")

VEHICLE = Feed(
    "vehicle_data",
    (
        ID,
        DEVICE_ID,
        TS,
        LOCATION,
        SPEED,
        DIRECTION,
        Field("make", "make"),
        Field("model", "model"),
        Field("model_year", "year", IntegerType()),
        Field("fuel_type", "fuelType"),
    ),
)

GPS = Feed(
    "gps_data",
    (ID, DEVICE_ID, TS, SPEED, DIRECTION, Field("vehicle_type", "vehicleType")),
)

TRAFFIC = Feed(
    "traffic_data",
    (
        ID,
        DEVICE_ID,
        TS,
        Field("camera_id", "cameraId"),
        LOCATION,
        Field("snapshot", "snapshot", bulky=True),
    ),
)

# Allowed values of the categorical fields.
WEATHER_CONDITIONS = ("Sunny", "Rainy", "Cloudy", "Snowy")
INCIDENT_TYPES = ("Accident", "RoadBlock", "Fire", "None")
INCIDENT_STATUSES = ("Active", "Resolved")
SEVERITIES = ("Low", "Medium", "High")

# Sensor ranges are in degrees Celsius, percent, millimetres, km/h and index points.
# Humidity is fractional; an integer column would turn nearly every value into null.
WEATHER = Feed(
    "weather_data",
    (
        ID,
        DEVICE_ID,
        TS,
        LOCATION,
        Field("temperature", "temperature", DoubleType(), bounds=(-4, 26)),
        Field("humidity", "humidity", DoubleType(), bounds=(0, 100)),
        Field("weather_condition", "weatherCondition", allowed=WEATHER_CONDITIONS),
        Field("precipitation", "precipitation", DoubleType(), bounds=(0, 25)),
        Field("wind_speed", "windSpeed", DoubleType(), bounds=(0, 20)),
        Field("air_quality_index", "airQualityIndex", DoubleType(), bounds=(0, 500)),
    ),
)

EMERGENCY = Feed(
    "emergency_data",
    (
        ID,
        DEVICE_ID,
        Field("incident_id", "incidentId"),
        Field("incident_type", "incidentType", allowed=INCIDENT_TYPES),
        TS,
        LOCATION,
        Field("incident_status", "incidentStatus", allowed=INCIDENT_STATUSES),
        Field("severity", "severity", allowed=SEVERITIES),
        Field("description", "description", bulky=True),
    ),
)

FEEDS = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
DEFAULT_TOPICS = {feed: feed.name for feed in FEEDS}
