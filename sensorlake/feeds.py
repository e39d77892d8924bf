"""Feed descriptions.

A feed is described once, as data: its topic name, the logger CSV header of
each measure and the field name the measure carries in messages and tables.
Schemas, select lists and aggregate lists everywhere else are derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FeedSpec:
    """One sensor feed.

    ``headers`` are the logger CSV column names, in file order, and ``measures``
    the matching message field names.  Column names in the stored logger tables
    replace characters Spark cannot hold in a column name (``PM2.5`` becomes
    ``PM2_5``); ``table_headers`` gives those.
    """

    name: str
    headers: tuple[str, ...]
    measures: tuple[str, ...]
    station_header: str = "Station"
    time_header: str = "Time"

    @property
    def topic(self) -> str:
        return self.name

    @property
    def table_headers(self) -> tuple[str, ...]:
        return tuple(h.replace(".", "_") for h in self.headers)

    def header_to_measure(self) -> dict[str, str]:
        return dict(zip(self.table_headers, self.measures))

    def payload_schema(self) -> T.StructType:
        """Schema of a decoded message value: station, time, then the measures."""
        fields = [T.StructField("station", T.StringType()), T.StructField("time", T.StringType())]
        fields += [T.StructField(m, T.DoubleType()) for m in self.measures]
        return T.StructType(fields)

    def window_columns(self) -> list[str]:
        """Columns of a stored window table (Earth, Air or Water)."""
        return ["start_time", "end_time", "station", *self.measures]

    def unified_columns(self) -> list[str]:
        """This feed's measure columns in the unified table."""
        return [f"{self.name}_{m}" for m in self.measures]


# Logger CSV headers and message field names of the three feeds, in file order.
AIR = FeedSpec(
    "air",
    headers=("Temperature", "Moisture", "Light", "Total_Rainfall", "Rainfall", "Wind_Direction",
             "PM2.5", "PM10", "CO", "NOx", "SO2"),
    measures=("temperature", "moisture", "light", "totalRainfall", "rainfall", "windDirection",
              "pm2dot5", "pm10", "CO", "NOx", "SO2"),
)
EARTH = FeedSpec(
    "earth",
    headers=("Moisture", "Temperature", "pH", "Water_Root", "Water_Leaf", "Water_Level", "Voltage"),
    measures=("moisture", "temperature", "pH", "waterRoot", "waterLeaf", "waterLevel", "voltage"),
)
WATER = FeedSpec(
    "water",
    headers=("pH", "DO", "Temperature", "Salinity"),
    measures=("pH", "DO", "temperature", "salinity"),
)

# Join order of the unified table: earth first, then air, then water.
FEEDS: tuple[FeedSpec, ...] = (EARTH, AIR, WATER)

# Window size and watermark delay of the sensor job.
WINDOW = "5 minutes"
WINDOW_SECONDS = 300
WATERMARK_DELAY = "10 minutes"


def feed(name: str) -> FeedSpec:
    for f in FEEDS:
        if f.name == name:
            return f
    raise KeyError(f"unknown feed {name!r}; expected one of {[f.name for f in FEEDS]}")


def union_measures(feeds=FEEDS) -> list[str]:
    """Distinct measure names over several feeds, first occurrence order."""
    out: list[str] = []
    for f in feeds:
        for m in f.measures:
            if m not in out:
                out.append(m)
    return out


def unified_columns() -> list[str]:
    """Columns of the unified table, in order."""
    return (["start_time", "end_time"] + [f"{f.name}_station" for f in FEEDS]
            + [c for f in FEEDS for c in f.unified_columns()])
