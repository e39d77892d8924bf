"""sensorlake: Spark jobs for environmental sensor feeds.

Three feeds of field-station readings (air, earth/soil and water) arrive as logger
CSV archives and as a keyed JSON message log.  The package cleans them, averages
each feed per station over event-time windows, aligns the feeds in one unified
table, keeps the Earth/Air/Water/UnifiedData tables current in batch or with
Structured Streaming, and reports station profiles, daily profiles and trends.

Every job is a DataFrame plan; no step pulls data through the Spark driver.
"""

from sensorlake.feeds import AIR, EARTH, FEEDS, WATER, FeedSpec, feed

__all__ = ["AIR", "EARTH", "WATER", "FEEDS", "FeedSpec", "feed"]
