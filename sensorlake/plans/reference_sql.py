"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is one SELECT over the input tables registered as views under
their names (``feed_messages``, ``air_csv``, ``earth_csv``, ``water_csv``,
``air_window_store``).  The tests run them with DuckDB and compare the Spark
jobs with their results; they are written for clarity, not for speed.
"""

from __future__ import annotations

from sensorlake.feeds import AIR, EARTH, FEEDS, WATER, FeedSpec

NUMERIC_JSON_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT', 'INTEGER')"

# White space as Python's str.strip() sees it, as an RE2 character class.
WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NUMBER = (r"[+-]?((\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)([eE][+-]?\d+(_\d+)*)?"
          r"|[iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])")
LOGGER_TIME = r"(\d{1,2})/(\d{1,2})/(\d{4}) +(\d{1,2}):(\d{1,2}):(\d{1,2})"


def _decoded(f: FeedSpec, with_position: bool = False) -> str:
    """Rows of one topic decoded: station, time, measures, timestamp (and log position)."""
    measures = ",\n           ".join(
        f"CASE WHEN json_type(j, '$.{m}') IN {NUMERIC_JSON_TYPES} THEN json_extract(j, '$.{m}')::DOUBLE END AS \"{m}\""
        for m in f.measures)
    pos = 'topic, "partition", "offset", "timestamp" AS arrival, value, ' if with_position else ""
    return f"""(
    SELECT {pos}
           CASE WHEN json_type(j, '$.station') = 'VARCHAR' THEN json_extract_string(j, '$.station') END AS station,
           CASE WHEN json_type(j, '$.time') = 'VARCHAR' THEN json_extract_string(j, '$.time') END AS time,
           {measures},
           j IS NULL AS bad_json
    FROM (SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                         THEN decode(value)::JSON END AS j
          FROM feed_messages WHERE topic = '{f.topic}')
)"""


def _with_time(decoded: str) -> str:
    return f"""(
    SELECT *, CASE WHEN regexp_full_match(time, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}')
                   THEN try_strptime(time, '%Y-%m-%dT%H:%M:%S') END AS "timestamp"
    FROM {decoded}
)"""


def decode_sql(f: FeedSpec) -> str:
    cols = ", ".join(["station", "time", *[f'"{m}"' for m in f.measures], '"timestamp"'])
    return f"SELECT {cols} FROM {_with_time(_decoded(f))}"


def window_avg_sql(f: FeedSpec) -> str:
    avgs = ", ".join(f'avg("{m}") AS "{m}"' for m in f.measures)
    return f"""SELECT time_bucket(INTERVAL '5 minutes', "timestamp") AS start_time,
       time_bucket(INTERVAL '5 minutes', "timestamp") + INTERVAL '5 minutes' AS end_time,
       station, {avgs}
FROM {_with_time(_decoded(f))}
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2, station"""


def _unified() -> str:
    cols = ["e.start_time", "e.end_time", "e.station AS earth_station", "a.station AS air_station",
            "w.station AS water_station"]
    for alias, f in (("e", EARTH), ("a", AIR), ("w", WATER)):
        cols += [f'{alias}."{m}" AS "{f.name}_{m}"' for m in f.measures]
    return f"""SELECT {", ".join(cols)}
FROM ({window_avg_sql(EARTH)}) e
JOIN ({window_avg_sql(AIR)}) a ON e.start_time = a.start_time
JOIN ({window_avg_sql(WATER)}) w ON e.start_time = w.start_time"""


def _report(feed: str, by: str, outputs, key_name: str) -> str:
    key = f"{feed}_station" if by == "station" else "CAST(start_time AS DATE)"
    avgs = ", ".join(f'avg("{feed}_{m}") AS "{out}"' for out, m in outputs)
    return f"""SELECT {key} AS "{key_name}", {avgs}
FROM ({_unified()}) u
GROUP BY 1
ORDER BY 1 NULLS LAST"""


def _stripped(c: str) -> str:
    return f"regexp_replace(\"{c}\", '^{WS}+|{WS}+$', '', 'g')"


def _imputed(c: str) -> str:
    s = _stripped(c)
    return f"""CASE WHEN NOT coalesce(regexp_full_match({s}, '{NUMBER}'), false) THEN 0.0
            WHEN lower({s}) IN ('nan', '+nan', '-nan') THEN 'NaN'::DOUBLE
            WHEN lower({s}) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'Infinity'::DOUBLE
            WHEN lower({s}) IN ('-inf', '-infinity') THEN '-Infinity'::DOUBLE
            ELSE coalesce(TRY_CAST(replace({s}, '_', '') AS DOUBLE),
                          CASE WHEN regexp_matches({s}, '[eE]-') THEN 0.0
                               WHEN starts_with({s}, '-') THEN '-Infinity'::DOUBLE
                               ELSE 'Infinity'::DOUBLE END) END"""


def _logger_time(c: str = "Time") -> str:
    return (f"CASE WHEN regexp_full_match(\"{c}\", '{LOGGER_TIME}') "
            f"THEN try_strptime(regexp_replace(\"{c}\", ' +', ' ', 'g'), '%d/%m/%Y %H:%M:%S') END")


def _kept_lines(f: FeedSpec) -> str:
    return f"""(SELECT * FROM (SELECT *, min(line_no) OVER (PARTITION BY source_file) AS first_line FROM {f.name}_csv)
     WHERE line_no <> first_line)"""


def normalize_sql(f: FeedSpec) -> str:
    cells = ", ".join(f'{_imputed(h)} AS "{m}"' for h, m in f.header_to_measure().items())
    return f"""SELECT t AS time, coalesce("Station", '') AS station, {cells}
FROM (SELECT *, {_logger_time()} AS t FROM {_kept_lines(f)})
WHERE t IS NOT NULL"""


def _union(parts) -> str:
    return "\nUNION ALL\n".join(parts)


SKIP_FIRST_RECORD = _union(
    f"SELECT '{f.name}' AS feed, source_file, line_no FROM {_kept_lines(f)}" for f in (AIR, EARTH, WATER))

CSV_TIME_REJECTS = _union(
    f"SELECT '{f.name}' AS feed, source_file, line_no, \"Time\" AS raw_time FROM {_kept_lines(f)} "
    f"WHERE ({_logger_time()}) IS NULL" for f in (AIR, EARTH, WATER))


def _imputation(f: FeedSpec) -> str:
    parts = []
    for h, m in f.header_to_measure().items():
        s = _stripped(h)
        missing = f"(\"{h}\" IS NULL OR {s} IN ('', '---', 'NA', 'None'))"
        number = f"coalesce(regexp_full_match({s}, '{NUMBER}'), false)"
        parts.append(f"""SELECT '{f.name}' AS feed, '{m}' AS measure, count(*) AS n_cells,
       count(*) FILTER (WHERE {missing}) AS n_missing,
       count(*) FILTER (WHERE NOT {missing} AND NOT {number}) AS n_unparsable
FROM {_kept_lines(f)} WHERE ({_logger_time()}) IS NOT NULL""")
    return _union(parts)


IMPUTATION_COUNTS = _union(_imputation(f) for f in (AIR, EARTH, WATER))


def _repeated(f: FeedSpec) -> str:
    cols = [f.time_header, f.station_header, *f.table_headers, "Logger_Note", "source_file"]
    group = ", ".join(f'"{c}"' for c in cols)
    return f"""SELECT '{f.name}' AS feed, source_file, min(line_no) AS first_line, count(*) AS copies
FROM {f.name}_csv GROUP BY {group} HAVING count(*) >= 2"""


CSV_REPEATED_RECORDS = _union(_repeated(f) for f in (AIR, EARTH, WATER))

TOPIC_OFFSET_RANGES = """SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS records, min("timestamp") AS min_arrival, max("timestamp") AS max_arrival
FROM feed_messages GROUP BY topic, "partition\""""

DUPLICATE_MESSAGES = """SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       decode(key) AS station, count(*) AS copies, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM feed_messages GROUP BY topic, "partition", key, value HAVING count(*) >= 2"""


def _all_decoded() -> str:
    return _union(f"SELECT topic, \"partition\", \"offset\", arrival, value, station, bad_json, \"timestamp\" "
                  f"FROM {_with_time(_decoded(f, True))}" for f in FEEDS)


MESSAGE_QUARANTINE = f"""SELECT topic, "partition", "offset",
       CASE WHEN bad_json THEN 'bad_json' ELSE 'bad_time' END AS reason, value
FROM ({_all_decoded()}) WHERE bad_json OR "timestamp" IS NULL"""

LATE_READINGS_BY_STATION = f"""SELECT topic, station, count(*) AS readings,
       count(*) FILTER (WHERE lag_us > 600000000) AS late,
       count(*) FILTER (WHERE lag_us < -60000000) AS future,
       CAST(floor(max(lag_us) / 1000000.0) AS BIGINT) AS max_lateness_seconds
FROM (SELECT topic, station, epoch_us(arrival) - epoch_us("timestamp") AS lag_us
      FROM ({_all_decoded()}) WHERE "timestamp" IS NOT NULL)
GROUP BY topic, station"""

STATION_DAILY_COVERAGE = f"""SELECT topic, station, CAST("timestamp" AS DATE) AS day, count(*) AS readings,
       count(DISTINCT time_bucket(INTERVAL '5 minutes', "timestamp")) AS windows,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM ({_all_decoded()}) WHERE "timestamp" IS NOT NULL
GROUP BY topic, station, CAST("timestamp" AS DATE)"""

WINDOW_FEED_STATION_COUNTS = f"""SELECT start_time, count(e) AS earth_stations, count(a) AS air_stations,
       count(w) AS water_stations, count(e) * count(a) * count(w) AS unified_rows
FROM (SELECT start_time, 1 AS e, NULL AS a, NULL AS w FROM ({window_avg_sql(EARTH)})
      UNION ALL SELECT start_time, NULL, 1, NULL FROM ({window_avg_sql(AIR)})
      UNION ALL SELECT start_time, NULL, NULL, 1 FROM ({window_avg_sql(WATER)}))
GROUP BY start_time"""

UNIFIED_ROWS_PER_DAY = f"""SELECT CAST(start_time AS DATE) AS day, count(*) AS windows,
       count(*) FILTER (WHERE unified_rows > 0) AS windows_all_feeds, sum(unified_rows)::BIGINT AS unified_rows
FROM ({WINDOW_FEED_STATION_COUNTS}) GROUP BY 1"""

JOIN_EARTH_AIR = f"""SELECT e.start_time, e.end_time, e.station AS earth_station, a.station AS air_station
FROM ({window_avg_sql(EARTH)}) e JOIN ({window_avg_sql(AIR)}) a ON e.start_time = a.start_time"""

DEDUP_AIR_WINDOW_STORE = "SELECT DISTINCT * FROM air_window_store"

MERGE_AIR_WINDOW_STORE = f"""WITH fresh AS ({window_avg_sql(AIR)})
SELECT DISTINCT * FROM (
  SELECT * FROM fresh
  UNION ALL
  SELECT s.* FROM air_window_store s
  WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.start_time = s.start_time AND f.station = s.station))"""

# Output names and source measures of the dashboard profiles (same as the report specs).
_AIR_SET = (("avg_temp", "temperature"), ("avg_moisture", "moisture"), ("avg_light", "light"),
            ("avg_rainfall", "rainfall"), ("avg_winddirection", "windDirection"), ("avg_PM2.5", "pm2dot5"),
            ("avg_pm10", "pm10"), ("avg_co", "CO"), ("avg_nox", "NOx"), ("avg_so2", "SO2"))
_WATER_SET = (("avg_temp", "temperature"), ("avg_moisture", "salinity"), ("avg_ph", "pH"))
_EARTH_SET = (("avg_temp", "temperature"), ("avg_moisture", "moisture"), ("avg_ph", "pH"))

def _correlations() -> str:
    names = [f"{f.name}_{m}" for f in FEEDS for m in f.measures]

    def pair(a: str, b: str) -> str:
        both = f'isfinite("{a}") AND isfinite("{b}")'
        varies = " AND ".join(f'max("{c}") - min("{c}") > 1e-12 * greatest(abs(max("{c}")), abs(min("{c}")))' for c in (a, b))
        return f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n,
            CASE WHEN count(*) >= 2 AND {varies} THEN corr("{a}", "{b}") END AS corr FROM u WHERE {both}"""

    return f"WITH u AS MATERIALIZED ({_unified()})\n" + "\nUNION ALL ".join(pair(a, b) for i, a in enumerate(names) for b in names[i + 1:])


def _filled_series(f: FeedSpec) -> str:
    """Every start of the grid, then each measure from the nearest finite means on both sides."""
    def measure(m: str) -> str:
        known = f"""CASE WHEN isfinite("{m}") AND t = start_time THEN {{'t': t, 'v': "{m}"}} END"""
        return f"""
    SELECT '{f.topic}' AS topic, station, t AS start_time, '{m}' AS measure,
           CASE WHEN own IS NOT NULL THEN own.v
                WHEN epoch(b.t) - epoch(a.t) < 86400 THEN a.v + (b.v - a.v) * (epoch(t) - epoch(a.t)) / (epoch(b.t) - epoch(a.t)) END AS value,
           own IS NULL AS imputed
    FROM (SELECT station, t, {known} AS own,
                 last_value({known} IGNORE NULLS) OVER (PARTITION BY station ORDER BY t ROWS UNBOUNDED PRECEDING) AS a,
                 first_value({known} IGNORE NULLS) OVER (PARTITION BY station ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
          FROM {f.name}_grid)"""

    return "\nUNION ALL ".join(measure(m) for m in f.measures)


def _grid(f: FeedSpec) -> str:
    return f"""{f.name}_grid AS MATERIALIZED (
    SELECT *, unnest(CASE WHEN next - start_time < INTERVAL 24 HOUR
                          THEN generate_series(start_time, next - INTERVAL 5 MINUTE, INTERVAL 5 MINUTE) ELSE [start_time] END) AS t
    FROM (SELECT *, lead(start_time) OVER (PARTITION BY station ORDER BY start_time) AS next FROM ({window_avg_sql(f)})))"""


IMPUTE_WINDOW_SERIES = "WITH " + ", ".join(map(_grid, FEEDS)) + "\nUNION ALL ".join(map(_filled_series, FEEDS))


def _finite_means(f: FeedSpec) -> str:
    names = ", ".join(f'"{m}"' for m in f.measures)
    return f"""
    SELECT '{f.topic}' AS topic, station, start_time, measure, v
    FROM (UNPIVOT ({window_avg_sql(f)}) ON {names} INTO NAME measure VALUE v) WHERE station <> '' AND isfinite(v)"""


SENSOR_OFFSETS_BY_DAY = f"""
WITH means AS ({" UNION ALL ".join(map(_finite_means, FEEDS))}),
deviations AS (
    SELECT *, v - median(v) OVER others AS deviation FROM means
    WINDOW others AS (PARTITION BY topic, start_time, measure) QUALIFY count(*) OVER others >= 3),
offsets AS (
    SELECT topic, station, CAST(start_time AS DATE) AS day, measure, count(*) AS windows, median(deviation) AS middle
    FROM deviations GROUP BY ALL)
SELECT topic, station, day, measure, windows, round(middle, 9) AS "offset",
       round(median(abs(middle)) OVER (PARTITION BY topic, day, measure), 9) AS typical
FROM offsets"""

REFERENCE_SQL: dict[str, str] = {
    "sensor_offsets_by_day": SENSOR_OFFSETS_BY_DAY,
    "unified_measure_correlations": _correlations(),
    "impute_window_series": IMPUTE_WINDOW_SERIES,
    "decode_air_messages": decode_sql(AIR),
    "decode_earth_messages": decode_sql(EARTH),
    "decode_water_messages": decode_sql(WATER),
    "message_quarantine": MESSAGE_QUARANTINE,
    "duplicate_messages": DUPLICATE_MESSAGES,
    "late_readings_by_station": LATE_READINGS_BY_STATION,
    "topic_offset_ranges": TOPIC_OFFSET_RANGES,
    "station_daily_coverage": STATION_DAILY_COVERAGE,
    "air_window_avg": window_avg_sql(AIR),
    "earth_window_avg": window_avg_sql(EARTH),
    "water_window_avg": window_avg_sql(WATER),
    "join_earth_air": JOIN_EARTH_AIR,
    "unified_table": _unified(),
    "window_feed_station_counts": WINDOW_FEED_STATION_COUNTS,
    "unified_rows_per_day": UNIFIED_ROWS_PER_DAY,
    "air_by_station": _report("air", "station", _AIR_SET, "air_station"),
    "water_by_station": _report("water", "station", _WATER_SET, "water_station"),
    "earth_by_station": _report("earth", "station", _EARTH_SET, "earth_station"),
    "air_by_day": _report("air", "day", _AIR_SET, "day_start"),
    "water_by_day": _report("water", "day", _WATER_SET, "day_start"),
    "earth_by_day": _report("earth", "day", _EARTH_SET, "day_start"),
    "trend_air_temperature": _report("air", "day", (("avg", "temperature"),), "date"),
    "trend_air_moisture": _report("air", "day", (("avg", "moisture"),), "date"),
    "trend_air_light": _report("air", "day", (("avg", "light"),), "date"),
    "trend_air_wind_direction": _report("air", "day", (("avg", "windDirection"),), "date"),
    "trend_air_pm2dot5": _report("air", "day", (("avg", "pm2dot5"),), "date"),
    "trend_air_pm10": _report("air", "day", (("avg", "pm10"),), "date"),
    "trend_air_co": _report("air", "day", (("avg", "CO"),), "date"),
    "dedup_air_window_store": DEDUP_AIR_WINDOW_STORE,
    "merge_air_window_store": MERGE_AIR_WINDOW_STORE,
}
