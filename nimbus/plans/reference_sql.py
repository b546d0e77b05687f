"""Reference SQL for the batch jobs, written for DuckDB.

Each constant states, as plain SQL over the input tables (registered as
views under their table names), what one job returns.  The tests run these
statements in DuckDB and compare the answers with the Spark jobs.  They are
deliberately naive (cross joins for nearest neighbours, window ranks over
whole tables): they are specifications, not the way the jobs run.

The XML rule for stored geocoder replies is approximated with regular
expressions here (DuckDB has no XML reader): a reply counts when it is a
complete ``<geonames>...</geonames>`` document, and the country is the first
``countryName`` of the first ``geoname`` with the five predefined entities
decoded.
"""

from __future__ import annotations

# Exact text of a valid time, and of a decimal number.
_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]"
_DEC_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _parsed(src: str, p: str) -> str:
    """CTEs ``{p}hdr``, ``{p}cls`` and ``{p}cells`` over line table ``src``."""
    return f"""
{p}hdr AS (
  SELECT file, max(line) AS header, string_split(max(line), ',') AS names
  FROM {src} WHERE line_no = 1 GROUP BY file),
{p}cls AS (
  SELECT l.file, l.line_no, l.line, string_split(l.line, ',') AS fields, h.names,
         len(h.names) AS n_fields, l.line = h.header AS is_header,
         CASE WHEN regexp_full_match(string_split(l.line, ',')[1], '{_TIME_RE}')
              THEN try_strptime(string_split(l.line, ',')[1], '%Y-%m-%d %H:%M:%S') END AS ts_utc
  FROM {src} l JOIN {p}hdr h USING (file)),
{p}cells AS (
  SELECT file, line_no, CAST(i AS INTEGER) AS pos, names[i + 1] AS station, ts_utc,
         fields[i + 1] AS value
  FROM (SELECT *, unnest(range(1, n_fields)) AS i FROM {p}cls
        WHERE NOT is_header AND ts_utc IS NOT NULL)
  WHERE i < len(fields) AND fields[i + 1] <> '')"""


_DESC = _parsed("description_lines", "d_")
_TEMP = _parsed("temperature_lines", "t_") + f""",
t_num AS (
  SELECT *, CASE WHEN regexp_full_match(value, '{_DEC_RE}') THEN CAST(value AS DOUBLE) END AS kelvin
  FROM t_cells)"""
_BOTH = "lines AS (SELECT * FROM description_lines UNION ALL SELECT * FROM temperature_lines)," + _parsed("lines", "b_")

_COORDS = rf"""
attr AS (
  SELECT city, row_no,
         CASE WHEN regexp_full_match(latitude, '\s*{_DEC_RE}\s*') THEN CAST(trim(latitude) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(longitude, '\s*{_DEC_RE}\s*') THEN CAST(trim(longitude) AS DOUBLE) END AS lon
  FROM city_attributes
  WHERE NOT coalesce(city = 'City' AND latitude = 'Latitude' AND longitude = 'Longitude', false)),
coords AS (
  SELECT city AS station, max_by(lat, row_no) AS lat, max_by(lon, row_no) AS lon, max(row_no) AS row_no
  FROM attr WHERE city IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY city),
zd AS (
  SELECT c.station, a.tz, a.ord,
         sqrt((c.lat - a.lat) * (c.lat - a.lat) + (c.lon - a.lon) * (c.lon - a.lon)) AS distance
  FROM coords c CROSS JOIN zone_anchors a),
zones AS (
  SELECT station, tz, ord, distance FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY distance, ord) AS rn FROM zd)
  WHERE rn = 1)"""

_PLACES = """
pd AS (
  SELECT c.station, p.place_id, p.country,
         2 * 6371.0 * asin(sqrt(least(greatest(
           pow(sin((radians(p.lat) - radians(c.lat)) / 2), 2)
           + cos(radians(c.lat)) * cos(radians(p.lat))
             * pow(sin((radians(p.lon) - radians(c.lon)) / 2), 2), 0.0), 1.0))) AS distance_km
  FROM coords c CROSS JOIN places p WHERE p.country IS NOT NULL),
nearest AS (
  SELECT station, place_id, country, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY distance_km, place_id) AS rn FROM pd)
  WHERE rn = 1),
countries AS (
  SELECT c.station, coalesce(k.country, n.country) AS country,
         CASE WHEN k.city IS NOT NULL THEN 'known' ELSE 'place' END AS source
  FROM coords c LEFT JOIN known_countries k ON k.city = c.station
  LEFT JOIN nearest n ON n.station = c.station)"""

_LOC_DESC = f"""
loc AS (
  SELECT c.file, c.line_no, c.pos, c.station, z.tz, c.ts_utc,
         timezone(z.tz, timezone('UTC', c.ts_utc)) AS ts_local, c.value
  FROM d_cells c JOIN zones z USING (station)),
locd AS (
  SELECT *, CAST(year(ts_local) AS INTEGER) AS year, CAST(month(ts_local) AS INTEGER) AS month,
         CAST(day(ts_local) AS INTEGER) AS day, CAST(hour(ts_local) AS INTEGER) AS hour
  FROM loc)"""

_LOC_TEMP = f"""
loct0 AS (
  SELECT c.file, c.line_no, c.pos, c.station, z.tz, c.ts_utc,
         timezone(z.tz, timezone('UTC', c.ts_utc)) AS ts_local, c.kelvin
  FROM t_num c JOIN zones z USING (station) WHERE c.kelvin IS NOT NULL),
loct AS (
  SELECT *, CAST(year(ts_local) AS INTEGER) AS year, CAST(month(ts_local) AS INTEGER) AS month,
         CAST(day(ts_local) AS INTEGER) AS day, CAST(hour(ts_local) AS INTEGER) AS hour
  FROM loct0)"""

_KEPT = """
kept AS (
  SELECT *, CASE WHEN month IN (6, 7, 8, 9) THEN 'summer' ELSE 'winter' END AS season
  FROM loct
  WHERE year IN (2016, 2017) AND hour BETWEEN 12 AND 15 AND kelvin BETWEEN 173.15 AND 373.15
    AND month IN (1, 2, 3, 4, 6, 7, 8, 9)),
means AS (
  SELECT station, year,
         avg(kelvin) FILTER (WHERE season = 'summer') AS summer_mean,
         count(*) FILTER (WHERE season = 'summer') AS summer_n,
         avg(kelvin) FILTER (WHERE season = 'winter') AS winter_mean,
         count(*) FILTER (WHERE season = 'winter') AS winter_n,
         avg(kelvin) FILTER (WHERE season = 'summer') - avg(kelvin) FILTER (WHERE season = 'winter') AS diff
  FROM kept GROUP BY station, year)"""

_DAYS = """
days AS (
  SELECT station, year, month, day, count(*) AS clear_hours FROM locd
  WHERE value = 'sky is clear' GROUP BY station, year, month, day HAVING count(*) >= 18),
months AS (
  SELECT station, year, month, count(*) AS clear_days FROM days
  GROUP BY station, year, month HAVING count(*) >= 15),
spring AS (
  SELECT station, year FROM months WHERE month IN (3, 4, 5)
  GROUP BY station, year HAVING count(*) = 3)"""

_REPLY = r"""
reply AS (
  SELECT city, CASE WHEN regexp_full_match(body, '(?s)\s*(<\?xml[^>]*\?>\s*)?<geonames>.*</geonames>\s*')
    THEN nullif(replace(replace(replace(replace(replace(
           regexp_extract(regexp_extract(body, '(?s)<geoname>(.*?)</geoname>', 1),
                          '(?s)<countryName>(.*?)</countryName>', 1),
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') END AS country
  FROM geocoder_replies)"""

_RANKING = _TEMP + "," + _COORDS + "," + _LOC_TEMP + "," + _KEPT + "," + _REPLY + """,
t_dup AS (
  SELECT count(*) > 0 AS has_dup FROM (
    SELECT file, station FROM (SELECT file, unnest(names[2:]) AS station FROM t_hdr)
    GROUP BY file, station HAVING count(*) >= 2)),
rc AS (
  SELECT m.station, CASE WHEN (SELECT has_dup FROM t_dup) THEN r.country
                         ELSE coalesce(k.country, r.country) END AS country
  FROM (SELECT DISTINCT station FROM means) m
  LEFT JOIN known_countries k ON k.city = m.station
  LEFT JOIN reply r ON r.city = m.station),
ranked AS (
  SELECT rc.country, m.year, CAST(row_number() OVER (
           PARTITION BY rc.country, m.year ORDER BY m.diff DESC, m.station) AS INTEGER) AS rank,
         m.station, m.diff
  FROM means m JOIN rc USING (station)
  WHERE rc.country IS NOT NULL AND m.diff IS NOT NULL)"""


def _q(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip() + "\n"


# --- ingestion -----------------------------------------------------------

FILE_HEADER_NAMES_SQL = _q(_BOTH, """
SELECT file, CAST(i AS INTEGER) AS pos, names[i + 1] AS station
FROM (SELECT file, names, unnest(range(1, len(names))) AS i FROM b_hdr)""")

REPEATED_HEADER_NAMES_SQL = _q(_BOTH, """
SELECT file, station, count(*) AS occurrences
FROM (SELECT file, unnest(names[2:]) AS station FROM b_hdr)
GROUP BY file, station HAVING count(*) >= 2""")

DESCRIPTION_CELLS_SQL = _q(_DESC, "SELECT * FROM d_cells")

NUMERIC_TEMPERATURE_CELLS_SQL = _q(_TEMP, """
SELECT file, line_no, pos, station, ts_utc, kelvin FROM t_num WHERE kelvin IS NOT NULL""")

QUARANTINED_LINES_SQL = _q(_BOTH, """
SELECT file, line_no, reason, line FROM (
  SELECT file, line_no, line, is_header,
         CASE WHEN line = '' THEN 'blank'
              WHEN ts_utc IS NULL THEN 'bad_time'
              WHEN len(fields) < n_fields THEN 'short'
              WHEN len(fields) > n_fields THEN 'long' END AS reason
  FROM b_cls)
WHERE NOT is_header AND reason IS NOT NULL""")

TEMPERATURE_CELL_QUALITY_SQL = _q(_TEMP, """
SELECT station, count(*) AS cells,
       count(*) FILTER (WHERE kelvin IS NULL) AS not_number,
       count(*) FILTER (WHERE kelvin < 173.15) AS too_low,
       count(*) FILTER (WHERE kelvin > 373.15) AS too_high
FROM t_num GROUP BY station""")

REPEATED_STATION_HOURS_SQL = _q(_DESC, """
SELECT station, ts_utc, count(*) AS copies, list_sort(list(DISTINCT value)) AS values
FROM d_cells GROUP BY station, ts_utc HAVING count(*) >= 2""")

# --- stations ------------------------------------------------------------

LATEST_COORDINATES_SQL = _q(_COORDS, "SELECT station, lat, lon, row_no FROM coords")

NEAREST_ANCHOR_SQL = _q(_COORDS, "SELECT station, tz, ord, distance FROM zones")

TIED_ANCHORS_SQL = _q(_COORDS, """
SELECT z.station, list_sort(list(d.ord)) AS ords, any_value(z.tz) AS tz
FROM zones z JOIN zd d ON d.station = z.station AND d.distance = z.distance
GROUP BY z.station HAVING count(*) >= 2""")

NEAREST_PLACE_SQL = _q(_COORDS + "," + _PLACES, "SELECT * FROM nearest")

COUNTRY_BY_SOURCE_SQL = _q(_COORDS + "," + _PLACES, "SELECT station, country, source FROM countries")

STATION_DIMENSION_SQL = _q(_COORDS + "," + _PLACES, """
SELECT c.station, c.lat, c.lon, z.tz, k.country
FROM coords c LEFT JOIN zones z USING (station) LEFT JOIN countries k USING (station)""")

UNCACHED_STATIONS_SQL = _q(_COORDS, """
SELECT station FROM coords WHERE station NOT IN (SELECT city FROM known_countries)""")

HEADER_NAMES_WITHOUT_COORDINATES_SQL = _q(_BOTH + "," + _COORDS, """
SELECT DISTINCT file, station
FROM (SELECT file, unnest(names[2:]) AS station FROM b_hdr)
WHERE station NOT IN (SELECT station FROM coords)""")

REPLY_COUNTRY_SQL = _q(_REPLY, "SELECT city, country FROM reply")

STALE_CACHE_ENTRIES_SQL = _q(_REPLY, """
SELECT k.city, k.country AS cached_country, r.country AS reply_country
FROM known_countries k JOIN reply r ON r.city = k.city
WHERE r.country IS NOT NULL AND r.country <> k.country""")

# --- localized -----------------------------------------------------------

LOCAL_DESCRIPTIONS_SQL = _q(_DESC + "," + _COORDS + "," + _LOC_DESC, """
SELECT file, line_no, pos, station, tz, ts_utc, ts_local, year, month, day, hour, value FROM locd""")

LOCAL_TEMPERATURES_SQL = _q(_TEMP + "," + _COORDS + "," + _LOC_TEMP, """
SELECT file, line_no, pos, station, tz, ts_utc, ts_local, year, month, day, hour, kelvin FROM loct""")

# --- persistence ---------------------------------------------------------

_PERSIST = _DESC + "," + _COORDS + "," + _LOC_DESC + "," + _DAYS

CLEAR_DAYS_SQL = _q(_PERSIST, "SELECT * FROM days")

CLEAR_MONTHS_SQL = _q(_PERSIST, "SELECT * FROM months")

CLEAR_DAY_CALENDAR_SQL = _q(_PERSIST, """
SELECT station, year, month,
       count(*) FILTER (WHERE hours >= 18) AS clear_days,
       count(*) AS days_with_readings
FROM (SELECT station, year, month, day, count(*) FILTER (WHERE value = 'sky is clear') AS hours
      FROM locd GROUP BY station, year, month, day)
GROUP BY station, year, month""")

CLEAR_SPRING_PAIRS_SQL = _q(_PERSIST, "SELECT * FROM spring")

CLEAR_SPRING_LISTS_SQL = _q(_PERSIST, """
SELECT year, list_sort(list(DISTINCT station)) AS stations FROM spring GROUP BY year""")

CLEAR_DAY_RUNS_SQL = _q(_PERSIST + """,
runs AS (
  SELECT station, year, d - CAST(row_number() OVER (PARTITION BY station, year ORDER BY d) AS INTEGER) AS island, d
  FROM (SELECT DISTINCT station, year, make_date(year, month, day) AS d FROM days)),
lens AS (SELECT station, year, island, count(*) AS len, min(d) AS start FROM runs GROUP BY ALL)""", """
SELECT station, year, len AS longest_streak, start AS streak_start FROM (
  SELECT *, row_number() OVER (PARTITION BY station, year ORDER BY len DESC, start) AS rn FROM lens)
WHERE rn = 1""")

DAY_COMPLETENESS_SQL = _q(_PERSIST, """
SELECT station, year, month, day, count(*) AS readings, count(DISTINCT ts_utc) AS distinct_hours,
       count(*) FILTER (WHERE value = 'sky is clear') AS clear
FROM locd GROUP BY station, year, month, day""")

# --- seasonal ------------------------------------------------------------

_SEASONAL = _TEMP + "," + _COORDS + "," + _LOC_TEMP + "," + _KEPT

AFTERNOON_READINGS_SQL = _q(_SEASONAL, """
SELECT file, line_no, pos, station, ts_local, year, month, hour, season, kelvin FROM kept""")

SEASON_MEANS_SQL = _q(_SEASONAL, "SELECT * FROM means")

CONTRAST_POSITIONS_SQL = _q(_SEASONAL, """
SELECT row_number() OVER (ORDER BY diff DESC, station, year) AS pos, station, year, diff
FROM means WHERE diff IS NOT NULL""")

FULL_RANKINGS_SQL = _q(_RANKING, "SELECT country, year, rank, station, diff FROM ranked")

RANK_WITH_PREVIOUS_SQL = _q(_RANKING, """
SELECT r.country, r.station, r.rank, r.diff, p.rank AS prev_rank, p.diff AS prev_diff
FROM ranked r LEFT JOIN ranked p ON p.country = r.country AND p.station = r.station AND p.year = 2016
WHERE r.year = 2017""")

TOP3_CONTRAST_SQL = _q(_RANKING, """
SELECT r.country, r.rank, r.station, r.diff, p.rank AS prev_rank
FROM ranked r LEFT JOIN ranked p ON p.country = r.country AND p.station = r.station AND p.year = 2016
WHERE r.year = 2017 AND r.rank <= 3""")

TOP3_CONTRAST_NAN_FIRST_SQL = _q(
    _RANKING.replace(
        "m.station, m.diff\n  FROM means m JOIN rc USING (station)",
        "m.station, m.diff\n  FROM (SELECT station, year, CASE WHEN (summer_n > 0) <> (winter_n > 0)"
        " THEN CAST('NaN' AS DOUBLE) ELSE diff END AS diff FROM means) m JOIN rc USING (station)",
    ),
    """
SELECT r.country, r.rank, r.station, r.diff, p.rank AS prev_rank
FROM ranked r LEFT JOIN ranked p ON p.country = r.country AND p.station = r.station AND p.year = 2016
WHERE r.year = 2017 AND r.rank <= 3""",
)

REPORTED_COUNTRIES_SQL = _q(_RANKING, """
SELECT country, count(DISTINCT station) AS stations FROM (
  SELECT n.station, CASE WHEN (SELECT has_dup FROM t_dup) THEN r.country
                         ELSE coalesce(k.country, r.country) END AS country
  FROM (SELECT DISTINCT unnest(names[2:]) AS station FROM t_hdr) n
  JOIN coords c ON c.station = n.station
  LEFT JOIN known_countries k ON k.city = n.station
  LEFT JOIN reply r ON r.city = n.station)
WHERE country IS NOT NULL GROUP BY country""")

# --- feed ----------------------------------------------------------------

_LATEST = """
latest AS (
  SELECT station, observed_at, kind, value, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY station, observed_at, kind
                                 ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
    FROM station_feed)
  WHERE rn = 1)"""

CURRENT_OBSERVATIONS_SQL = _q(_LATEST, "SELECT * FROM latest")

IDENTICAL_DELIVERIES_SQL = """
SELECT station, observed_at, kind, value, received_at, count(*) AS copies
FROM station_feed GROUP BY station, observed_at, kind, value, received_at HAVING count(*) >= 2
"""

CHANGED_OBSERVATIONS_SQL = _q(_LATEST + """,
firsts AS (
  SELECT station, observed_at, kind, value AS first_value FROM (
    SELECT *, row_number() OVER (PARTITION BY station, observed_at, kind
                                 ORDER BY received_at, value NULLS FIRST) AS rn
    FROM station_feed)
  WHERE rn = 1),
versions AS (
  SELECT station, observed_at, kind,
         count(DISTINCT value) + CASE WHEN count(*) FILTER (WHERE value IS NULL) > 0 THEN 1 ELSE 0 END AS versions
  FROM station_feed GROUP BY station, observed_at, kind)""", """
SELECT v.station, v.observed_at, v.kind, f.first_value, l.value AS final_value, v.versions
FROM versions v JOIN firsts f USING (station, observed_at, kind)
JOIN latest l USING (station, observed_at, kind)
WHERE v.versions >= 2""")

FEED_LATENESS_SQL = """
SELECT station, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(observed_at) > 3600000000) AS late_rows,
       max((epoch_us(received_at) - epoch_us(observed_at)) / 1000000.0) AS max_delay_seconds
FROM station_feed GROUP BY station
"""

FEED_HOURLY_MEANS_SQL = _q(_LATEST, f"""
SELECT station, date_trunc('hour', timezone('UTC', observed_at)) AS hour_utc,
       count(*) AS n, avg(CAST(value AS DOUBLE)) AS mean_kelvin
FROM latest
WHERE kind = 'temperature' AND regexp_full_match(value, '{_DEC_RE}')
  AND CAST(value AS DOUBLE) BETWEEN 173.15 AND 373.15
GROUP BY 1, 2""")

FEED_OUTAGES_SQL = """
WITH hours AS (
  SELECT DISTINCT station, date_trunc('hour', timezone('UTC', observed_at)) AS hour FROM station_feed),
stepped AS (
  SELECT station, hour, lag(hour) OVER (PARTITION BY station ORDER BY hour) AS prev FROM hours)
SELECT station, prev + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch_us(hour) - epoch_us(prev)) / 3600000000 - 1 AS BIGINT) AS missing_hours
FROM stepped
WHERE prev IS NOT NULL AND (epoch_us(hour) - epoch_us(prev)) / 3600000000 - 1 >= 1
"""

# --- data quality --------------------------------------------------------

DESCRIPTION_SPELLINGS_SQL = _q(_DESC, """
SELECT value, count(*) AS readings, count(DISTINCT station) AS stations FROM d_cells GROUP BY value""")

MONTH_COVERAGE_SQL = _q(_DESC + "," + _TEMP + "," + _COORDS + "," + _LOC_DESC + "," + _LOC_TEMP, """
SELECT coalesce(d.station, t.station) AS station, coalesce(d.year, t.year) AS year,
       coalesce(d.month, t.month) AS month,
       coalesce(d.n, 0) AS description_hours, coalesce(t.n, 0) AS temperature_hours
FROM (SELECT station, year, month, count(DISTINCT ts_utc) AS n FROM locd GROUP BY ALL) d
FULL OUTER JOIN (SELECT station, year, month, count(DISTINCT ts_utc) AS n FROM loct GROUP BY ALL) t
  ON d.station = t.station AND d.year = t.year AND d.month = t.month""")

# job name -> reference statement

# --- climate -------------------------------------------------------------

HEAT_WAVES_SQL = _q(_TEMP + "," + _COORDS + "," + _LOC_TEMP + """,
peaks AS (
  SELECT station, CAST(ts_local AS DATE) AS date, max(kelvin) AS peak FROM loct
  WHERE kelvin BETWEEN 173.15 AND 373.15 GROUP BY 1, 2),
normals AS (SELECT station, month(date) AS m, avg(peak) AS normal FROM peaks GROUP BY 1, 2),
hot AS (
  SELECT p.station, date, peak, peak - normal AS above
  FROM peaks p JOIN normals n ON n.station = p.station AND n.m = month(date) WHERE peak - normal >= 5),
firsts AS (
  SELECT * FROM hot h WHERE NOT EXISTS (SELECT 1 FROM hot b WHERE b.station = h.station AND b.date = h.date - 1)),
runs AS (
  SELECT h.*, (SELECT max(f.date) FROM firsts f WHERE f.station = h.station AND f.date <= h.date) AS first_date FROM hot h)""", """
SELECT station, first_date, max(date) AS last_date, count(*) AS n_days, max(peak) AS peak_kelvin, avg(above) AS mean_excess
FROM runs GROUP BY station, first_date HAVING count(*) >= 3""")

_LAST_DESC = """
ldesc AS (
  SELECT * FROM locd QUALIFY row_number() OVER (PARTITION BY station, ts_utc ORDER BY file DESC, line_no DESC, pos DESC) = 1)"""

CONDITION_CHANGES_SQL = _q(_DESC + "," + _COORDS + "," + _LOC_DESC + "," + _LAST_DESC, """
SELECT b.station, b.year, b.month, count(*) AS pairs, count(*) FILTER (WHERE a.value <> b.value) AS changes,
       count(*) FILTER (WHERE a.value <> b.value) / count(*) AS change_rate
FROM ldesc a JOIN ldesc b ON b.station = a.station AND b.ts_utc = a.ts_utc + INTERVAL 1 HOUR
GROUP BY b.station, b.year, b.month""")

CONDITION_WARMTH_SQL = _q(_DESC + "," + _TEMP + "," + _COORDS + "," + _LOC_DESC + "," + _LOC_TEMP + "," + _LAST_DESC + """,
ltemp AS (
  SELECT * FROM loct WHERE kelvin BETWEEN 173.15 AND 373.15
  QUALIFY row_number() OVER (PARTITION BY station, ts_utc ORDER BY file DESC, line_no DESC, pos DESC) = 1),
pairs AS (
  SELECT d.value, d.station, t.kelvin - avg(t.kelvin) OVER (PARTITION BY d.station, d.month, d.hour) AS departure
  FROM ldesc d JOIN ltemp t ON t.station = d.station AND t.ts_utc = d.ts_utc)""", """
SELECT value AS description, count(*) AS hours, count(DISTINCT station) AS stations, avg(departure) AS mean_departure
FROM pairs GROUP BY value""")

COMPLETE_HOURS_SQL = _q(_TEMP + "," + _LATEST + f""",
fileh AS (
  SELECT station, date_trunc('hour', ts_utc) AS hour_utc, kelvin FROM t_num WHERE kelvin BETWEEN 173.15 AND 373.15
  QUALIFY row_number() OVER (PARTITION BY station, date_trunc('hour', ts_utc) ORDER BY file DESC, line_no DESC, pos DESC) = 1),
feedh AS (
  SELECT station, date_trunc('hour', timezone('UTC', observed_at)) AS hour_utc, avg(CAST(value AS DOUBLE)) AS mean_kelvin
  FROM latest WHERE kind = 'temperature' AND regexp_full_match(value, '{_DEC_RE}')
    AND CAST(value AS DOUBLE) BETWEEN 173.15 AND 373.15
  GROUP BY 1, 2),
known AS (
  SELECT station, hour_utc, coalesce(kelvin, mean_kelvin) AS kelvin, CASE WHEN kelvin IS NULL THEN 'feed' ELSE 'file' END AS source
  FROM fileh FULL JOIN feedh USING (station, hour_utc)),
gaps AS (
  SELECT *, lead(kelvin) OVER w AS later, date_diff('hour', hour_utc, lead(hour_utc) OVER w) AS step
  FROM known WINDOW w AS (PARTITION BY station ORDER BY hour_utc))""", """
SELECT station, hour_utc, kelvin, source FROM known
UNION ALL
SELECT station, hour_utc + to_hours(CAST(k AS INTEGER)), kelvin + (later - kelvin) * k / step, 'interpolated'
FROM gaps, range(1, 4) AS r(k) WHERE step BETWEEN 2 AND 4 AND k < step""")

NAME_REPAIRS_SQL = _q(_DESC + "," + _TEMP + "," + _COORDS + """,
names AS (
  SELECT DISTINCT unnest(names[2:]) AS header_name FROM (SELECT names FROM d_hdr UNION ALL SELECT names FROM t_hdr)),
lost AS (SELECT header_name FROM names WHERE header_name NOT IN (SELECT station FROM coords)),
matches AS (
  SELECT header_name, station FROM lost JOIN coords
    ON regexp_replace(trim(lower(nfc_normalize(header_name)), ' '), ' +', ' ', 'g')
     = regexp_replace(trim(lower(nfc_normalize(station)), ' '), ' +', ' ', 'g')),
cells AS (
  SELECT station AS header_name FROM d_cells UNION ALL SELECT station FROM t_num WHERE kelvin IS NOT NULL)""", """
SELECT header_name, station, count(*) OVER (PARTITION BY header_name) AS candidates,
       (SELECT count(*) FROM cells c WHERE c.header_name = m.header_name) AS readings
FROM matches m""")

_FILE_HOURS = """
fileh AS (
  SELECT station, date_trunc('hour', ts_utc) AS hour_utc, kelvin FROM t_num WHERE kelvin BETWEEN 173.15 AND 373.15
  QUALIFY row_number() OVER (PARTITION BY station, date_trunc('hour', ts_utc) ORDER BY file DESC, line_no DESC, pos DESC) = 1)"""

_DRIFT = _TEMP + "," + _COORDS + "," + _FILE_HOURS + """,
placed AS (SELECT station, radians(lat) AS phi, radians(lon) AS lam FROM coords WHERE station IN (SELECT station FROM fileh)),
near AS (
  SELECT a.station, b.station AS neighbour FROM placed a JOIN placed b ON a.station <> b.station
  QUALIFY row_number() OVER (PARTITION BY a.station ORDER BY
    asin(sqrt(least(1, pow(sin((b.phi - a.phi) / 2), 2) + cos(a.phi) * cos(b.phi) * pow(sin((b.lam - a.lam) / 2), 2)))), b.station) <= 5),
months AS (
  SELECT n.station, year(a.hour_utc) AS year, month(a.hour_utc) AS month, count(*) AS comparisons, avg(a.kelvin - b.kelvin) AS offset_kelvin
  FROM near n JOIN fileh a ON a.station = n.station JOIN fileh b ON b.station = n.neighbour AND b.hour_utc = a.hour_utc GROUP BY ALL),
drift AS (
  SELECT m.*, m.offset_kelvin - p.offset_kelvin AS change_kelvin
  FROM months m LEFT JOIN months p ON p.station = m.station AND p.month = m.month AND p.year = m.year - 1)"""

NEIGHBOUR_OFFSETS_SQL = _q(_DRIFT, "SELECT * FROM drift")

LASTING_SHIFTS_SQL = _q(_DRIFT + """,
changes AS (SELECT station, year * 12 + month - 1 AS num, change_kelvin AS change FROM drift WHERE change_kelvin IS NOT NULL),
starts AS (SELECT DISTINCT station, num - k AS start FROM changes, range(12) AS r(k)),
shifts AS (
  SELECT s.station, start, avg(change) AS shift, list(num ORDER BY num) AS affected
  FROM starts s JOIN changes c ON c.station = s.station AND num BETWEEN start AND start + 11 GROUP BY ALL),
misfits AS (
  SELECT s.station, start, shift, sum(CASE WHEN list_contains(affected, num) THEN pow(change - shift, 2) ELSE pow(change, 2) END) AS misfit
  FROM (SELECT * FROM shifts QUALIFY row_number() OVER (PARTITION BY station, affected ORDER BY start) = 1) s
  JOIN changes c ON c.station = s.station GROUP BY ALL)""", """
SELECT station, CAST(start // 12 AS INT) AS year, CAST(start % 12 + 1 AS INT) AS month, shift AS shift_kelvin
FROM (SELECT * FROM misfits QUALIFY row_number() OVER (PARTITION BY station ORDER BY misfit, start) = 1) WHERE abs(shift) >= 3""")

JUMPS_AND_STUCK_VALUES_SQL = _q(_TEMP + "," + _FILE_HOURS + """,
jumps AS (
  SELECT h.station, h.hour_utc, h.kelvin FROM fileh h
  JOIN fileh a ON a.station = h.station AND a.hour_utc = h.hour_utc - INTERVAL 1 HOUR
  JOIN fileh b ON b.station = h.station AND b.hour_utc = h.hour_utc + INTERVAL 1 HOUR
  WHERE h.kelvin - greatest(a.kelvin, b.kelvin) > 10.000001 OR least(a.kelvin, b.kelvin) - h.kelvin > 10.000001),
runs AS (
  SELECT *, hour_utc - to_hours(CAST(row_number() OVER (PARTITION BY station, kelvin ORDER BY hour_utc) AS INT)) AS run FROM fileh)""", """
SELECT station, hour_utc AS first_hour, hour_utc AS last_hour, 1 AS hours, 'jump' AS problem, kelvin FROM jumps
UNION ALL
SELECT station, min(hour_utc), max(hour_utc), count(*), 'stuck', kelvin FROM runs GROUP BY station, kelvin, run HAVING count(*) >= 12""")

COUNTRY_MONTHS_SQL = _q(_RANKING.replace("SELECT DISTINCT station FROM means", "SELECT DISTINCT station FROM loct"), """
SELECT country, year, month, count(DISTINCT station) AS stations, count(*) AS readings, avg(kelvin) AS mean_kelvin,
       stddev_pop(kelvin) AS stddev_kelvin, min(kelvin) AS min_kelvin, max(kelvin) AS max_kelvin
FROM loct JOIN rc USING (station) WHERE country IS NOT NULL AND kelvin BETWEEN 173.15 AND 373.15 GROUP BY country, year, month""")

CONDITION_WHEN_MEASURED_SQL = _q(_LATEST + f""",
temps AS (
  SELECT station, observed_at, TRY_CAST(value AS DOUBLE) AS kelvin FROM latest
  WHERE kind = 'temperature' AND regexp_full_match(value, '{_DEC_RE}') AND TRY_CAST(value AS DOUBLE) BETWEEN 173.15 AND 373.15),
said AS (SELECT station, observed_at, value FROM latest WHERE kind = 'description' AND value <> '')""", """
SELECT t.station, t.observed_at, kelvin, s.value AS description, (epoch_us(t.observed_at) - epoch_us(s.observed_at)) / 1e6 AS age_seconds
FROM temps t ASOF LEFT JOIN said s ON s.station = t.station AND t.observed_at >= s.observed_at""")


REFERENCE_SQL: dict[str, str] = {
    "file_headers": FILE_HEADER_NAMES_SQL,
    "duplicate_header_stations": REPEATED_HEADER_NAMES_SQL,
    "description_readings": DESCRIPTION_CELLS_SQL,
    "temperature_readings": NUMERIC_TEMPERATURE_CELLS_SQL,
    "malformed_lines": QUARANTINED_LINES_SQL,
    "temperature_rejects": TEMPERATURE_CELL_QUALITY_SQL,
    "repeated_readings": REPEATED_STATION_HOURS_SQL,
    "station_coordinates": LATEST_COORDINATES_SQL,
    "station_zones": NEAREST_ANCHOR_SQL,
    "zone_ties": TIED_ANCHORS_SQL,
    "nearest_place_country": NEAREST_PLACE_SQL,
    "station_countries": COUNTRY_BY_SOURCE_SQL,
    "station_dimension": STATION_DIMENSION_SQL,
    "geocode_misses": UNCACHED_STATIONS_SQL,
    "unplaced_header_stations": HEADER_NAMES_WITHOUT_COORDINATES_SQL,
    "reply_countries": REPLY_COUNTRY_SQL,
    "country_source_conflicts": STALE_CACHE_ENTRIES_SQL,
    "localized_descriptions": LOCAL_DESCRIPTIONS_SQL,
    "localized_temperatures": LOCAL_TEMPERATURES_SQL,
    "clear_hours_per_day": CLEAR_DAYS_SQL,
    "clear_days_per_month": CLEAR_MONTHS_SQL,
    "monthly_clear_days": CLEAR_DAY_CALENDAR_SQL,
    "clear_spring_station_years": CLEAR_SPRING_PAIRS_SQL,
    "persistent_clear_sky": CLEAR_SPRING_LISTS_SQL,
    "persistent_condition": CLEAR_SPRING_LISTS_SQL,
    "daily_reading_counts": DAY_COMPLETENESS_SQL,
    "clear_day_streaks": CLEAR_DAY_RUNS_SQL,
    "valid_afternoon_temperatures": AFTERNOON_READINGS_SQL,
    "seasonal_means": SEASON_MEANS_SQL,
    "contrast_order": CONTRAST_POSITIONS_SQL,
    "country_rankings": FULL_RANKINGS_SQL,
    "previous_year_ranks": RANK_WITH_PREVIOUS_SQL,
    "seasonal_contrast": TOP3_CONTRAST_SQL,
    "seasonal_contrast_top3": TOP3_CONTRAST_SQL,
    "seasonal_contrast_nan_first": TOP3_CONTRAST_NAN_FIRST_SQL,
    "report_countries": REPORTED_COUNTRIES_SQL,
    "feed_latest_readings": CURRENT_OBSERVATIONS_SQL,
    "feed_exact_repeats": IDENTICAL_DELIVERIES_SQL,
    "feed_corrections": CHANGED_OBSERVATIONS_SQL,
    "feed_late_arrivals": FEED_LATENESS_SQL,
    "feed_hourly_temperatures": FEED_HOURLY_MEANS_SQL,
    "feed_station_gaps": FEED_OUTAGES_SQL,
    "description_value_counts": DESCRIPTION_SPELLINGS_SQL,
    "station_month_coverage": MONTH_COVERAGE_SQL,
    "heat_waves": HEAT_WAVES_SQL,
    "station_condition_transitions": CONDITION_CHANGES_SQL,
    "condition_temperature_effect": CONDITION_WARMTH_SQL,
    "complete_hourly_temperatures": COMPLETE_HOURS_SQL,
    "station_name_repairs": NAME_REPAIRS_SQL,
    "sensor_drift": NEIGHBOUR_OFFSETS_SQL,
    "station_breaks": LASTING_SHIFTS_SQL,
    "suspect_temperatures": JUMPS_AND_STUCK_VALUES_SQL,
    "country_monthly_temperatures": COUNTRY_MONTHS_SQL,
    "feed_condition_at_temperature": CONDITION_WHEN_MEASURED_SQL,
}
