"""Reference SQL (DuckDB dialect) stating what the batch-computable jobs return.

Each constant is a standalone query over the input tables registered as views
under their names (bookings, hotels, hotel_feed, weather, weather_feed,
tick_lines). Tests run them in DuckDB and compare with the Spark jobs. Shared
pieces (strict day parsing, message decoding, hotel stats) are fragments
composed into the queries.
"""

from __future__ import annotations

# A day string parses only as yyyy-MM-dd naming a real calendar day.
_DAY = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


def _day(c: str) -> str:
    return _DAY.format(c=c)


# Hotel messages decoded as JSON objects: exact names, integer ids only.
_HOTEL_MSGS = """
hotel_raw AS (
  SELECT "partition", "offset", decode(value) AS txt FROM hotel_feed
),
hotel_json AS (
  SELECT "partition", "offset", CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM hotel_raw
),
hotel_msgs AS (
  SELECT "partition", "offset",
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
    json_extract_string(j, '$.name') AS name,
    json_extract_string(j, '$.country') AS country,
    json_extract_string(j, '$.city') AS city,
    json_extract_string(j, '$.address') AS address,
    json_extract_string(j, '$.geoHash') AS geoHash
  FROM hotel_json
)"""

# Weather messages decoded; a temperature counts as a JSON number or a decimal string.
_WEATHER_MSGS = """
weather_raw AS (
  SELECT "partition", "offset", decode(value) AS txt FROM weather_feed
),
weather_json AS (
  SELECT "partition", "offset", txt,
    CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM weather_raw
),
weather_msgs AS (
  SELECT "partition", "offset", txt,
    json_extract_string(j, '$.weather_date') AS weather_date,
    json_extract_string(j, '$.geoHash') AS geoHash,
    CASE
      WHEN json_type(j, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN CAST(json_extract(j, '$.temperature') AS DOUBLE)
      WHEN json_type(j, '$.temperature') = 'VARCHAR'
       AND regexp_full_match(json_extract_string(j, '$.temperature'),
                             '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        THEN CAST(json_extract_string(j, '$.temperature') AS DOUBLE)
    END AS reading
  FROM weather_json
),
daily AS (
  SELECT weather_date AS weatherDate, geoHash, avg(reading) AS averageTemperature
  FROM weather_msgs GROUP BY weather_date, geoHash
  HAVING avg(reading) > 0
)"""

# Each row's gap to the previous row of its hotel, ordered by the raw strings, nulls first.
_GAPS = f"""
ordered AS (
  SELECT hotel_id, srch_ci, srch_co,
    lag(srch_co) OVER (PARTITION BY hotel_id ORDER BY srch_ci ASC NULLS FIRST, srch_co ASC NULLS FIRST) AS prev_checkout
  FROM bookings WHERE hotel_id IS NOT NULL
),
gaps AS (
  SELECT hotel_id, srch_ci, srch_co, prev_checkout,
    CAST(greatest(coalesce(date_diff('day', {_day('prev_checkout')}, {_day('srch_ci')}), 0), 0) AS INTEGER) AS gap
  FROM ordered WHERE srch_ci IS NOT NULL AND srch_co IS NOT NULL
),
stats AS (
  SELECT hotel_id, CAST(sum(gap) AS BIGINT) AS idle_days, CAST(count(*) AS BIGINT) AS checkin_count
  FROM gaps GROUP BY hotel_id
)"""

_CLEAN = f"""
clean AS (
  SELECT b.*, s.hotel_id AS clean_hotel_id, s.idle_days, s.checkin_count,
    CAST(year({_day('b.srch_ci')}) AS INTEGER) AS date_year,
    CAST(month({_day('b.srch_ci')}) AS INTEGER) AS date_month
  FROM bookings b JOIN stats s ON b.hotel_id = s.hotel_id
)"""

_NIGHTS = f"date_diff('day', {_day('srch_ci')}, {_day('srch_co')})"

_CLASS = """CASE WHEN {n} IS NULL THEN NULL
  WHEN {n} BETWEEN 1 AND 1 THEN 'short_stay'
  WHEN {n} BETWEEN 2 AND 7 THEN 'standard_stay'
  WHEN {n} BETWEEN 8 AND 14 THEN 'standard_extended_stay'
  WHEN {n} BETWEEN 15 AND 30 THEN 'long_stay'
  ELSE 'erroneous_data' END"""

_CLASSES = ("erroneous_data", "short_stay", "standard_stay", "standard_extended_stay", "long_stay")


def _counts(suffix: str = "_cnt", cls: str = "stay_type") -> str:
    return ",\n    ".join(f"CAST(count(*) FILTER (WHERE {cls} = '{c}') AS BIGINT) AS {c}{suffix}" for c in _CLASSES)


def _top(cols: list[str], cnt: str, typ: str) -> str:
    top = f"greatest({', '.join(cols)})"
    cases = " ".join(f"WHEN {c} = {top} THEN '{name}'" for c, name in zip(cols, _CLASSES))
    return f"{top} AS {cnt}, CASE {cases} ELSE 'long_stay' END AS {typ}"


_STAYS = f"""
stays AS (
  SELECT *, {_NIGHTS} AS nights, {_CLASS.format(n=_NIGHTS)} AS stay_type FROM bookings
)"""

_HOTEL_WEATHER = """
hotel_weather AS (
  SELECT h.geoHash, h.name, h.country, h.city, h.address, h.id AS idPk, d.weatherDate, d.averageTemperature
  FROM hotel_msgs h JOIN daily d ON h.geoHash = d.geoHash
)"""

_ENRICHED = """
enriched AS (
  SELECT c.hotel_id, c.user_id, c.srch_ci, c.srch_co, c.srch_children_cnt,
    hw.weatherDate, hw.averageTemperature, hw.idPk, hw.name, hw.country, hw.city, hw.address
  FROM clean c JOIN hotel_weather hw ON c.hotel_id = hw.idPk AND c.srch_ci = hw.weatherDate
)"""

_BASELINE = f"""
enriched_stays AS (
  SELECT *, {_NIGHTS} AS nights, {_CLASS.format(n=_NIGHTS)} AS stay_type FROM enriched
),
base_counts AS (
  SELECT hotel_id AS group_hotel_id, CAST(sum(nights) AS BIGINT) AS durationSum,
    {_counts()}
  FROM enriched_stays WHERE hotel_id IS NOT NULL GROUP BY hotel_id
),
baseline AS (
  SELECT *, {_top([c + '_cnt' for c in _CLASSES], 'most_popular_stay_cnt', 'most_popular_stay_type')}
  FROM base_counts
)"""

_CURRENT = f"""
current_stays AS (
  SELECT hotel_id, user_id, srch_ci, srch_co, srch_children_cnt,
    {_CLASS.format(n=_NIGHTS)} AS stay_type
  FROM clean WHERE date_year = 2017
),
now_counts AS (
  SELECT hotel_id, {_counts('_now')}, CAST(sum(srch_children_cnt) AS BIGINT) AS children_cnt
  FROM current_stays GROUP BY hotel_id
),
merged_counts AS (
  SELECT n.hotel_id,
    {', '.join(f'b.{c}_cnt + n.{c}_now AS {c}' for c in _CLASSES)},
    n.children_cnt, coalesce(n.children_cnt > 0, false) AS with_children
  FROM now_counts n JOIN baseline b ON n.hotel_id = b.group_hotel_id
),
merged AS (
  SELECT *, {_top(list(_CLASSES), 'most_popular_stay_cnt_new', 'most_popular_stay_type_new')} FROM merged_counts
)"""

_TICKS = """
tick_parts AS (
  SELECT arrival, line, string_split(line, ',') AS p FROM tick_lines
),
tick_checked AS (
  SELECT arrival, line, p,
    coalesce(len(p) = 3 AND regexp_full_match(p[1], '-?[0-9]+') AND length(p[2]) > 0
      AND regexp_full_match(p[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
      AND try_cast(p[1] AS BIGINT) IS NOT NULL, false) AS ok
  FROM tick_parts
),
ticks AS (
  SELECT arrival, CAST(p[1] AS BIGINT) AS ms, epoch_ms(CAST(p[1] AS BIGINT)) AS time, p[2] AS symbol,
    CAST(p[3] AS DOUBLE) AS value
  FROM tick_checked WHERE ok
),
tick_windows AS (
  SELECT *, epoch_ms(ms - (((ms % 10000) + 10000) % 10000)) AS window_start,
    epoch_ms(ms - (((ms % 10000) + 10000) % 10000) + 10000) AS window_end
  FROM ticks
),
arrival_wm AS (
  SELECT arrival,
    max(latest) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - INTERVAL 500 MILLISECOND AS watermark
  FROM (SELECT arrival, max(time) AS latest FROM ticks GROUP BY arrival)
),
tick_judged AS (
  SELECT t.*, coalesce(t.window_end <= w.watermark, false) AS late
  FROM tick_windows t LEFT JOIN arrival_wm w ON t.arrival = w.arrival
),
kept AS (SELECT * FROM tick_judged WHERE NOT late)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


HOTEL_IDLE_DAYS = _with(_GAPS) + "\nSELECT hotel_id, idle_days, checkin_count FROM stats"

BOOKING_IDLE_GAPS = _with(_GAPS) + "\nSELECT hotel_id, srch_ci, srch_co, prev_checkout, gap FROM gaps"

IDLE_DAYS_BY_MONTH = _with(_GAPS) + f"""
SELECT hotel_id, CAST(year({_day('srch_ci')}) AS INTEGER) AS date_year,
  CAST(month({_day('srch_ci')}) AS INTEGER) AS date_month,
  CAST(sum(gap) AS BIGINT) AS idle_days, CAST(count(*) AS BIGINT) AS checkin_count
FROM gaps GROUP BY ALL"""

TOP_HOTELS_BY_CHECKINS = _with(_GAPS) + """
SELECT CAST(row_number() OVER (ORDER BY checkin_count DESC, hotel_id ASC) AS INTEGER) AS rank,
  hotel_id, idle_days, checkin_count
FROM stats ORDER BY checkin_count DESC, hotel_id ASC LIMIT 20"""

_JOINED = """
joined AS (
  SELECT h.id, h.name, h.country, h.city, h.address, s.hotel_id AS clean_hotel_id, s.idle_days, s.checkin_count
  FROM hotel_msgs h JOIN stats s ON h.id = s.hotel_id
)"""

CHECKINS_BY_CITY = _with(_GAPS, _HOTEL_MSGS, _JOINED) + """
SELECT city, CAST(sum(checkin_count) AS BIGINT) AS checkin_count FROM joined GROUP BY city"""

CHECKINS_BY_COUNTRY = _with(_GAPS, _HOTEL_MSGS, _JOINED) + """
SELECT country, CAST(sum(checkin_count) AS BIGINT) AS checkin_count FROM joined GROUP BY country"""

OCCUPANCY_BY_CITY = _with(_GAPS, _HOTEL_MSGS, _JOINED) + """
SELECT country, city, CAST(sum(checkin_count) AS BIGINT) AS checkin_count, CAST(sum(idle_days) AS BIGINT) AS idle_days
FROM joined GROUP BY country, city"""

OCCUPANCY_BY_COUNTRY = _with(_GAPS, _HOTEL_MSGS, _JOINED) + """
SELECT country, CAST(sum(checkin_count) AS BIGINT) AS checkin_count, CAST(sum(idle_days) AS BIGINT) AS idle_days
FROM joined GROUP BY country"""

OCCUPANCY_BATCH_JOB = _with(_GAPS, _HOTEL_MSGS, _JOINED) + "\nSELECT * FROM joined"

UNMATCHED_HOTEL_STATS = _with(_GAPS, _HOTEL_MSGS) + """
SELECT hotel_id, idle_days, checkin_count FROM stats
WHERE hotel_id NOT IN (SELECT id FROM hotel_msgs WHERE id IS NOT NULL)"""

CLEAN_BOOKINGS = _with(_GAPS, _CLEAN) + "\nSELECT * FROM clean"

CLEAN_BOOKINGS_REJECTS = _with(_GAPS) + """
SELECT id, hotel_id, srch_ci, srch_co FROM bookings
WHERE hotel_id IS NULL OR hotel_id NOT IN (SELECT hotel_id FROM stats)"""

CHECKINS_BY_HOTEL_MONTH = _with(_GAPS, _CLEAN) + """
SELECT hotel_id, date_year, date_month, CAST(count(*) AS BIGINT) AS bookings FROM clean
GROUP BY hotel_id, date_year, date_month"""

BOOKINGS_PER_MONTH = _with(_GAPS, _CLEAN) + """
SELECT date_year, date_month, CAST(count(*) AS BIGINT) AS bookings FROM clean GROUP BY date_year, date_month"""

BOOKINGS_OF_YEAR = _with(_GAPS, _CLEAN) + """
SELECT hotel_id, user_id, srch_ci, srch_co, srch_children_cnt, date_year FROM clean WHERE date_year = 2017"""

BOOKING_DATE_REJECTS = f"""
WITH states AS (
  SELECT id, hotel_id, srch_ci, srch_co,
    CASE WHEN srch_ci IS NULL THEN 'missing' WHEN {_day('srch_ci')} IS NULL THEN 'malformed' ELSE 'ok' END AS ci_state,
    CASE WHEN srch_co IS NULL THEN 'missing' WHEN {_day('srch_co')} IS NULL THEN 'malformed' ELSE 'ok' END AS co_state
  FROM bookings
)
SELECT * FROM states WHERE ci_state <> 'ok' OR co_state <> 'ok'"""

REPEATED_BOOKING_RECORDS = """
SELECT id, CAST(count(*) AS BIGINT) AS copies FROM bookings GROUP BY id HAVING count(*) > 1"""

READ_HOTEL_TOPIC = _with(_HOTEL_MSGS) + """
SELECT "partition", "offset", id, name, country, city, address FROM hotel_msgs"""

DECODE_HOTEL_FEED = _with(_HOTEL_MSGS) + """
SELECT "partition", "offset", id, name, country, city, address, geoHash FROM hotel_msgs"""

WEATHER_MESSAGE_REJECTS = _with(_WEATHER_MSGS) + """
SELECT "partition", "offset", txt AS raw FROM weather_msgs
WHERE geoHash IS NULL OR weather_date IS NULL OR reading IS NULL"""

DAILY_WEATHER = _with(_WEATHER_MSGS) + "\nSELECT weatherDate, geoHash, averageTemperature FROM daily"

DAILY_WEATHER_CHANGES = _with(_WEATHER_MSGS.replace('SELECT "partition", "offset",', 'SELECT "partition", "offset", timestamp,')) + """,
readings AS (
  SELECT strftime(timestamp, '%Y-%m') AS month, weather_date, geoHash, reading FROM weather_msgs WHERE reading IS NOT NULL
),
touched AS (SELECT DISTINCT month, weather_date, geoHash FROM readings),
means AS (
  SELECT t.*, avg(r.reading) AS mean FROM touched t JOIN readings r
    ON r.weather_date IS NOT DISTINCT FROM t.weather_date AND r.geoHash IS NOT DISTINCT FROM t.geoHash AND r.month <= t.month
  GROUP BY ALL
),
steps AS (SELECT *, lag(mean) OVER (PARTITION BY weather_date, geoHash ORDER BY month) AS before FROM means)
SELECT month, weather_date AS weatherDate, geoHash, CASE WHEN mean > 0 THEN 'set' ELSE 'withdrawn' END AS change,
  CASE WHEN mean > 0 THEN mean END AS averageTemperature
FROM steps WHERE mean > 0 OR before > 0"""

HOTEL_WEATHER = _with(_HOTEL_MSGS, _WEATHER_MSGS, _HOTEL_WEATHER) + "\nSELECT * FROM hotel_weather"

HOTELS_WITHOUT_WEATHER = _with(_HOTEL_MSGS, _WEATHER_MSGS) + """
SELECT "partition", "offset", id, geoHash FROM hotel_msgs
WHERE geoHash IS NULL OR geoHash NOT IN (SELECT geoHash FROM daily WHERE geoHash IS NOT NULL)"""

ENRICHED_BOOKINGS = _with(_GAPS, _CLEAN, _HOTEL_MSGS, _WEATHER_MSGS, _HOTEL_WEATHER, _ENRICHED) + \
    "\nSELECT * FROM enriched"

ENRICHED_BOOKINGS_BY_DAY = ENRICHED_BOOKINGS + f" WHERE {_day('srch_ci')} IS NOT NULL"

WARM_DAY_CHECKINS_BY_CITY = _with(_GAPS, _CLEAN, _HOTEL_MSGS, _WEATHER_MSGS, _HOTEL_WEATHER, _ENRICHED) + """
SELECT city, weatherDate, CAST(count(*) AS BIGINT) AS bookings, avg(averageTemperature) AS mean_temperature
FROM enriched GROUP BY city, weatherDate"""

CHECKINS_BY_TEMPERATURE_BAND = _with(_GAPS, _CLEAN, _HOTEL_MSGS, _WEATHER_MSGS, _HOTEL_WEATHER, _ENRICHED) + """
SELECT country, CAST(floor(averageTemperature / 5.0) * 5.0 AS DOUBLE) AS band_start,
  CAST(count(*) AS BIGINT) AS bookings, avg(averageTemperature) AS mean_temperature
FROM enriched GROUP BY ALL"""

STAY_WEATHER = _with(_HOTEL_MSGS, _WEATHER_MSGS, _HOTEL_WEATHER) + f"""
SELECT b.id, b.hotel_id, b.srch_ci, b.srch_co, w.geoHash, count(*) AS weather_days,
  avg(w.averageTemperature) AS mean_temperature, arg_min(w.averageTemperature, w.weatherDate) AS first_temperature,
  arg_max(w.averageTemperature, w.weatherDate) AS last_temperature
FROM (SELECT *, row_number() OVER () AS copy FROM bookings WHERE {_NIGHTS} BETWEEN 1 AND 30) b
JOIN (SELECT DISTINCT idPk, geoHash, weatherDate, averageTemperature FROM hotel_weather) w
  ON b.hotel_id = w.idPk AND {_day('w.weatherDate')} BETWEEN {_day('b.srch_ci')} AND {_day('b.srch_co')}
GROUP BY b.copy, b.id, b.hotel_id, b.srch_ci, b.srch_co, w.geoHash"""

WEATHER_READINGS_PER_DAY = """
SELECT wthr_date, CAST(count(*) AS BIGINT) AS readings, avg(avg_tmpr_c) AS mean_tmpr_c FROM weather GROUP BY wthr_date"""

STAY_CLASS_PER_BOOKING = _with(_STAYS) + """
SELECT id, hotel_id, CAST(nights AS INTEGER) AS nights, stay_type FROM stays"""

STAY_CLASS_COUNTS = _with(_STAYS) + f""",
counts AS (
  SELECT hotel_id, CAST(sum(nights) AS BIGINT) AS durationSum, {_counts()}
  FROM stays WHERE hotel_id IS NOT NULL GROUP BY hotel_id
)
SELECT *, {_top([c + '_cnt' for c in _CLASSES], 'most_popular_stay_cnt', 'most_popular_stay_type')} FROM counts"""

_BOOKED_AT = "CAST(try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)"

IDLE_DAYS_AS_BOOKED = f"""
WITH booked AS (
  SELECT hotel_id, srch_ci, srch_co, coalesce(strftime({_BOOKED_AT}, '%Y-%m'), 'none') AS month FROM bookings
  WHERE hotel_id IS NOT NULL
),
deliveries AS (SELECT DISTINCT hotel_id, month FROM booked),
ordered AS (
  SELECT d.month, b.hotel_id, b.srch_ci, b.srch_co,
    lag(b.srch_co) OVER (PARTITION BY b.hotel_id, d.month ORDER BY b.srch_ci ASC NULLS FIRST, b.srch_co ASC NULLS FIRST) AS prev_checkout
  FROM deliveries d JOIN booked b ON b.hotel_id = d.hotel_id AND b.month <= d.month
)
SELECT nullif(month, 'none') AS month, hotel_id,
  CAST(sum(greatest(coalesce(date_diff('day', {_day('prev_checkout')}, {_day('srch_ci')}), 0), 0)) AS BIGINT) AS idle_days,
  CAST(count(*) AS BIGINT) AS checkin_count
FROM ordered WHERE srch_ci IS NOT NULL AND srch_co IS NOT NULL GROUP BY ordered.month, hotel_id"""

STAY_PROFILE_BY_ARRIVAL_WINDOW = _with(_STAYS) + f""",
counts AS (
  SELECT hotel_id, time_bucket(INTERVAL 10 MINUTE, TIMESTAMP '2018-01-01' + INTERVAL 2 MINUTE * (((id % 12) + 12) % 12),
      TIMESTAMP '1970-01-01') AS window_start,
    CAST(sum(nights) AS BIGINT) AS durationSum, {_counts()}
  FROM stays WHERE hotel_id IS NOT NULL GROUP BY ALL
)
SELECT *, window_start + INTERVAL 10 MINUTE AS window_end,
  {_top([c + '_cnt' for c in _CLASSES], 'most_popular_stay_cnt', 'most_popular_stay_type')} FROM counts"""

SEEDED_BOOKINGS_AS_OF = _with(_STAYS) + f""",
timed AS (SELECT *, date_trunc('month', {_BOOKED_AT}) AS month FROM stays WHERE {_BOOKED_AT} IS NOT NULL),
baselines AS (
  SELECT m.month AS saved, hotel_id, CAST(sum(nights) AS BIGINT) AS durationSum, {_counts()}
  FROM (SELECT DISTINCT month FROM timed) m JOIN timed t ON t.month < m.month
  WHERE hotel_id IS NOT NULL GROUP BY m.month, hotel_id
)
SELECT t.id, t.hotel_id, t.date_time, CAST(b.saved AS TIMESTAMP) AS baseline_time,
  b.durationSum, {', '.join(f'b.{c}_cnt' for c in _CLASSES)},
  {_top([f'b.{c}_cnt' for c in _CLASSES], 'most_popular_stay_cnt', 'most_popular_stay_type')}
FROM timed t JOIN baselines b ON t.hotel_id = b.hotel_id AND t.month = b.saved"""

STAY_PROFILE_BY_COUNTRY = _with(_STAYS, _HOTEL_MSGS) + f"""
SELECT h.country, {_counts(cls='s.stay_type')}
FROM stays s JOIN hotel_msgs h ON s.hotel_id = h.id GROUP BY h.country"""

STAY_PROFILE_BY_CITY = _with(_STAYS, _HOTEL_MSGS) + f"""
SELECT h.country, h.city, {_counts(cls='s.stay_type')}
FROM stays s JOIN hotel_msgs h ON s.hotel_id = h.id GROUP BY h.country, h.city"""

STAY_COUNTS_BY_BOOKING_WINDOW = _with(_STAYS) + f""",
timed AS (
  SELECT *, CAST(try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS booked_at FROM stays
)
SELECT hotel_id, time_bucket(INTERVAL 10 MINUTE, booked_at, TIMESTAMP '1970-01-01') AS window_start,
  time_bucket(INTERVAL 10 MINUTE, booked_at, TIMESTAMP '1970-01-01') + INTERVAL 10 MINUTE AS window_end,
  {_counts()}
FROM timed WHERE hotel_id IS NOT NULL AND booked_at IS NOT NULL GROUP BY ALL"""

STAY_BASELINE = _with(_GAPS, _CLEAN, _HOTEL_MSGS, _WEATHER_MSGS, _HOTEL_WEATHER, _ENRICHED, _BASELINE) + \
    "\nSELECT * FROM baseline"

SEEDED_BOOKINGS = _with(_GAPS, _CLEAN, _HOTEL_MSGS, _WEATHER_MSGS, _HOTEL_WEATHER, _ENRICHED, _BASELINE) + f"""
SELECT b.group_hotel_id, {', '.join(f'b.{c}_cnt' for c in _CLASSES)}, b.most_popular_stay_cnt, b.most_popular_stay_type,
  c.hotel_id, c.user_id, c.srch_ci, c.srch_co, c.srch_children_cnt
FROM clean c JOIN baseline b ON c.hotel_id = b.group_hotel_id WHERE c.date_year = 2017"""

MERGED_STAY_PROFILE = _with(_GAPS, _CLEAN, _HOTEL_MSGS, _WEATHER_MSGS, _HOTEL_WEATHER, _ENRICHED, _BASELINE,
                            _CURRENT) + "\nSELECT * FROM merged"

LATEST_PROFILE_PREVIEW = _with(_GAPS, _CLEAN, _HOTEL_MSGS, _WEATHER_MSGS, _HOTEL_WEATHER, _ENRICHED, _BASELINE,
                               _CURRENT) + """
SELECT CAST(row_number() OVER (ORDER BY most_popular_stay_cnt_new DESC, hotel_id ASC) AS INTEGER) AS rank, *
FROM merged ORDER BY most_popular_stay_cnt_new DESC, hotel_id ASC LIMIT 20"""

PARSE_TICKS = _with(_TICKS) + "\nSELECT arrival, time, symbol, value FROM ticks"

TICK_LINES_REJECTS = _with(_TICKS) + "\nSELECT arrival, line FROM tick_checked WHERE NOT ok"

TICK_LATE_DROPS = _with(_TICKS) + "\nSELECT arrival, time, symbol, value, window_start FROM tick_judged WHERE late"

TICK_WINDOW_SUMS = _with(_TICKS) + """
SELECT window_start, window_end, sum(value) AS sum FROM kept GROUP BY window_start, window_end"""

TICK_WINDOW_CHANGELOG = _with(_TICKS) + """,
touched AS (SELECT DISTINCT arrival, window_start, window_end FROM kept)
SELECT t.arrival, t.window_start, t.window_end,
  (SELECT sum(k.value) FROM kept k WHERE k.window_start = t.window_start AND k.arrival <= t.arrival) AS sum
FROM touched t"""

TICK_PRICE_BARS = _with(_TICKS) + """,
bars AS (
  SELECT symbol, window_start, window_end, arg_min(value, (time, value)) AS open, max(value) AS high, min(value) AS low,
    arg_max(value, (time, value)) AS close, count(*) AS ticks
  FROM tick_windows GROUP BY symbol, window_start, window_end
)
SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY window_start) AS previous_close FROM bars"""

TICK_WINDOW_APPEND = _with(_TICKS) + """
SELECT window_start, window_end, sum(value) AS sum FROM kept
WHERE window_end <= (SELECT max(time) FROM ticks) - INTERVAL 500 MILLISECOND
GROUP BY window_start, window_end"""

TICK_WINDOW_COMPLETE = _with(_TICKS) + """
SELECT window_start, window_end, sum(value) AS sum FROM tick_windows GROUP BY window_start, window_end"""

TICK_SUMS_BY_SYMBOL_WINDOW = _with(_TICKS) + """
SELECT symbol, window_start, window_end, sum(value) AS sum FROM kept GROUP BY symbol, window_start, window_end"""

INGEST_BOOKINGS_AVRO = "SELECT * FROM bookings"

INGEST_HOTELS_CSV = "SELECT id, name, country, city, address, latitude, longitude FROM hotels"

WEATHER_BY_DAY = "SELECT lng, lat, avg_tmpr_c, wthr_date FROM weather"

RELOADED_WEATHER_DAYS = "SELECT lng, lat, avg_tmpr_c, wthr_date FROM weather WHERE wthr_date IS NOT NULL"

WEATHER_DAY_SLICE = "SELECT lng, lat, avg_tmpr_c FROM weather WHERE wthr_date = '2016-10-01'"


# Every hotel against every measuring point.
NEAREST_WEATHER_POINT = """
WITH points AS (
  SELECT lat, lng, count(*) AS readings FROM weather
  WHERE avg_tmpr_c IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 GROUP BY lat, lng
), places AS (
  SELECT DISTINCT id, latitude, longitude FROM hotels
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), far AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - latitude) / 2), 2)
    + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(lng - longitude) / 2), 2)))) AS km
  FROM places, points
)
SELECT id, latitude, longitude, lat AS point_lat, lng AS point_lng, km AS distance_km, readings FROM far
QUALIFY row_number() OVER (PARTITION BY id, latitude, longitude ORDER BY round(km, 6), lat, lng) = 1"""

CHECKIN_FORECAST = f"""
WITH days AS (
  SELECT hotel_id, date_trunc('month', {_day("srch_ci")}) AS m FROM bookings WHERE hotel_id IS NOT NULL
), counts AS (
  SELECT hotel_id, m, count(*) AS n, pow(0.5, date_diff('month', m, DATE '2017-10-01') / 12) AS w
  FROM days WHERE m IS NOT NULL GROUP BY ALL
), past AS (SELECT * FROM counts WHERE m < DATE '2017-10-01'),
everyone AS (SELECT m, any_value(w) AS w, sum(n) AS n FROM past GROUP BY m),
ahead AS (SELECT CAST(DATE '2017-10-01' + to_months(k) AS DATE) AS month FROM (SELECT unnest([0, 1, 2]) AS k)),
shares AS (SELECT hotel_id, sum(w * n) / (SELECT sum(w * n) FROM everyone) AS share FROM past GROUP BY hotel_id),
expected AS (
  SELECT hotel_id, month, share * coalesce(
    (SELECT sum(w * n) / sum(w) FROM everyone WHERE month(m) = month(ahead.month)),
    (SELECT sum(w * n) / sum(w) FROM everyone)) AS by_share,
  FROM shares, ahead
)
SELECT e.hotel_id, e.month, by_share * (30 + coalesce(b.n, 0)) / (30 + by_share) AS expected, coalesce(a.n, 0) AS actual
FROM expected e LEFT JOIN counts a ON a.hotel_id = e.hotel_id AND a.m = e.month
LEFT JOIN counts b ON b.hotel_id = e.hotel_id AND b.m = e.month - INTERVAL 1 YEAR"""

BOOKING_LEDGER = f"""
SELECT DISTINCT ON (id) *, year({_day("srch_ci")}) AS date_year, month({_day("srch_ci")}) AS date_month FROM bookings"""


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name; jobs with equal results share one statement."""
    return {
        "hotel_idle_days": HOTEL_IDLE_DAYS,
        "booking_idle_gaps": BOOKING_IDLE_GAPS,
        "idle_days_by_month": IDLE_DAYS_BY_MONTH,
        "idle_days_as_booked": IDLE_DAYS_AS_BOOKED,
        "top_hotels_by_checkins": TOP_HOTELS_BY_CHECKINS,
        "checkins_by_city": CHECKINS_BY_CITY,
        "checkins_by_country": CHECKINS_BY_COUNTRY,
        "occupancy_by_city": OCCUPANCY_BY_CITY,
        "occupancy_by_country": OCCUPANCY_BY_COUNTRY,
        "occupancy_batch_job": OCCUPANCY_BATCH_JOB,
        "unmatched_hotel_stats": UNMATCHED_HOTEL_STATS,
        "clean_bookings": CLEAN_BOOKINGS,
        "clean_bookings_rejects": CLEAN_BOOKINGS_REJECTS,
        "checkins_by_hotel_month": CHECKINS_BY_HOTEL_MONTH,
        "bookings_per_month": BOOKINGS_PER_MONTH,
        "bookings_of_year": BOOKINGS_OF_YEAR,
        "booking_date_rejects": BOOKING_DATE_REJECTS,
        "repeated_booking_records": REPEATED_BOOKING_RECORDS,
        "read_hotel_topic": READ_HOTEL_TOPIC,
        "decode_hotel_feed": DECODE_HOTEL_FEED,
        "weather_message_rejects": WEATHER_MESSAGE_REJECTS,
        "daily_weather": DAILY_WEATHER,
        "daily_weather_stream": DAILY_WEATHER,
        "daily_weather_restart": DAILY_WEATHER,
        "daily_weather_batches": DAILY_WEATHER,
        "daily_weather_changes": DAILY_WEATHER_CHANGES,
        "hotel_weather": HOTEL_WEATHER,
        "hotel_weather_stream": HOTEL_WEATHER,
        "hotel_weather_restart": HOTEL_WEATHER,
        "hotels_without_weather": HOTELS_WITHOUT_WEATHER,
        "enriched_bookings": ENRICHED_BOOKINGS,
        "enriched_bookings_stream": ENRICHED_BOOKINGS,
        "enriched_bookings_live": ENRICHED_BOOKINGS_BY_DAY,
        "warm_day_checkins_by_city": WARM_DAY_CHECKINS_BY_CITY,
        "checkins_by_temperature_band": CHECKINS_BY_TEMPERATURE_BAND,
        "stay_weather": STAY_WEATHER,
        "nearest_weather_point": NEAREST_WEATHER_POINT,
        "checkin_forecast": CHECKIN_FORECAST,
        "booking_ledger": BOOKING_LEDGER,
        "weather_readings_per_day": WEATHER_READINGS_PER_DAY,
        "stay_class_per_booking": STAY_CLASS_PER_BOOKING,
        "stay_class_counts": STAY_CLASS_COUNTS,
        "stay_profile_by_country": STAY_PROFILE_BY_COUNTRY,
        "stay_profile_by_city": STAY_PROFILE_BY_CITY,
        "stay_counts_by_booking_window": STAY_COUNTS_BY_BOOKING_WINDOW,
        "stay_profile_by_arrival_window": STAY_PROFILE_BY_ARRIVAL_WINDOW,
        "seeded_bookings_as_of": SEEDED_BOOKINGS_AS_OF,
        "stay_baseline": STAY_BASELINE,
        "stay_baseline_stream": STAY_BASELINE,
        "seeded_bookings": SEEDED_BOOKINGS,
        "seeded_bookings_stream": SEEDED_BOOKINGS,
        "merged_stay_profile": MERGED_STAY_PROFILE,
        "merged_stay_profile_stream": MERGED_STAY_PROFILE,
        "merged_stay_profile_restart": MERGED_STAY_PROFILE,
        "stay_profile_chain": MERGED_STAY_PROFILE,
        "latest_profile_preview": LATEST_PROFILE_PREVIEW,
        "parse_ticks": PARSE_TICKS,
        "tick_lines_rejects": TICK_LINES_REJECTS,
        "tick_late_drops": TICK_LATE_DROPS,
        "tick_window_sums": TICK_WINDOW_SUMS,
        "tick_window_restart": TICK_WINDOW_SUMS,
        "tick_window_changelog": TICK_WINDOW_CHANGELOG,
        "compact_tick_changelog": TICK_WINDOW_CHANGELOG,
        "late_ticks_stream": TICK_LATE_DROPS,
        "tick_price_bars": TICK_PRICE_BARS,
        "tick_window_append": TICK_WINDOW_APPEND,
        "tick_window_complete": TICK_WINDOW_COMPLETE,
        "tick_sums_by_symbol_window": TICK_SUMS_BY_SYMBOL_WINDOW,
        "ingest_bookings_avro": INGEST_BOOKINGS_AVRO,
        "ingest_hotels_csv": INGEST_HOTELS_CSV,
        "ingest_weather_by_day": WEATHER_BY_DAY,
        "reload_weather_days": RELOADED_WEATHER_DAYS,
        "weather_day_slice": WEATHER_DAY_SLICE,
    }
