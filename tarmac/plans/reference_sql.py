"""Reference SQL (DuckDB dialect) stating what the batch jobs compute.

Each ``*_SQL`` constant is a complete query over views named after the feeds
(``flight_feed``, ``cancel_feed``, ``weather_feed``, ``airport_feed``).  The
test-suite runs them in DuckDB and compares the results with the Spark jobs:
two independent formulations of the same rules.  Surrogate keys are left out
of these statements because their assignment is free.
"""

from __future__ import annotations

# Text read as missing, strip class and decimal pattern: the same values the
# Spark expressions use (see tarmac.functions).
_TOKENS = "('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL')"
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _tok(x: str) -> str:
    return f"(CASE WHEN {x} IN {_TOKENS} THEN NULL ELSE {x} END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _name(x: str) -> str:
    return f"nullif({_strip(_tok(x))}, '')"


def _code(x: str) -> str:
    return f"upper({_name(x)})"


def _plain_code(x: str) -> str:
    return f"upper(nullif({_strip(x)}, ''))"


def _num(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_DEC}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_DATE}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"


def _day(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_DATE}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({x}, '{_DATETIME}') THEN CAST(try_strptime({x}, '%Y-%m-%d %H:%M:%S') AS DATE) END)")


def _nan(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def _clip(x: str) -> str:
    return f"(CASE WHEN {x} < 0 THEN 0.0 ELSE {x} END)"


def _round(x: str, places: int) -> str:
    """Half away from zero on the decimal value (as Spark's round does), not on the binary double."""
    return f"CAST(round(CAST({x} AS DECIMAL(38,12)), {places}) AS DOUBLE)"


def _key(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


_DELAYS = ("Dep_Delay", "Arr_Delay", "Delay_Carrier", "Delay_Weather", "Delay_NAS", "Delay_Security",
           "Delay_LastAircraft")

_PARSED_FLIGHTS = f"""
SELECT {_date('FlightDate')} AS FlightDate, {_name('Airline')} AS Airline, {_name('Tail_Number')} AS Tail_Number,
       {_code('Dep_Airport')} AS Dep_Airport, {_tok('Dep_CityName')} AS Dep_CityName,
       TRY_CAST(floor({_num('DepTime')}) AS INTEGER) AS DepTime, {_tok('DepTime_label')} AS DepTime_label,
       {_num('Dep_Delay')} AS Dep_Delay, {_code('Arr_Airport')} AS Arr_Airport, {_tok('Arr_CityName')} AS Arr_CityName,
       {_num('Arr_Delay')} AS Arr_Delay, {_num('Flight_Duration')} AS Flight_Duration,
       {_num('Delay_Carrier')} AS Delay_Carrier, {_num('Delay_Weather')} AS Delay_Weather,
       {_num('Delay_NAS')} AS Delay_NAS, {_num('Delay_Security')} AS Delay_Security,
       {_num('Delay_LastAircraft')} AS Delay_LastAircraft, received_at
FROM flight_feed"""

_STAGED_FLIGHTS = f"""
SELECT FlightDate, Airline, Tail_Number, Dep_Airport, Dep_CityName, DepTime,
       CASE WHEN floor(DepTime / 100.0) BETWEEN 0 AND 23 THEN CAST(floor(DepTime / 100.0) AS INTEGER) END AS dep_hour,
       DepTime_label, {_clip('Dep_Delay')} AS Dep_Delay, Arr_Airport, Arr_CityName, {_clip('Arr_Delay')} AS Arr_Delay,
       Flight_Duration, {_clip('Delay_Carrier')} AS Delay_Carrier, {_clip('Delay_Weather')} AS Delay_Weather,
       {_clip('Delay_NAS')} AS Delay_NAS, {_clip('Delay_Security')} AS Delay_Security,
       {_clip('Delay_LastAircraft')} AS Delay_LastAircraft, received_at
FROM (SELECT DISTINCT * FROM ({_PARSED_FLIGHTS}) p
      WHERE FlightDate IS NOT NULL AND Dep_Airport IS NOT NULL AND Airline IS NOT NULL) d"""

_KEPT_CANCELLATIONS = f"""
SELECT * FROM (
  SELECT feed_line, {_date('FlightDate')} AS FlightDate, {_name('Airline')} AS Airline,
         {_code('Dep_Airport')} AS Dep_Airport, {_name('Tail_Number')} AS Tail_Number, Cancelled, Diverted
  FROM cancel_feed) c
WHERE FlightDate IS NOT NULL AND Airline IS NOT NULL AND Dep_Airport IS NOT NULL AND Tail_Number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY FlightDate, Airline, Dep_Airport, Tail_Number ORDER BY feed_line) = 1"""


def _flag(col: str) -> str:
    s = _strip(col)
    numeric_mode = f"coalesce((SELECT bool_or(coalesce(regexp_full_match({s}, '{_DEC}'), false)) FROM kept), false)"
    as_number = f"coalesce((CASE WHEN regexp_full_match({s}, '{_DEC}') THEN TRY_CAST({s} AS DOUBLE) END) <> 0, false)"
    as_text = f"coalesce(lower({s}) IN ('1', 'y', 'yes', 'true', 't'), false)"
    return f"CASE WHEN {numeric_mode} THEN {as_number} ELSE {as_text} END"


_FLAGGED_FLIGHTS = f"""
WITH kept AS ({_KEPT_CANCELLATIONS}),
flags AS (SELECT FlightDate, Airline, Dep_Airport, Tail_Number,
                 {_flag('Cancelled')} AS is_cancelled, {_flag('Diverted')} AS is_diverted FROM kept),
staged AS ({_STAGED_FLIGHTS})
SELECT s.*, coalesce(f.is_cancelled, false) AS is_cancelled, coalesce(f.is_diverted, false) AS is_diverted
FROM staged s LEFT JOIN flags f
  ON s.FlightDate = f.FlightDate AND s.Airline = f.Airline AND s.Dep_Airport = f.Dep_Airport
 AND s.Tail_Number = f.Tail_Number"""

_STAGED_AIRPORTS = f"""
SELECT airport_id, name, city, state, country, latitude, longitude FROM (
  SELECT feed_line, {_plain_code('IATA_CODE')} AS airport_id, nullif(AIRPORT, '') AS name, nullif(CITY, '') AS city,
         nullif(STATE, '') AS state, nullif(COUNTRY, '') AS country,
         {_num('LATITUDE')} AS latitude, {_num('LONGITUDE')} AS longitude
  FROM airport_feed) a
WHERE airport_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY feed_line) = 1"""

_STAGED_WEATHER = f"""
SELECT airport_id, date, avg(tavg) AS tavg, coalesce(sum(prcp), 0.0) AS prcp, avg(wspd) AS wspd,
       avg(tmin) AS tmin, avg(tmax) AS tmax, coalesce(sum(snow), 0.0) AS snow
FROM (SELECT {_plain_code('station')} AS airport_id, {_day('time')} AS date,
             {_nan('tavg')} AS tavg, {_nan('prcp')} AS prcp, {_nan('wspd')} AS wspd,
             {_nan('tmin')} AS tmin, {_nan('tmax')} AS tmax, {_nan('snow')} AS snow
      FROM weather_feed) w
WHERE airport_id IS NOT NULL AND date IS NOT NULL
GROUP BY airport_id, date"""

_ENRICHED_FLIGHTS = f"""
WITH flagged AS ({_FLAGGED_FLIGHTS}),
weather AS ({_STAGED_WEATHER}),
airports AS ({_STAGED_AIRPORTS})
SELECT f.*, {_key('f.FlightDate')} AS date_id, w.airport_id AS weather_airport_id, w.tavg, w.prcp, w.wspd,
       w.tmin, w.tmax, w.snow, a.name AS dep_airport_name, a.city AS dep_city, a.state AS dep_state,
       a.country AS dep_country, a.latitude AS dep_latitude, a.longitude AS dep_longitude,
       coalesce(f.Dep_Delay >= 15, false) AS is_delayed_15
FROM flagged f
LEFT JOIN weather w ON w.airport_id = f.Dep_Airport AND w.date = f.FlightDate
LEFT JOIN airports a ON a.airport_id = f.Dep_Airport"""

# Fact rows without surrogate keys; weather attached by its natural key.
_FACT_ROWS = f"""
SELECT e.date_id AS flight_date_id, e.Dep_Airport AS dep_airport_id, e.Arr_Airport AS arr_airport_id,
       e.Airline AS airline_id, e.Tail_Number AS tail_number, e.DepTime_label AS dep_time_label,
       {_round('e.Dep_Delay', 2)} AS dep_delay_min, {_round('e.Arr_Delay', 2)} AS arr_delay_min,
       e.is_cancelled AS cancelled, e.is_diverted AS diverted,
       e.is_delayed_15, e.weather_airport_id,
       {_round('e.Delay_Carrier', 2)} AS carrier_delay_min, {_round('e.Delay_Weather', 2)} AS weather_delay_min,
       {_round('e.Delay_NAS', 2)} AS nas_delay_min, {_round('e.Delay_Security', 2)} AS security_delay_min,
       {_round('e.Delay_LastAircraft', 2)} AS late_aircraft_delay_min, {_round('e.tavg', 2)} AS w_tavg, {_round('e.prcp', 2)} AS w_prcp,
       {_round('e.wspd', 2)} AS w_wspd
FROM ({_ENRICHED_FLIGHTS}) e"""

_DIM_DATE = f"""
SELECT {_key('d')} AS date_id, d AS full_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) AS INTEGER) AS day_of_week, strftime(d, '%a') AS day_name,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, isodow(d) >= 6 AS is_weekend
FROM (SELECT CAST(unnest(generate_series(min(FlightDate), max(FlightDate), INTERVAL 1 DAY)) AS DATE) AS d
      FROM ({_STAGED_FLIGHTS}) s) cal"""

_STAR = f"""
SELECT f.*, d.full_date FROM ({_FACT_ROWS}) f JOIN ({_DIM_DATE}) d ON d.date_id = f.flight_date_id"""

INGEST_FLIGHTS_SQL = _STAGED_FLIGHTS
INGEST_CANCELLED_SQL = _FLAGGED_FLIGHTS
INGEST_AIRPORTS_SQL = _STAGED_AIRPORTS
INGEST_WEATHER_SQL = _STAGED_WEATHER
ENRICH_FLIGHTS_SQL = _ENRICHED_FLIGHTS

FLIGHT_REJECTS_SQL = f"""
SELECT CASE WHEN {_date('FlightDate')} IS NULL THEN 'FlightDate'
            WHEN {_code('Dep_Airport')} IS NULL THEN 'Dep_Airport'
            ELSE 'Airline' END AS reason,
       FlightDate, Airline, Dep_Airport, Arr_Airport, Tail_Number, Dep_Delay, received_at
FROM flight_feed
WHERE {_date('FlightDate')} IS NULL OR {_code('Dep_Airport')} IS NULL OR {_name('Airline')} IS NULL"""

DELAYS_DAILY_SQL = f"""
SELECT {_key('FlightDate')} AS date_id, FlightDate, Dep_Airport, Airline, count(*) AS total_flights,
       avg(Dep_Delay) AS avg_dep_delay_min, CAST(count_if(coalesce(Dep_Delay >= 15, false)) AS BIGINT) AS delayed_15_count,
       count_if(coalesce(Dep_Delay >= 15, false)) / count(*) AS delayed_15_rate
FROM ({_STAGED_FLIGHTS}) s
GROUP BY FlightDate, Dep_Airport, Airline"""

CANCELLATIONS_DAILY_SQL = f"""
SELECT {_key('FlightDate')} AS date_id, FlightDate, Dep_Airport, count(*) AS total_flights,
       CAST(count_if(is_cancelled) AS BIGINT) AS cancelled_count, CAST(count_if(is_diverted) AS BIGINT) AS diverted_count,
       count_if(is_cancelled) / count(*) AS cancelled_rate, count_if(is_diverted) / count(*) AS diverted_rate
FROM ({_FLAGGED_FLIGHTS}) f
GROUP BY FlightDate, Dep_Airport"""

DIM_DATE_SQL = _DIM_DATE

DIM_AIRPORT_SQL = f"""
SELECT airport_id, name, city, state, country, CAST(round(CAST(latitude AS DECIMAL(38,12)), 6) AS DECIMAL(9,6)) AS latitude,
       CAST(round(CAST(longitude AS DECIMAL(38,12)), 6) AS DECIMAL(9,6)) AS longitude
FROM ({_STAGED_AIRPORTS}) a"""

DIM_AIRLINE_SQL = f"""
SELECT DISTINCT Airline AS airline_id, Airline AS airline_name FROM ({_STAGED_FLIGHTS}) s"""

DATE_BOUNDS_SQL = f"""
SELECT min(full_date) AS min_date, max(full_date) AS max_date FROM ({_DIM_DATE}) d"""

DELAY_OVERVIEW_SQL = f"""
SELECT full_date AS date, avg(CAST(dep_delay_min AS DOUBLE)) AS avg_dep_delay, count(*) AS num_flights,
       CAST(count_if(is_delayed_15) AS BIGINT) AS delayed_15, count_if(is_delayed_15) / count(*) AS delay_rate
FROM ({_STAR}) s
GROUP BY full_date"""

DELAY_HISTOGRAM_SQL = f"""
WITH vals AS (SELECT avg_dep_delay AS v FROM ({DELAY_OVERVIEW_SQL}) o WHERE avg_dep_delay IS NOT NULL),
stats AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n, (max(v) - min(v)) / 40.0 AS w FROM vals),
binned AS (SELECT CASE WHEN stats.hi > stats.lo THEN least(CAST(floor((v - stats.lo) / stats.w) AS BIGINT) + 1, 40)
                       ELSE 1 END AS b FROM vals, stats),
counts AS (SELECT b, count(*) AS c FROM binned GROUP BY b),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 41))
SELECT bin,
       CASE WHEN stats.hi > stats.lo THEN stats.lo + (bin - 1) * stats.w ELSE stats.lo END AS bin_start,
       CASE WHEN stats.hi > stats.lo THEN stats.lo + bin * stats.w ELSE stats.lo END AS bin_end,
       CAST(coalesce(counts.c, 0) AS BIGINT) AS num_days
FROM bins CROSS JOIN stats LEFT JOIN counts ON counts.b = bins.bin
WHERE stats.n > 0 AND (stats.hi > stats.lo OR bin = 1)"""

_WEATHER_IMPACT_AGG = """
       avg(CAST(dep_delay_min AS DOUBLE)) AS avg_dep_delay, count(*) AS num_flights,
       CAST(count_if(dep_delay_min >= 15) AS BIGINT) AS delayed_thr,
       avg(w_tavg) AS tavg, avg(w_prcp) AS prcp, avg(w_wspd) AS wspd,
       count_if(dep_delay_min >= 15) / count(*) AS delay_rate"""

WEATHER_IMPACT_SQL = f"""
SELECT * FROM (
  SELECT full_date AS date, {_WEATHER_IMPACT_AGG}
  FROM ({_STAR}) s WHERE dep_delay_min IS NOT NULL
  GROUP BY full_date) g
WHERE num_flights >= 10 AND avg_dep_delay IS NOT NULL AND delay_rate IS NOT NULL AND tavg IS NOT NULL
  AND prcp IS NOT NULL AND wspd IS NOT NULL"""

WEATHER_IMPACT_BY_AIRPORT_SQL = f"""
SELECT * FROM (
  SELECT dep_airport_id AS airport_id, full_date AS date, {_WEATHER_IMPACT_AGG}
  FROM ({_STAR}) s WHERE dep_delay_min IS NOT NULL
  GROUP BY dep_airport_id, full_date) g
WHERE num_flights >= 10 AND avg_dep_delay IS NOT NULL AND delay_rate IS NOT NULL AND tavg IS NOT NULL
  AND prcp IS NOT NULL AND wspd IS NOT NULL"""

_FEATURES = ("avg_dep_delay", "delay_rate", "tavg", "prcp", "wspd")


def _corr_cells(group: str) -> str:
    cells = []
    for x in _FEATURES:
        for y in _FEATURES:
            if x == y:
                expr = f"CASE WHEN count({x}) >= 2 AND stddev_pop({x}) > 0 THEN 1.0 END"
            else:
                expr = (f"CASE WHEN count(*) >= 2 AND stddev_pop({x}) > 0 AND stddev_pop({y}) > 0 THEN "
                        f"greatest(-1.0, least(1.0, covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})))) END")
            cells.append(f"SELECT {group}'{x}' AS feature_x, '{y}' AS feature_y, {expr} AS corr FROM src"
                         + (" GROUP BY airport_id" if group else ""))
    return "\nUNION ALL\n".join(cells)


WEATHER_CORRELATION_SQL = f"WITH src AS ({WEATHER_IMPACT_SQL})\n" + _corr_cells("")
WEATHER_CORRELATION_BY_AIRPORT_SQL = f"WITH src AS ({WEATHER_IMPACT_BY_AIRPORT_SQL})\n" + _corr_cells("airport_id, ")


def _disruption(key: str, minimum: int) -> str:
    return f"""
SELECT {key} AS category, count(*) AS num_flights, CAST(count_if(cancelled) AS BIGINT) AS num_cancelled,
       CAST(count_if(diverted) AS BIGINT) AS num_diverted, count_if(cancelled) / count(*) AS cxl_rate,
       count_if(diverted) / count(*) AS div_rate
FROM ({_STAR}) s
GROUP BY {key}
HAVING count(*) >= {minimum}"""


DISRUPTION_BY_AIRPORT_SQL = _disruption("dep_airport_id", 50)
DISRUPTION_BY_AIRLINE_SQL = _disruption("airline_id", 50)

DISRUPTION_RATES_LONG_SQL = f"""
SELECT 'airport' AS level, category, 'Cancellation Rate' AS metric, cxl_rate AS rate FROM ({DISRUPTION_BY_AIRPORT_SQL}) a
UNION ALL SELECT 'airport', category, 'Diversion Rate', div_rate FROM ({DISRUPTION_BY_AIRPORT_SQL}) a
UNION ALL SELECT 'airline', category, 'Cancellation Rate', cxl_rate FROM ({DISRUPTION_BY_AIRLINE_SQL}) b
UNION ALL SELECT 'airline', category, 'Diversion Rate', div_rate FROM ({DISRUPTION_BY_AIRLINE_SQL}) b"""

AIRLINE_PERFORMANCE_SQL = f"""
SELECT airline_id, airline_id AS airline_name, count(*) AS num_flights,
       avg(CAST(dep_delay_min AS DOUBLE)) AS avg_dep_delay, CAST(count_if(is_delayed_15) AS BIGINT) AS delayed_15,
       CAST(count_if(cancelled) AS BIGINT) AS num_cancelled, count_if(is_delayed_15) / count(*) AS delay_rate,
       count_if(cancelled) / count(*) AS cxl_rate
FROM ({_STAR}) s
GROUP BY airline_id
HAVING count(*) >= 200"""

ROUTE_PUNCTUALITY_SQL = f"""
SELECT dep_airport_id, arr_airport_id, count(*) AS num_flights, avg(CAST(arr_delay_min AS DOUBLE)) AS avg_arr_delay,
       count(*) FILTER (WHERE arr_delay_min >= 15) AS late_arrivals
FROM ({_STAR}) s
WHERE arr_airport_id IS NOT NULL
GROUP BY dep_airport_id, arr_airport_id"""

AIRLINE_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_dep_delay DESC NULLS LAST, airline_id ASC) AS INTEGER) AS rank,
       airline_id, coalesce(airline_name, airline_id) AS airline_display, avg_dep_delay AS metric_value, num_flights
FROM ({AIRLINE_PERFORMANCE_SQL}) p"""

AIRPORT_OPTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY airport_id) AS INTEGER) AS position, airport_id AS value,
       CASE WHEN name IS NULL THEN airport_id ELSE airport_id || ' – ' || name END AS label
FROM ({_STAGED_AIRPORTS}) a"""

AIRLINE_OPTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY airline_id) AS INTEGER) AS position, airline_id AS value,
       coalesce(airline_name, airline_id) AS label
FROM ({DIM_AIRLINE_SQL}) a"""

DEPARTURE_LABELS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY dep_time_label) AS INTEGER) AS position, dep_time_label
FROM (SELECT DISTINCT DepTime_label AS dep_time_label FROM ({_STAGED_FLIGHTS}) s WHERE DepTime_label IS NOT NULL) l"""

AIRPORT_DAILY_DELAY_SQL = f"""
SELECT dep_airport_id AS airport_id, full_date AS date, avg(CAST(dep_delay_min AS DOUBLE)) AS avg_dep_delay,
       count(*) AS num_flights
FROM ({_STAR}) s WHERE dep_delay_min IS NOT NULL
GROUP BY dep_airport_id, full_date"""

ROLLING_STATS_SQL = f"""
SELECT airport_id, date, avg_dep_delay, num_flights, CAST(count(*) OVER w AS INTEGER) AS n_in_window,
       CASE WHEN count(*) OVER w >= 10 THEN avg(avg_dep_delay) OVER w END AS rolling_mean,
       CASE WHEN count(*) OVER w >= 10 THEN stddev_pop(avg_dep_delay) OVER w END AS rolling_std
FROM ({AIRPORT_DAILY_DELAY_SQL}) d
WINDOW w AS (PARTITION BY airport_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

ROLLING_ZSCORE_SQL = f"""
SELECT airport_id, date, avg_dep_delay, num_flights,
       CASE WHEN rolling_std IS NULL OR rolling_std = 0 THEN 0.0
            ELSE (avg_dep_delay - rolling_mean) / rolling_std END AS z_score
FROM ({ROLLING_STATS_SQL}) r"""

ALL_AIRPORT_ANOMALIES_SQL = f"""
SELECT airport_id, date, avg_dep_delay, num_flights, z_score, abs(z_score) > 3.0 AS is_anomaly
FROM ({ROLLING_ZSCORE_SQL}) z WHERE num_flights >= 20"""

_BUSIEST = f"""
(SELECT dep_airport_id FROM ({_FACT_ROWS}) f GROUP BY dep_airport_id ORDER BY count(*) DESC, dep_airport_id LIMIT 1)"""

DETECT_ANOMALIES_SQL = f"""
SELECT date, avg_dep_delay, num_flights, z_score, is_anomaly
FROM ({ALL_AIRPORT_ANOMALIES_SQL}) a WHERE airport_id = {_BUSIEST}"""

ANOMALY_DAYS_SQL = f"""
SELECT date, avg_dep_delay, num_flights, z_score FROM ({DETECT_ANOMALIES_SQL}) d WHERE is_anomaly"""

ANOMALY_PREVIEW_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS position, date, avg_dep_delay, num_flights, z_score,
         count(*) OVER () AS total_anomalies
  FROM ({ANOMALY_DAYS_SQL}) a) p
WHERE position <= 20"""

STRATIFIED_SPLIT_SQL = f"""
WITH rows AS (
  SELECT is_delayed_15 FROM ({_FACT_ROWS}) f
  JOIN ({_DIM_DATE}) d ON d.date_id = f.flight_date_id
  WHERE dep_airport_id IS NOT NULL AND arr_airport_id IS NOT NULL AND airline_id IS NOT NULL
    AND dep_time_label IS NOT NULL AND w_tavg IS NOT NULL AND w_prcp IS NOT NULL AND w_wspd IS NOT NULL),
counts AS (SELECT count(*) AS n, count_if(is_delayed_15) AS p FROM rows),
quota AS (
  SELECT n, p, CAST(ceil(0.2 * n) AS BIGINT) AS v,
         CAST(floor(ceil(0.2 * n) * p / n) AS BIGINT) AS vp0,
         CAST(floor(ceil(0.2 * n) * (n - p) / n) AS BIGINT) AS vn0,
         ceil(0.2 * n) * p / n - floor(ceil(0.2 * n) * p / n) AS fp,
         ceil(0.2 * n) * (n - p) / n - floor(ceil(0.2 * n) * (n - p) / n) AS fn
  FROM counts WHERE n > 0),
final AS (
  SELECT n, p, vp0 + CASE WHEN v - vp0 - vn0 > 0 AND fp >= fn THEN v - vp0 - vn0 ELSE 0 END AS vp,
         vn0 + CASE WHEN v - vp0 - vn0 > 0 AND fp < fn THEN v - vp0 - vn0 ELSE 0 END AS vn
  FROM quota)
SELECT split, is_delayed_15, rows FROM (
  SELECT 'valid' AS split, true AS is_delayed_15, vp AS rows FROM final
  UNION ALL SELECT 'valid', false, vn FROM final
  UNION ALL SELECT 'train', true, p - vp FROM final
  UNION ALL SELECT 'train', false, n - p - vn FROM final) s
WHERE rows > 0"""


def _long(rows: list[tuple[str, str, str]], head: str = "table_name, column_name, violations") -> str:
    """UNION ALL of (table, column, count expression over a source) rows."""
    parts = [f"SELECT '{t}' AS {head.split(', ')[0]}, '{c}' AS {head.split(', ')[1]}, "
             f"CAST({expr} AS BIGINT) AS {head.split(', ')[2]} FROM {src}" for t, c, expr, src in rows]
    return "\nUNION ALL\n".join(parts)


_CODE_BAD = "count_if({c} IS NULL OR NOT regexp_full_match({c}, '[A-Z]{{3}}'))"

CHECK_CODE_FORMAT_SQL = _long([
    ("ingest_flights", "Dep_Airport", _CODE_BAD.format(c="Dep_Airport"), f"({_STAGED_FLIGHTS}) s"),
    ("ingest_flights", "Arr_Airport", _CODE_BAD.format(c="Arr_Airport"), f"({_STAGED_FLIGHTS}) s"),
    ("ingest_airports", "airport_id", _CODE_BAD.format(c="airport_id"), f"({_STAGED_AIRPORTS}) a"),
    ("ingest_weather", "airport_id", _CODE_BAD.format(c="airport_id"), f"({_STAGED_WEATHER}) w"),
])

CHECK_NON_NEGATIVE_SQL = _long(
    [("flight_feed", c, f"count_if({_num(c)} < 0)", "flight_feed") for c in _DELAYS]
    + [("ingest_flights", c, f"count_if({c} < 0)", f"({_STAGED_FLIGHTS}) s") for c in _DELAYS])

_FACT_NOT_NULL_SOURCE = f"({_FACT_ROWS}) f"

CHECK_NOT_NULL_SQL = _long([
    ("flight_feed", "FlightDate", f"count_if({_date('FlightDate')} IS NULL)", "flight_feed"),
    ("flight_feed", "Dep_Airport", f"count_if({_code('Dep_Airport')} IS NULL)", "flight_feed"),
    ("flight_feed", "Airline", f"count_if({_name('Airline')} IS NULL)", "flight_feed"),
    ("cancel_feed", "FlightDate", f"count_if({_date('FlightDate')} IS NULL)", "cancel_feed"),
    ("cancel_feed", "Airline", f"count_if({_name('Airline')} IS NULL)", "cancel_feed"),
    ("cancel_feed", "Dep_Airport", f"count_if({_code('Dep_Airport')} IS NULL)", "cancel_feed"),
    ("cancel_feed", "Tail_Number", f"count_if({_name('Tail_Number')} IS NULL)", "cancel_feed"),
    ("weather_feed", "station", f"count_if({_code('station')} IS NULL)", "weather_feed"),
    ("weather_feed", "time", f"count_if({_day('time')} IS NULL)", "weather_feed"),
    ("airport_feed", "IATA_CODE", f"count_if({_code('IATA_CODE')} IS NULL)", "airport_feed"),
    # flight_id is a generated key and never NULL.
    ("fact_flights", "flight_id", "count_if(false)", _FACT_NOT_NULL_SOURCE),
    ("fact_flights", "flight_date_id", "count_if(flight_date_id IS NULL)", _FACT_NOT_NULL_SOURCE),
    ("fact_flights", "dep_airport_id", "count_if(dep_airport_id IS NULL)", _FACT_NOT_NULL_SOURCE),
    ("fact_flights", "airline_id", "count_if(airline_id IS NULL)", _FACT_NOT_NULL_SOURCE),
    ("fact_flights", "cancelled", "count_if(cancelled IS NULL)", _FACT_NOT_NULL_SOURCE),
    ("fact_flights", "diverted", "count_if(diverted IS NULL)", _FACT_NOT_NULL_SOURCE),
    ("fact_flights", "is_delayed_15", "count_if(is_delayed_15 IS NULL)", _FACT_NOT_NULL_SOURCE),
])

_ENRICHED_SOURCE = f"({_ENRICHED_FLIGHTS}) e"
_DIM_AIRLINE_SOURCE = f"(SELECT DISTINCT Airline AS airline_id FROM ({_STAGED_FLIGHTS}) s) a"


def _over(c: str, limit: int) -> str:
    return f"count_if(length({c}) > {limit})"


def _big(c: str, places: int, limit: float) -> str:
    return f"count_if(abs(round(CAST({c} AS DECIMAL(38,12)), {places})) >= {limit})"


CHECK_TYPE_BOUNDS_SQL = _long(
    [("dim_airport", "airport_id", _over("airport_id", 50), f"({_STAGED_AIRPORTS}) a"),
     ("dim_airport", "latitude", _big("latitude", 6, 1000), f"({_STAGED_AIRPORTS}) a"),
     ("dim_airport", "longitude", _big("longitude", 6, 1000), f"({_STAGED_AIRPORTS}) a"),
     ("dim_weather", "airport_id", _over("airport_id", 50), f"({_STAGED_WEATHER}) w"),
     ("dim_weather", "tavg", _big("tavg", 2, 1000), f"({_STAGED_WEATHER}) w"),
     ("dim_weather", "prcp", _big("prcp", 2, 10000), f"({_STAGED_WEATHER}) w"),
     ("dim_weather", "wspd", _big("wspd", 2, 1000), f"({_STAGED_WEATHER}) w"),
     ("dim_airline", "airline_id", _over("airline_id", 50), _DIM_AIRLINE_SOURCE),
     ("fact_flights", "dep_airport_id", _over("Dep_Airport", 50), _ENRICHED_SOURCE),
     ("fact_flights", "arr_airport_id", _over("Arr_Airport", 50), _ENRICHED_SOURCE),
     ("fact_flights", "airline_id", _over("Airline", 50), _ENRICHED_SOURCE),
     ("fact_flights", "tail_number", _over("Tail_Number", 20), _ENRICHED_SOURCE),
     ("fact_flights", "dep_time_label", _over("DepTime_label", 10), _ENRICHED_SOURCE)]
    + [("fact_flights", dst, _big(src, 2, 10000), _ENRICHED_SOURCE) for dst, src in (
        ("dep_delay_min", "Dep_Delay"), ("arr_delay_min", "Arr_Delay"), ("carrier_delay_min", "Delay_Carrier"),
        ("weather_delay_min", "Delay_Weather"), ("nas_delay_min", "Delay_NAS"),
        ("security_delay_min", "Delay_Security"), ("late_aircraft_delay_min", "Delay_LastAircraft"))])

_AUDIT_PARSED = f"({_PARSED_FLIGHTS}) p"
_AUDIT_CANCEL = (f"(SELECT {_date('FlightDate')} AS d, {_name('Airline')} AS a, {_code('Dep_Airport')} AS ap, "
                 f"{_name('Tail_Number')} AS t FROM cancel_feed) c")
_AUDIT_FLIGHTS_MISSING = "FlightDate IS NULL OR Dep_Airport IS NULL OR Airline IS NULL"
_AUDIT_CANCEL_MISSING = "d IS NULL OR a IS NULL OR ap IS NULL OR t IS NULL"

STAGE_AUDIT_SQL = _long([
    ("ingest_flights", "rows_read", "count(*)", _AUDIT_PARSED),
    ("ingest_flights", "dropped_missing_keys", f"count_if({_AUDIT_FLIGHTS_MISSING})", _AUDIT_PARSED),
    ("ingest_flights", "duplicates_removed",
     f"count_if(NOT ({_AUDIT_FLIGHTS_MISSING})) - (SELECT count(*) FROM ({_STAGED_FLIGHTS}) s)", _AUDIT_PARSED),
    ("ingest_flights", "rows_written", "count(*)", f"({_STAGED_FLIGHTS}) s"),
    ("ingest_cancelled", "rows_read", "count(*)", _AUDIT_CANCEL),
    ("ingest_cancelled", "dropped_missing_keys", f"count_if({_AUDIT_CANCEL_MISSING})", _AUDIT_CANCEL),
    ("ingest_cancelled", "duplicate_keys_removed",
     f"count_if(NOT ({_AUDIT_CANCEL_MISSING})) - (SELECT count(*) FROM ({_KEPT_CANCELLATIONS}) k)", _AUDIT_CANCEL),
    ("ingest_cancelled", "flights_matched",
     "count(*)", f"({_STAGED_FLIGHTS}) s WHERE EXISTS (SELECT 1 FROM ({_KEPT_CANCELLATIONS}) k "
                 "WHERE k.FlightDate = s.FlightDate AND k.Airline = s.Airline AND k.Dep_Airport = s.Dep_Airport "
                 "AND k.Tail_Number = s.Tail_Number)"),
    ("ingest_airports", "rows_read", "count(*)", "airport_feed"),
    ("ingest_airports", "dropped_blank_codes", f"count_if({_plain_code('IATA_CODE')} IS NULL)", "airport_feed"),
    ("ingest_airports", "duplicate_codes_removed",
     f"count_if({_plain_code('IATA_CODE')} IS NOT NULL) - (SELECT count(*) FROM ({_STAGED_AIRPORTS}) a)",
     "airport_feed"),
    ("ingest_airports", "rows_written", "count(*)", f"({_STAGED_AIRPORTS}) a"),
    ("ingest_weather", "rows_read", "count(*)", "weather_feed"),
    ("ingest_weather", "dropped_missing_keys",
     f"count_if({_plain_code('station')} IS NULL OR {_day('time')} IS NULL)", "weather_feed"),
    ("ingest_weather", "rows_written", "count(*)", f"({_STAGED_WEATHER}) w"),
    ("enrich_flights", "weather_matched", "count_if(weather_airport_id IS NOT NULL)", _ENRICHED_SOURCE),
    ("enrich_flights", "airport_matched",
     "count(*)", f"({_STAGED_FLIGHTS}) s WHERE Dep_Airport IN (SELECT airport_id FROM ({_STAGED_AIRPORTS}) a)"),
], head="stage, metric, value")

_NULL_PROTECTED = ("FlightDate", "Dep_Airport", "Arr_Airport", "Airline", "Dep_Delay", "Arr_Delay", "is_cancelled",
                   "is_diverted", "date_id", "is_delayed_15")


def _all_null(table: str, source: str, columns: tuple[str, ...], doubles: tuple[str, ...]) -> str:
    cells = []
    for c in columns:
        if c in _NULL_PROTECTED:
            continue
        present = f"count_if({c} IS NOT NULL AND NOT isnan({c}))" if c in doubles else f"count({c})"
        cells.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name FROM {source} "
                     f"HAVING count(*) > 0 AND {present} = 0")
    return "\nUNION ALL\n".join(cells)


_STAGED_COLS = ("FlightDate", "Airline", "Tail_Number", "Dep_Airport", "Dep_CityName", "DepTime", "dep_hour",
                "DepTime_label", "Dep_Delay", "Arr_Airport", "Arr_CityName", "Arr_Delay", "Flight_Duration",
                "Delay_Carrier", "Delay_Weather", "Delay_NAS", "Delay_Security", "Delay_LastAircraft", "received_at")
_STAGED_DOUBLES = ("Dep_Delay", "Arr_Delay", "Flight_Duration", "Delay_Carrier", "Delay_Weather", "Delay_NAS",
                   "Delay_Security", "Delay_LastAircraft", "tavg", "prcp", "wspd", "tmin", "tmax", "snow",
                   "latitude", "longitude", "dep_latitude", "dep_longitude")
_ENRICHED_COLS = _STAGED_COLS + ("is_cancelled", "is_diverted", "date_id", "weather_airport_id", "tavg", "prcp",
                                 "wspd", "tmin", "tmax", "snow", "dep_airport_name", "dep_city", "dep_state",
                                 "dep_country", "dep_latitude", "dep_longitude", "is_delayed_15")

CHECK_ALL_NULL_COLUMNS_SQL = "\nUNION ALL\n".join([
    _all_null("ingest_flights", f"({_STAGED_FLIGHTS}) s", _STAGED_COLS, _STAGED_DOUBLES),
    _all_null("ingest_cancelled", f"({_FLAGGED_FLIGHTS}) f", _STAGED_COLS + ("is_cancelled", "is_diverted"),
              _STAGED_DOUBLES),
    _all_null("ingest_airports", f"({_STAGED_AIRPORTS}) a",
              ("airport_id", "name", "city", "state", "country", "latitude", "longitude"), _STAGED_DOUBLES),
    _all_null("ingest_weather", f"({_STAGED_WEATHER}) w",
              ("airport_id", "date", "tavg", "prcp", "wspd", "tmin", "tmax", "snow"), _STAGED_DOUBLES),
    _all_null("enrich_flights", _ENRICHED_SOURCE, _ENRICHED_COLS, _STAGED_DOUBLES),
])


_CAUSES = (("carrier", "carrier_delay_min"), ("weather", "weather_delay_min"), ("nas", "nas_delay_min"),
           ("security", "security_delay_min"), ("late_aircraft", "late_aircraft_delay_min"))

DELAY_CAUSES_BY_AIRLINE_SQL = f"""
WITH per AS (
  SELECT airline_id, {", ".join(f"count_if({c} > 0) AS n_{k}, coalesce(sum({c}), 0.0) AS m_{k}" for k, c in _CAUSES)}
  FROM ({_STAR}) s GROUP BY airline_id)
""" + "\nUNION ALL\n".join(
    f"SELECT airline_id, '{k}' AS cause, CAST(n_{k} AS BIGINT) AS flights_with_cause, m_{k} AS cause_minutes, "
    f"CASE WHEN ({' + '.join(f'm_{kk}' for kk, _ in _CAUSES)}) = 0 THEN NULL "
    f"ELSE m_{k} / ({' + '.join(f'm_{kk}' for kk, _ in _CAUSES)}) END AS share FROM per"
    for k, _ in _CAUSES)


def _dups(table: str, keys: str, source: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{keys}' AS key_columns, CAST(count(*) AS BIGINT) AS violations "
            f"FROM (SELECT {keys} FROM {source} GROUP BY {keys} HAVING count(*) > 1) d")


_WEATHER_KEYS = f"(SELECT airport_id, {_key('date')} AS date_id FROM ({_STAGED_WEATHER}) w) wk"
_CANCEL_KEYS = (f"(SELECT {_date('FlightDate')} AS FlightDate, {_name('Airline')} AS Airline, "
                f"{_code('Dep_Airport')} AS Dep_Airport, {_name('Tail_Number')} AS Tail_Number FROM cancel_feed) c "
                "WHERE FlightDate IS NOT NULL AND Airline IS NOT NULL AND Dep_Airport IS NOT NULL "
                "AND Tail_Number IS NOT NULL")

# Surrogate keys (weather_id, flight_id) are dense numbers 1..n and so never repeat.
CHECK_UNIQUE_SQL = "\nUNION ALL\n".join([
    _dups("dim_date", "date_id", f"({_DIM_DATE}) d"),
    _dups("dim_airport", "airport_id", f"({_STAGED_AIRPORTS}) a"),
    _dups("dim_airline", "airline_id", _DIM_AIRLINE_SOURCE),
    "SELECT 'dim_weather' AS table_name, 'weather_id' AS key_columns, CAST(0 AS BIGINT) AS violations",
    _dups("dim_weather", "airport_id,date_id", _WEATHER_KEYS),
    "SELECT 'fact_flights' AS table_name, 'flight_id' AS key_columns, CAST(0 AS BIGINT) AS violations",
    _dups("airport_feed", "IATA_CODE",
          f"(SELECT {_plain_code('IATA_CODE')} AS IATA_CODE FROM airport_feed) a WHERE IATA_CODE IS NOT NULL"),
    _dups("cancel_feed", "FlightDate,Airline,Dep_Airport,Tail_Number", _CANCEL_KEYS),
])


def _orphans(child: str, parent: str, source: str, col: str, keys: str) -> str:
    return (f"SELECT '{child}' AS child, '{parent}' AS parent, CAST(count(*) AS BIGINT) AS violations "
            f"FROM {source} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT k FROM {keys})")


_AIRPORT_KEYS = f"(SELECT airport_id AS k FROM ({_STAGED_AIRPORTS}) a) ak"
_DATE_KEYS = f"(SELECT date_id AS k FROM ({_DIM_DATE}) d) dk"

# weather_id is set by joining the weather rows themselves, so it always resolves.
CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join([
    _orphans("fact_flights.flight_date_id", "dim_date.date_id", _FACT_NOT_NULL_SOURCE, "flight_date_id", _DATE_KEYS),
    _orphans("fact_flights.dep_airport_id", "dim_airport.airport_id", _FACT_NOT_NULL_SOURCE, "dep_airport_id",
             _AIRPORT_KEYS),
    _orphans("fact_flights.arr_airport_id", "dim_airport.airport_id", _FACT_NOT_NULL_SOURCE, "arr_airport_id",
             _AIRPORT_KEYS),
    _orphans("fact_flights.airline_id", "dim_airline.airline_id", _FACT_NOT_NULL_SOURCE, "airline_id",
             f"(SELECT airline_id AS k FROM {_DIM_AIRLINE_SOURCE}) lk"),
    "SELECT 'fact_flights.weather_id' AS child, 'dim_weather.weather_id' AS parent, CAST(0 AS BIGINT) AS violations",
    _orphans("dim_weather.airport_id", "dim_airport.airport_id", _WEATHER_KEYS, "airport_id", _AIRPORT_KEYS),
    _orphans("dim_weather.date_id", "dim_date.date_id", _WEATHER_KEYS, "date_id", _DATE_KEYS),
])

_DEPARTURES = f"""
SELECT Dep_Airport AS airport_id, {_round('Dep_Delay', 2)} AS delay,
       count(*) OVER (PARTITION BY Dep_Airport ORDER BY {_round('Dep_Delay', 2)}) AS up_to,
       count(*) OVER (PARTITION BY Dep_Airport) AS total
FROM ({_STAGED_FLIGHTS}) s WHERE Dep_Delay IS NOT NULL"""

DELAY_PERCENTILES_SQL = f"""
SELECT airport_id, count(*) AS num_flights,
       {", ".join(f"min(delay) FILTER (up_to * 100 >= total * {p}) AS p{p}" for p in (50, 90, 95, 99))}, max(delay) AS max_delay
FROM ({_DEPARTURES}) d GROUP BY airport_id"""

DELAY_PROPAGATION_SQL = f"""
WITH flights AS (
  SELECT Tail_Number, FlightDate, Airline, Dep_Delay >= 15 AS late,
         ((DepTime // 100 * 60 + DepTime % 100 - Dep_Delay) % 1440 + 1440) % 1440 AS minute
  FROM (SELECT DISTINCT * FROM ({_PARSED_FLIGHTS}) p
        WHERE FlightDate IS NOT NULL AND Dep_Airport IS NOT NULL AND Airline IS NOT NULL) d
  WHERE Tail_Number IS NOT NULL AND Dep_Delay IS NOT NULL AND DepTime BETWEEN 0 AND 2400 AND DepTime % 100 < 60),
before AS (
  SELECT f.Airline, f.late, (SELECT arg_max(m.late, m.minute) FROM (
           SELECT minute, bool_or(late) AS late FROM flights g
           WHERE g.Tail_Number = f.Tail_Number AND g.FlightDate = f.FlightDate AND g.minute < f.minute GROUP BY minute) m) AS after
  FROM flights f)
SELECT Airline, count(*) FILTER (after) AS after_late, count(*) FILTER (after AND late) AS late_after_late,
       count(*) FILTER (NOT after) AS after_on_time, count(*) FILTER (NOT after AND late) AS late_after_on_time
FROM before WHERE after IS NOT NULL GROUP BY Airline"""

UNLISTED_CANCELLATIONS_SQL = f"""
WITH kept AS ({_KEPT_CANCELLATIONS})
SELECT feed_line, FlightDate, Airline, Dep_Airport, Tail_Number, {_flag('Cancelled')} AS is_cancelled, {_flag('Diverted')} AS is_diverted
FROM kept k WHERE NOT EXISTS (
  SELECT 1 FROM ({_STAGED_FLIGHTS}) s WHERE s.FlightDate = k.FlightDate AND s.Airline = k.Airline
    AND s.Dep_Airport = k.Dep_Airport AND s.Tail_Number = k.Tail_Number)"""

_REPORT_COLUMNS = sorted(("Airline", "Dep_CityName", "DepTime_label", "Arr_Airport", "Arr_CityName", "Flight_Duration", "received_at", *_DELAYS))

REPEATED_REPORTS_SQL = f"""
WITH reports AS (SELECT DISTINCT * FROM ({_PARSED_FLIGHTS}) p
                 WHERE FlightDate IS NOT NULL AND Dep_Airport IS NOT NULL AND Airline IS NOT NULL)
SELECT FlightDate, Tail_Number, Dep_Airport, DepTime, count(*) AS num_reports,
       list_filter([{", ".join(f"CASE WHEN count(DISTINCT [{c}]) > 1 THEN '{c}' END" for c in _REPORT_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS differing
FROM reports WHERE Tail_Number IS NOT NULL AND DepTime IS NOT NULL
GROUP BY FlightDate, Tail_Number, Dep_Airport, DepTime HAVING count(*) > 1"""

AIRLINE_VS_PEERS_SQL = f"""
WITH flights AS (
  SELECT row_number() OVER () AS id, FlightDate, Dep_Airport, DepTime_label, Airline, {_round('Dep_Delay', 2)} AS delay,
         CAST(Dep_Delay >= 15 AS INTEGER) AS late
  FROM ({_STAGED_FLIGHTS}) s WHERE Dep_Delay IS NOT NULL AND DepTime_label IS NOT NULL),
compared AS (
  SELECT f.id, f.Airline, f.delay, f.late, avg(p.late) AS peer_late, avg(p.delay) AS peer_delay
  FROM flights f JOIN flights p ON p.FlightDate = f.FlightDate AND p.Dep_Airport = f.Dep_Airport
   AND p.DepTime_label = f.DepTime_label AND p.Airline <> f.Airline
  GROUP BY f.id, f.Airline, f.delay, f.late)
SELECT Airline AS airline_id, count(*) AS num_flights, CAST(sum(late) AS BIGINT) AS delayed_15,
       sum(peer_late) AS expected_delayed_15, avg(delay) AS avg_dep_delay, avg(peer_delay) AS avg_peer_delay
FROM compared GROUP BY Airline"""

DELAYS_DAILY_HISTORY_SQL = f"""
WITH flights AS (SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received FROM ({_STAGED_FLIGHTS}) s),
states AS (SELECT DISTINCT FlightDate, Dep_Airport, Airline, received AS valid_from FROM flights)
SELECT s.FlightDate, s.Dep_Airport, s.Airline, s.valid_from,
       CAST(lead(s.valid_from) OVER (PARTITION BY s.FlightDate, s.Dep_Airport, s.Airline ORDER BY s.valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
       count(*) AS total_flights, avg(Dep_Delay) AS avg_dep_delay_min,
       CAST(count_if(coalesce(Dep_Delay >= 15, false)) AS BIGINT) AS delayed_15_count,
       count_if(coalesce(Dep_Delay >= 15, false)) / count(*) AS delayed_15_rate
FROM states s JOIN flights f ON f.FlightDate = s.FlightDate AND f.Dep_Airport = s.Dep_Airport AND f.Airline = s.Airline
 AND f.received <= s.valid_from
GROUP BY s.FlightDate, s.Dep_Airport, s.Airline, s.valid_from"""


def _nearest(measure: str) -> str:
    """Per airport and day: the measure's value and the airport it comes from; an airport's own value is nearest."""
    away = ("round(12742 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude)) "
            "* cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))), 6)")
    placed = "{0}.latitude BETWEEN -90 AND 90 AND {0}.longitude BETWEEN -180 AND 180"
    return f"""{measure} AS (
  SELECT a.airport_id, w.date, w.{measure}, w.airport_id AS {measure}_from
  FROM airports a JOIN airports b ON a.airport_id = b.airport_id OR ({placed.format("a")} AND {placed.format("b")})
  JOIN weather w ON w.airport_id = b.airport_id AND w.{measure} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.airport_id, w.date
    ORDER BY a.airport_id <> b.airport_id, CASE WHEN a.airport_id <> b.airport_id THEN {away} END, b.airport_id) = 1)"""


FILL_WEATHER_GAPS_SQL = f"""
WITH airports AS ({_STAGED_AIRPORTS}), weather AS ({_STAGED_WEATHER}), {", ".join(map(_nearest, ("tavg", "prcp", "wspd")))}
SELECT a.airport_id, d.full_date AS date, tavg, prcp, wspd, tavg_from, prcp_from, wspd_from
FROM airports a CROSS JOIN ({_DIM_DATE}) d
LEFT JOIN tavg t ON t.airport_id = a.airport_id AND t.date = d.full_date
LEFT JOIN prcp p ON p.airport_id = a.airport_id AND p.date = d.full_date
LEFT JOIN wspd w ON w.airport_id = a.airport_id AND w.date = d.full_date"""
