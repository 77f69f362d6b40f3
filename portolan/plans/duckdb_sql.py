"""Independent DuckDB statements of what the jobs compute, used to test them.

Each constant is one SQL query over the raw source tables registered as
views under their own names (``arrivals``, ``label_lines``, ``demographics``,
``airports``, ``temperatures``).  They restate the rules in plain SQL with
window functions, so a job and its statement agree only when both follow
the same rules.  Shared rules are written once as CTE fragments below.
"""

from __future__ import annotations

from portolan import schemas

_RENAMES = ", ".join(
    f'"{raw}" AS "{new}"'
    for (raw, _), new in zip(schemas.RAW_ARRIVAL_COLUMNS, schemas.ARRIVAL_NAMES)
)
_ORDER = ", ".join(f'"{c}" ASC NULLS LAST' for c in schemas.ARRIVAL_NAMES[1:])


def _sas(c: str) -> str:
    return (
        f"CASE WHEN {c} >= -715509 AND {c} < 2936550 "
        f"THEN CAST(DATE '1960-01-01' + CAST(floor({c}) AS INTEGER) AS DATE) END"
    )


def _digits_date(c: str, y: int, m: int, d: int) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN "
        f"TRY_CAST(substr({c}, {y}, 4) || '-' || substr({c}, {m}, 2) || '-' || substr({c}, {d}, 2) AS DATE) END"
    )


def _iso_date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"


def _number(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    )


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"


_US = "lower(trim({c})) IN ('usa', 'us', 'united states', 'united states of america')"

ARRIVAL_CTES = f"""
renamed AS (SELECT {_RENAMES} FROM arrivals),
survivors AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY cic_id ORDER BY {_ORDER}) AS rn FROM renamed
    ) WHERE rn = 1
),
facts AS (
    SELECT * REPLACE ({_sas('arrival_date')} AS arrival_date, {_sas('departure_date')} AS departure_date)
    FROM survivors
),
fact AS (SELECT cic_id, year, month, arrival_date, departure_date, mode, visatype FROM facts)
"""

_ENTRY = r"^([^=]*)=[ \t]*'((?:[^']|'')*)'"
_ENTRY_SQL = _ENTRY.replace("'", "''")

LABEL_CTES = f"""
markers AS (
    SELECT line_no,
           CASE WHEN regexp_matches(line, '^\\s*value\\s+(\\S+)\\s*$')
                THEN regexp_extract(line, '^\\s*value\\s+(\\S+)\\s*$', 1) END AS section
    FROM label_lines
    WHERE regexp_matches(line, '^\\s*value\\s+(\\S+)\\s*$') OR trim(line) = ';'
),
sections AS (
    SELECT section, line_no AS s_start,
           coalesce(next_marker, 4611686018427387904) AS s_end
    FROM (SELECT *, lead(line_no) OVER (ORDER BY line_no) AS next_marker FROM markers)
    WHERE section IS NOT NULL
),
inside AS (
    SELECT s.section, l.line_no, regexp_replace(l.line, '/\\*.*?\\*/', '', 'g') AS t
    FROM label_lines l JOIN sections s ON l.line_no > s.s_start AND l.line_no < s.s_end
),
entries AS (
    SELECT section, line_no,
           trim(regexp_extract(t, '{_ENTRY_SQL}', 1), ' ' || chr(9) || '''') AS code,
           trim(replace(regexp_extract(t, '{_ENTRY_SQL}', 2), '''''', ''''), ' ' || chr(9)) AS label
    FROM inside WHERE regexp_matches(t, '{_ENTRY_SQL}')
),
countries AS (
    SELECT row_number() OVER (ORDER BY code) AS id, code, country FROM (
        SELECT code, arg_max(label, line_no) AS country FROM entries WHERE section = 'ctrycd' GROUP BY code
    )
),
cities AS (
    SELECT row_number() OVER (ORDER BY code) AS id, code,
           trim(split_part(label, ',', 1), ' ' || chr(9)) AS city,
           CASE WHEN strpos(label, ',') > 0 THEN trim(split_part(label, ',', 2), ' ' || chr(9)) END AS state
    FROM (
        SELECT code, arg_max(label, line_no) AS label FROM entries WHERE section = '$portcd' GROUP BY code
    )
),
country_codes AS (
    SELECT code_num, arg_min(country, code) AS country FROM (
        SELECT {_number('code')} AS code_num, code, country FROM countries
    ) WHERE code_num IS NOT NULL GROUP BY code_num
)
"""


def _numeric_section(name: str, section: str, label: str) -> str:
    return f"""
{name} AS (
    SELECT code_num, arg_min(label, code) AS {label} FROM (
        SELECT {_number('code')} AS code_num, code, label FROM (
            SELECT code, arg_max(label, line_no) AS label FROM entries
            WHERE section = '{section}' GROUP BY code
        )
    ) WHERE code_num IS NOT NULL GROUP BY code_num
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"


FACT_IMMIGRATION = _with(ARRIVAL_CTES) + "SELECT * FROM fact"

DIM_IMMIGRANTS = _with(ARRIVAL_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY cic_id) AS BIGINT) AS id, cic_id, cit, res, visa, age,
       occupation, gender, address, INS_number
FROM survivors"""

DIM_FLIGHT_DETAILS = _with(ARRIVAL_CTES) + """
SELECT CAST(row_number() OVER (ORDER BY cic_id) AS BIGINT) AS id, cic_id, flight_number, airline
FROM survivors"""

DIM_COUNTRIES = _with(LABEL_CTES) + "SELECT CAST(id AS BIGINT) AS id, code, country FROM countries"

DIM_CITIES = _with(LABEL_CTES) + "SELECT CAST(id AS BIGINT) AS id, code, city, state FROM cities"

CODE_LABEL_ENTRIES = _with(LABEL_CTES) + "SELECT section, CAST(line_no AS BIGINT) AS line_no, code, label FROM entries"

CITY_DEMOGRAPHY = """
SELECT DISTINCT city_name, state_name, state_code, male_population, female_population,
       foreign_born, number_of_veterans, race
FROM demographics"""

CITY_STATS = """
SELECT DISTINCT city_name, state_code, median_age, average_household_size, race_count
FROM demographics"""

_OPEN_US = "iso_country = 'US' AND type IS NOT NULL AND type <> 'closed'"

AIRPORTS_DIM = f"""
SELECT DISTINCT ident, type, name, continent, gps_code, iata_code, local_code, iso_country
FROM airports WHERE {_OPEN_US}"""

AIRPORTS_STATS = f"""
SELECT DISTINCT ident, elevation_ft, coordinates FROM airports WHERE {_OPEN_US}"""

DIM_TEMPERATURE = "SELECT DISTINCT * FROM temperatures"

ARRIVALS_RENAMED = f"SELECT {_RENAMES} FROM arrivals"

ARRIVAL_DATES_DECODED = f"""
SELECT cicid AS cic_id, {_sas('arrdate')} AS arrival_date, {_sas('depdate')} AS departure_date,
       {_digits_date('dtadfile', 1, 5, 7)} AS date_logged,
       {_digits_date('dtaddto', 5, 1, 3)} AS max_stay_date,
       strftime({_sas('arrdate')}, '%Y-%m-%d') AS arrival_text
FROM arrivals"""

ARRIVALS_BY_COUNTRY = _with(ARRIVAL_CTES, LABEL_CTES) + """
SELECT f.year, f.month, c.country, CAST(count(*) AS BIGINT) AS number_of_arrivals
FROM facts f LEFT JOIN country_codes c ON f.res = c.code_num
GROUP BY f.year, f.month, c.country"""

ARRIVALS_BY_COUNTRY_SQL = _with(ARRIVAL_CTES, LABEL_CTES) + """
SELECT f.year, f.month, c.country, CAST(count(*) AS BIGINT) AS number_of_arrivals
FROM facts f JOIN country_codes c ON f.res = c.code_num
GROUP BY f.year, f.month, c.country"""

ARRIVALS_BY_COUNTRY_AND_AIRLINE = _with(ARRIVAL_CTES, LABEL_CTES) + """
SELECT f.year, f.month, c.country, f.airline, CAST(count(*) AS BIGINT) AS number_of_arrivals
FROM facts f JOIN country_codes c ON f.res = c.code_num
GROUP BY f.year, f.month, c.country, f.airline"""

ARRIVALS_BY_COUNTRY_PREVIEW = ARRIVALS_BY_COUNTRY + """
ORDER BY year ASC NULLS LAST, month ASC NULLS LAST, country ASC NULLS LAST LIMIT 20"""

ARRIVALS_BY_MONTH = _with(ARRIVAL_CTES) + """
SELECT month, year, CAST(count(cic_id) AS BIGINT) AS number_of_arrivals
FROM fact WHERE month IS NOT NULL AND year IS NOT NULL GROUP BY month, year"""

ARRIVALS_BY_BIRTH_AND_RESIDENCE = _with(ARRIVAL_CTES, LABEL_CTES) + """
SELECT b.country AS birth_country, r.country AS residence_country, CAST(count(*) AS BIGINT) AS n_arrivals
FROM facts f LEFT JOIN country_codes b ON f.cit = b.code_num LEFT JOIN country_codes r ON f.res = r.code_num
GROUP BY b.country, r.country"""

ARRIVALS_BY_PORT = _with(ARRIVAL_CTES, LABEL_CTES) + """
SELECT f.year, f.month, f.port, c.city, c.state, CAST(count(*) AS BIGINT) AS number_of_arrivals
FROM facts f LEFT JOIN cities c ON f.port = c.code
GROUP BY f.year, f.month, f.port, c.city, c.state"""

ARRIVALS_BY_VISA_AND_MODE = _with(
    ARRIVAL_CTES,
    LABEL_CTES,
    _numeric_section("visas", "visacd", "visa_category"),
    _numeric_section("modes", "modecd", "travel_mode"),
) + """
SELECT f.year, f.month, v.visa_category, m.travel_mode, CAST(count(*) AS BIGINT) AS number_of_arrivals
FROM facts f LEFT JOIN visas v ON f.visa = v.code_num LEFT JOIN modes m ON f.mode = m.code_num
GROUP BY f.year, f.month, v.visa_category, m.travel_mode"""

TOP_AIRLINES_BY_MONTH = _with(ARRIVAL_CTES) + """
SELECT year, month, CAST(rank AS INTEGER) AS rank, airline, number_of_arrivals FROM (
    SELECT year, month, airline, number_of_arrivals,
           row_number() OVER (PARTITION BY year, month ORDER BY number_of_arrivals DESC, airline ASC) AS rank
    FROM (SELECT year, month, airline, CAST(count(*) AS BIGINT) AS number_of_arrivals
          FROM facts WHERE airline IS NOT NULL GROUP BY year, month, airline)
) WHERE rank <= 10"""

ARRIVALS_BY_DAY = _with(ARRIVAL_CTES) + """
SELECT arrival_date, CAST(count(*) AS BIGINT) AS number_of_arrivals FROM fact GROUP BY arrival_date"""

STAY_LENGTH_BY_COUNTRY = _with(ARRIVAL_CTES, LABEL_CTES) + """
SELECT c.country, CAST(count(*) AS BIGINT) AS n_stays,
       avg(CAST(date_diff('day', f.arrival_date, f.departure_date) AS DOUBLE)) AS mean_stay_days,
       CAST(max(date_diff('day', f.arrival_date, f.departure_date)) AS INTEGER) AS max_stay_days
FROM facts f LEFT JOIN country_codes c ON f.res = c.code_num
WHERE f.arrival_date IS NOT NULL AND f.departure_date IS NOT NULL AND f.departure_date >= f.arrival_date
GROUP BY c.country"""

OVERSTAYS = _with(ARRIVAL_CTES) + f"""
SELECT cic_id, max_stay AS max_stay_date, departure_date,
       CAST(date_diff('day', max_stay, coalesce(departure_date, as_of)) AS INTEGER) AS days_over
FROM (
    SELECT cic_id, departure_date, {_digits_date('max_stay_date', 5, 1, 3)} AS max_stay,
           (SELECT max(arrival_date) FROM fact) AS as_of
    FROM facts
) WHERE max_stay IS NOT NULL AND (
    (departure_date IS NOT NULL AND departure_date > max_stay)
    OR (departure_date IS NULL AND max_stay < as_of))"""

DEPARTURE_BEFORE_ARRIVAL = _with(ARRIVAL_CTES) + """
SELECT cic_id, arrival_date, departure_date,
       CAST(date_diff('day', departure_date, arrival_date) AS INTEGER) AS days_early
FROM fact WHERE departure_date < arrival_date"""

ARRIVALS_BY_GENDER_AGE_BAND = _with(ARRIVAL_CTES) + """
SELECT gender,
       CASE WHEN age IS NOT NULL AND NOT isnan(age) THEN CAST(floor(age / 10) * 10 AS INTEGER) END AS age_band,
       CAST(count(*) AS BIGINT) AS number_of_arrivals
FROM survivors GROUP BY ALL"""

REPEATED_ARRIVAL_VERSIONS = """
SELECT cicid AS cic_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM (SELECT *, count(*) AS n FROM arrivals GROUP BY ALL)
GROUP BY cicid HAVING sum(n) > 1"""

FLIGHT_PASSENGER_COUNTS = _with(ARRIVAL_CTES) + """
SELECT airline, flight_number, arrival_date, CAST(count(*) AS BIGINT) AS n_passengers
FROM facts WHERE airline IS NOT NULL AND flight_number IS NOT NULL
GROUP BY airline, flight_number, arrival_date"""

UNKNOWN_COUNTRY_CODES = _with(ARRIVAL_CTES, LABEL_CTES) + """
SELECT 'res' AS role, res AS code, CAST(count(*) AS BIGINT) AS n_arrivals FROM survivors
WHERE res IS NOT NULL AND res NOT IN (SELECT code_num FROM country_codes) GROUP BY res
UNION ALL
SELECT 'cit' AS role, cit AS code, CAST(count(*) AS BIGINT) AS n_arrivals FROM survivors
WHERE cit IS NOT NULL AND cit NOT IN (SELECT code_num FROM country_codes) GROUP BY cit"""

_CITY_TOTALS = f"""
city_totals AS (
    SELECT trim(city_name) AS city, state_code,
           max({_int('total_population')}) AS total_population,
           max({_int('male_population')}) AS male_population,
           max({_int('female_population')}) AS female_population,
           max({_int('number_of_veterans')}) AS number_of_veterans,
           max({_int('foreign_born')}) AS foreign_born
    FROM demographics GROUP BY trim(city_name), state_code
)"""

ARRIVALS_BY_STATE_DEMOGRAPHICS = _with(ARRIVAL_CTES, _CITY_TOTALS) + """
SELECT a.state_code, a.n_arrivals, s.population, s.foreign_born,
       CASE WHEN s.population IS NOT NULL AND s.population <> 0
            THEN a.n_arrivals * 100000.0 / s.population END AS arrivals_per_100k
FROM (SELECT upper(address) AS state_code, CAST(count(*) AS BIGINT) AS n_arrivals FROM survivors GROUP BY 1) a
LEFT JOIN (SELECT state_code, CAST(sum(total_population) AS BIGINT) AS population,
                  CAST(sum(foreign_born) AS BIGINT) AS foreign_born
           FROM city_totals GROUP BY state_code) s
ON a.state_code = s.state_code"""

DEMOGRAPHY_BY_STATE = _with(_CITY_TOTALS) + """
SELECT state_code, CAST(count(*) AS BIGINT) AS n_cities,
       CAST(sum(total_population) AS BIGINT) AS total_population,
       CAST(sum(male_population) AS BIGINT) AS male_population,
       CAST(sum(female_population) AS BIGINT) AS female_population,
       CAST(sum(number_of_veterans) AS BIGINT) AS veterans,
       CAST(sum(foreign_born) AS BIGINT) AS foreign_born
FROM city_totals GROUP BY state_code"""

RACE_COUNTS_BY_STATE = f"""
SELECT state_code, race, CAST(sum(rc) AS BIGINT) AS population FROM (
    SELECT trim(city_name) AS city, state_code, race, max({_int('race_count')}) AS rc
    FROM demographics GROUP BY ALL
) GROUP BY state_code, race"""

FOREIGN_BORN_SHARE = _with(_CITY_TOTALS) + """
SELECT city, state_code, total_population, foreign_born,
       CASE WHEN total_population IS NOT NULL AND foreign_born IS NOT NULL AND total_population <> 0
            THEN foreign_born / total_population END AS share
FROM city_totals"""

_READINGS = f"""
readings AS (
    SELECT *, {_iso_date('dt')} AS date, {_number('AverageTemperature')} AS temperature
    FROM (SELECT DISTINCT * FROM temperatures)
    WHERE {_iso_date('dt')} IS NOT NULL AND {_number('AverageTemperature')} IS NOT NULL
)"""

COUNTRY_TEMPERATURE_MONTHLY = _with(_READINGS) + f"""
SELECT CASE WHEN {_US.format(c='Country')} THEN 'United States' ELSE Country END AS country,
       date AS month, avg(temperature) AS mean_temperature, CAST(count(*) AS BIGINT) AS n_readings
FROM readings GROUP BY 1, 2"""

CITY_TEMPERATURE_BY_DECADE = _with(_READINGS) + """
SELECT City AS city, Country AS country, CAST(floor(year(date) / 10) * 10 AS INTEGER) AS decade,
       avg(temperature) AS mean_temperature, CAST(count(*) AS BIGINT) AS n_readings
FROM readings GROUP BY 1, 2, 3"""

TEMPERATURE_MISSING_READINGS = """
SELECT Country AS country, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE AverageTemperature IS NULL) AS BIGINT) AS n_missing,
       count(*) FILTER (WHERE AverageTemperature IS NULL) / count(*) AS missing_share
FROM (SELECT DISTINCT * FROM temperatures) GROUP BY Country"""

TEMPERATURE_COUNTRY_SPELLINGS = """
SELECT lower(Country) AS country_lower, CAST(count(*) AS BIGINT) AS n_rows,
       coalesce(lower(Country) IN ('usa', 'united states of america', 'us'), false) AS is_us_alias
FROM temperatures GROUP BY lower(Country)"""

TEMPERATURE_FOR_PORT_CITIES = _with(LABEL_CTES, _READINGS) + f"""
SELECT c.code AS port_code, CAST(month(r.date) AS INTEGER) AS calendar_month,
       avg(r.temperature) AS mean_temperature, CAST(count(*) AS BIGINT) AS n_readings
FROM cities c JOIN readings r ON lower(trim(r.City)) = lower(trim(c.city))
WHERE c.state IS NOT NULL AND {_US.format(c='r.Country')}
GROUP BY 1, 2"""

AIRPORT_CLIMATE = _with(_READINGS) + f"""
, places AS (
    SELECT CAST(regexp_extract(Latitude, '[0-9.]+') AS DOUBLE) * CASE WHEN Latitude LIKE '%S' THEN -1 ELSE 1 END AS lat,
           CAST(regexp_extract(Longitude, '[0-9.]+') AS DOUBLE) * CASE WHEN Longitude LIKE '%W' THEN -1 ELSE 1 END AS lon,
           month(date) AS calendar_month, avg(temperature) AS mean_temperature, count(*) AS n_readings
    FROM readings
    WHERE regexp_full_match(Latitude, '[0-9]+\\.?[0-9]*[NS]') AND regexp_full_match(Longitude, '[0-9]+\\.?[0-9]*[EW]')
    GROUP BY 1, 2, 3
),
points AS (
    SELECT ident, arg_min(lon, coordinates) AS lon, arg_min(lat, coordinates) AS lat
    FROM (
        SELECT ident, coordinates, {_number("split_part(coordinates, ',', 1)")} AS lon,
               {_number("split_part(coordinates, ',', 2)")} AS lat
        FROM airports WHERE {_OPEN_US} AND len(string_split(coordinates, ',')) = 2
    )
    WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY ident
),
distances AS (
    SELECT a.ident, p.lat, p.lon, 2 * 6371 * asin(least(1, sqrt(
               sin(radians(p.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - a.lon) / 2) ** 2))) AS km
    FROM points a CROSS JOIN (SELECT DISTINCT lat, lon FROM places) p
),
nearest AS (
    SELECT * FROM distances
    QUALIFY row_number() OVER (PARTITION BY ident ORDER BY round(km, 6), lat, lon) = 1
)
SELECT n.ident, CAST(p.calendar_month AS INTEGER) AS calendar_month, n.km AS distance_km,
       p.mean_temperature, CAST(p.n_readings AS BIGINT) AS n_readings
FROM nearest n JOIN places p ON n.lat = p.lat AND n.lon = p.lon"""

ARRIVALS_WITH_ORIGIN_CLIMATE = _with(ARRIVAL_CTES, LABEL_CTES, _READINGS) + """
SELECT a.year, a.month, a.country, a.number_of_arrivals,
       (SELECT avg(r.temperature) FROM readings r
        WHERE lower(trim(r.Country)) = lower(trim(a.country))
          AND year(r.date) BETWEEN 1984 AND 2013 AND month(r.date) = a.month) AS origin_mean_temperature
FROM (
    SELECT f.year, f.month, c.country, CAST(count(*) AS BIGINT) AS number_of_arrivals
    FROM facts f JOIN country_codes c ON f.res = c.code_num
    GROUP BY f.year, f.month, c.country
) a"""


def _key_report(name: str, source: str, key: str) -> str:
    return f"""
SELECT '{name}' AS input, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS n_duplicate_keys,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM (SELECT {key}, count(*) AS n FROM {source} GROUP BY {key})"""


ARRIVAL_KEY_CHECK = _with(ARRIVAL_CTES) + _key_report("raw", "arrivals", "cicid") + "\nUNION ALL" + _key_report(
    "fact", "fact", "cic_id"
)

AIRPORT_IDENT_CHECK = _key_report("raw", "airports", "ident") + "\nUNION ALL" + _key_report(
    "filtered", f"(SELECT DISTINCT * FROM airports WHERE {_OPEN_US})", "ident"
)

US_TEMPERATURE_COVERAGE = """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE lower(Country) IN ('usa', 'united states of america', 'us')) AS BIGINT) AS n_matching,
       count(*) FILTER (WHERE lower(Country) IN ('usa', 'united states of america', 'us')) > 0 AS passed
FROM (SELECT DISTINCT * FROM temperatures)"""


def _orphans(relation: str, child: str, key: str, parent: str, parent_key: str) -> str:
    return f"""
SELECT '{relation}' AS relation, CAST(count(*) AS BIGINT) AS n_child_rows,
       CAST(count(*) FILTER (WHERE {key} NOT IN (SELECT {parent_key} FROM {parent} WHERE {parent_key} IS NOT NULL)) AS BIGINT) AS n_orphans,
       count(*) FILTER (WHERE {key} NOT IN (SELECT {parent_key} FROM {parent} WHERE {parent_key} IS NOT NULL)) = 0 AS passed
FROM {child} WHERE {key} IS NOT NULL"""


FOREIGN_KEY_CHECK = _with(ARRIVAL_CTES, LABEL_CTES) + "\nUNION ALL".join(
    [
        _orphans("dim_immigrants.cic_id -> fact_immigration.cic_id", "survivors", "cic_id", "fact", "cic_id"),
        _orphans("dim_flight_details.cic_id -> fact_immigration.cic_id", "survivors", "cic_id", "fact", "cic_id"),
        _orphans("dim_immigrants.cit -> dim_countries.code", "survivors", "cit", "country_codes", "code_num"),
        _orphans("dim_immigrants.res -> dim_countries.code", "survivors", "res", "country_codes", "code_num"),
        _orphans("arrivals.i94port -> dim_cities.code", "arrivals", "i94port", "cities", "code"),
    ]
)

US_AIRPORTS_BY_REGION_TYPE = f"""
SELECT iso_region, type, CAST(count(DISTINCT ident) AS BIGINT) AS n_airports
FROM airports WHERE {_OPEN_US} GROUP BY iso_region, type"""

AIRPORT_ELEVATION_BY_REGION = f"""
SELECT iso_region, CAST(count(*) AS BIGINT) AS n_airports, CAST(min(e) AS INTEGER) AS min_elevation_ft,
       CAST(max(e) AS INTEGER) AS max_elevation_ft, avg(e) AS mean_elevation_ft
FROM (SELECT DISTINCT ident, iso_region, elevation_ft, {_int('elevation_ft')} AS e FROM airports WHERE {_OPEN_US})
WHERE e IS NOT NULL GROUP BY iso_region"""

AIRPORTS_FOR_PORTS = _with(LABEL_CTES) + f"""
SELECT DISTINCT c.code AS port_code, a.ident, a.name, a.type
FROM cities c JOIN airports a
  ON lower(trim(a.municipality)) = lower(trim(c.city))
 AND lower(trim(a.iso_region)) = lower(trim('US-' || c.state))
WHERE c.state IS NOT NULL AND a.{_OPEN_US.replace(' AND ', ' AND a.')}"""

APPROX_TOP_PORTS = """
SELECT i94port AS port, CAST(count(*) AS DOUBLE) AS approx_rows FROM arrivals GROUP BY i94port
HAVING count(*) >= 0.01 * (SELECT count(*) FROM arrivals)"""

STAGE_ARRIVAL_FILES = "SELECT * FROM arrivals"

_FACT_COUNT = _with(ARRIVAL_CTES) + "SELECT CAST(count(*) AS BIGINT) FROM fact"


def _manifest(tables: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{t}' AS \"table\", CAST(count(*) AS BIGINT) AS n_rows FROM {src}" for t, src in tables)


_IMMIGRATION_MANIFEST = [
    ("fact_immigration", "fact"), ("dim_immigrants", "fact"), ("dim_flight_details", "fact"),
    ("dim_countries", "countries"), ("dim_cities", "cities"),
]
_CITY_MANIFEST = [
    ("city_demography", f"({CITY_DEMOGRAPHY})"), ("city_stats", f"({CITY_STATS})"),
]
_AIRPORT_MANIFEST = [
    ("airports_dim", f"({AIRPORTS_DIM})"), ("airports_stats", f"({AIRPORTS_STATS})"),
]
_TEMPERATURE_MANIFEST = [("dim_temperature", f"({DIM_TEMPERATURE})")]

BUILD_IMMIGRATION_TABLES = _with(ARRIVAL_CTES, LABEL_CTES) + _manifest(_IMMIGRATION_MANIFEST)
BUILD_CITY_TABLES = _manifest(_CITY_MANIFEST)
BUILD_AIRPORT_TABLES = _manifest(_AIRPORT_MANIFEST)
BUILD_TEMPERATURE_TABLE = _manifest(_TEMPERATURE_MANIFEST)
BUILD_LAKE = _with(ARRIVAL_CTES, LABEL_CTES) + _manifest(
    _IMMIGRATION_MANIFEST + _CITY_MANIFEST + _AIRPORT_MANIFEST + _TEMPERATURE_MANIFEST
)

AUDIT_LAKE = f"""
SELECT "table", true AS schema_ok, n_rows, n_rows > 0 AS non_empty FROM ({BUILD_LAKE})"""

APPEND_ARRIVAL_MONTH = f"""
WITH first_month AS (SELECT year, month FROM (SELECT i94yr AS year, i94mon AS month FROM arrivals)
                     ORDER BY year NULLS LAST, month NULLS LAST LIMIT 1),
renamed AS (SELECT {_RENAMES} FROM arrivals WHERE (i94yr, i94mon) IN (SELECT (year, month) FROM first_month)),
survivors AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY cic_id ORDER BY {_ORDER}) AS rn FROM renamed
    ) WHERE rn = 1
)
SELECT cic_id, year, month, {_sas('arrival_date')} AS arrival_date, {_sas('departure_date')} AS departure_date,
       mode, visatype
FROM survivors"""

UPSERT_ARRIVAL_CORRECTIONS = f"""
WITH renamed AS (SELECT {_RENAMES} FROM arrivals),
versions AS (SELECT *, {_digits_date('date_logged', 1, 5, 7)} AS logged FROM renamed),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY cic_id ORDER BY logged DESC NULLS LAST, {_ORDER}) AS rn
        FROM versions
    ) WHERE rn = 1
)
SELECT cic_id, year, month, {_sas('arrival_date')} AS arrival_date, {_sas('departure_date')} AS departure_date,
       mode, visatype, logged AS date_logged
FROM latest"""

ARRIVAL_RECORD_HISTORY = f"""
WITH renamed AS (SELECT {_RENAMES} FROM arrivals),
logged AS (SELECT *, {_digits_date('date_logged', 1, 5, 7)} AS valid_from FROM renamed),
versions AS (
    SELECT * FROM logged
    QUALIFY row_number() OVER (PARTITION BY cic_id, valid_from ORDER BY {_ORDER}) = 1
)
SELECT cic_id, row_number() OVER own AS version, valid_from, lead(valid_from) OVER own AS valid_to, year, month,
       {_sas('arrival_date')} AS arrival_date, {_sas('departure_date')} AS departure_date, mode, visatype
FROM versions WINDOW own AS (PARTITION BY cic_id ORDER BY valid_from NULLS FIRST)"""


def _cell(name: str, kind: str) -> str:
    is_missing = f'isnan("{name}")' if kind == "double" else f"trim(\"{name}\") = ''"
    value = f'"{name}" + 0.0' if kind == "double" else f'"{name}"'
    return (
        f"SELECT i94yr AS y, i94mon AS m, '{name}' AS c, "
        f"CASE WHEN NOT {is_missing} THEN CAST({value} AS VARCHAR) END AS v FROM arrivals"
    )


_CELLS = " UNION ALL ".join(_cell(*c) for c in schemas.RAW_ARRIVAL_COLUMNS)

COMPARE_DELIVERIES = f"""
WITH months AS (
    SELECT i94yr AS y, i94mon AS m, count(*) AS n_rows, row_number() OVER (ORDER BY i94yr NULLS FIRST, i94mon NULLS FIRST) AS d
    FROM arrivals GROUP BY i94yr, i94mon
),
shares AS (
    SELECT d, c, v, count(*) / any_value(n_rows) AS p
    FROM ({_CELLS}) AS cells JOIN months ON cells.y IS NOT DISTINCT FROM months.y AND cells.m IS NOT DISTINCT FROM months.m
    GROUP BY d, c, v
),
moves AS (
    SELECT coalesce(new.d, old.d + 1) AS d, coalesce(new.c, old.c) AS c,
           sum(abs(coalesce(new.p, 0) - coalesce(old.p, 0))) / 2 AS shift
    FROM shares AS new FULL JOIN shares AS old
      ON new.d = old.d + 1 AND new.c = old.c AND new.v IS NOT DISTINCT FROM old.v
    GROUP BY 1, 2
),
firsts AS (SELECT c, d, count(*) AS n FROM (SELECT c, v, min(d) AS d FROM shares WHERE v IS NOT NULL GROUP BY c, v) GROUP BY c, d)
SELECT months.y AS year, months.m AS month, moves.c AS "column", n_rows, coalesce(missing.p, 0) AS missing_share,
       coalesce(firsts.n, 0) AS n_new_values, CASE WHEN months.d > 1 THEN shift END AS shift
FROM months JOIN moves USING (d)
LEFT JOIN (SELECT * FROM shares WHERE v IS NULL) AS missing ON missing.d = months.d AND missing.c = moves.c
LEFT JOIN firsts ON firsts.d = months.d AND firsts.c = moves.c"""

QUARANTINE_ARRIVALS = _with(LABEL_CTES) + f"""
SELECT cicid AS cic_id, reason, CAST(count(*) AS BIGINT) AS n_rows FROM (
    SELECT cicid, 'bad_arrival_date' AS reason FROM arrivals WHERE {_sas('arrdate')} IS NULL
    UNION ALL
    SELECT cicid, 'departure_before_arrival' FROM arrivals WHERE {_sas('depdate')} < {_sas('arrdate')}
    UNION ALL
    SELECT cicid, 'unknown_residence' FROM arrivals
    WHERE i94res IS NOT NULL AND i94res NOT IN (SELECT code_num FROM country_codes)
    UNION ALL
    SELECT cicid, 'unknown_citizenship' FROM arrivals
    WHERE i94cit IS NOT NULL AND i94cit NOT IN (SELECT code_num FROM country_codes)
    UNION ALL
    SELECT cicid, 'unknown_port' FROM arrivals
    WHERE i94port IS NULL OR i94port NOT IN (SELECT code FROM cities WHERE code IS NOT NULL)
) GROUP BY cicid, reason"""

PORT_DAILY_COUNTS = f"""
SELECT i94port AS port, {_sas('arrdate')} AS arrival_date, CAST(count(DISTINCT cicid) AS BIGINT) AS n_records
FROM arrivals GROUP BY 1, 2"""

ARRIVALS_YEAR_OVER_YEAR = ARRIVALS_BY_COUNTRY_SQL.replace(
    "SELECT f.year, f.month, c.country, CAST(count(*) AS BIGINT) AS number_of_arrivals",
    ", known AS (SELECT f.year, f.month, c.country, CAST(count(*) AS BIGINT) AS number_of_arrivals",
).replace("GROUP BY f.year, f.month, c.country", "GROUP BY f.year, f.month, c.country)") + """
SELECT k.year, k.month, k.country, k.number_of_arrivals, p.number_of_arrivals AS prior_year_arrivals,
       (k.number_of_arrivals - p.number_of_arrivals) / p.number_of_arrivals AS change
FROM known k LEFT JOIN known p ON k.year = p.year + 1 AND k.month = p.month AND k.country = p.country"""

LATE_DELIVERY_PROFILE = f"""
SELECT year, month, lag_months, CAST(count(*) AS BIGINT) AS n_records,
       count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS share
FROM (
    SELECT i94yr AS year, i94mon AS month,
           CAST((i94yr * 12 + i94mon) - (year({_sas('arrdate')}) * 12 + month({_sas('arrdate')})) AS INTEGER) AS lag_months
    FROM arrivals
) GROUP BY year, month, lag_months"""


def _schema_check_rows() -> str:
    rows = []
    for table, columns in schemas.CONTRACTS.items():
        for pos, (name, kind) in enumerate(columns, start=1):
            rows.append(f"('{table}', {pos}, '{name}', '{kind}', '{name}', '{kind}', true)")
    return ",\n       ".join(rows)


LAKE_SCHEMA_CHECK = f"""
SELECT * FROM (VALUES {_schema_check_rows()})
AS t("table", position, expected_name, expected_type, actual_name, actual_type, passed)"""

OVERSTAY_RATE_BY_COUNTRY = _with(ARRIVAL_CTES, LABEL_CTES) + f"""
SELECT c.country, CAST(count(*) AS BIGINT) AS n_admitted,
       CAST(count(*) FILTER (WHERE (departure_date IS NOT NULL AND departure_date > stay_to)
                           OR (departure_date IS NULL AND stay_to < as_of)) AS BIGINT) AS n_overstays,
       count(*) FILTER (WHERE (departure_date IS NOT NULL AND departure_date > stay_to)
                        OR (departure_date IS NULL AND stay_to < as_of)) / count(*) AS overstay_rate
FROM (
    SELECT res, departure_date, {_digits_date('max_stay_date', 5, 1, 3)} AS stay_to,
           (SELECT max(arrival_date) FROM fact) AS as_of
    FROM facts
) f LEFT JOIN country_codes c ON f.res = c.code_num
WHERE stay_to IS NOT NULL
GROUP BY c.country"""

OVERSTAYS_BY_VISA_TYPE = _with(ARRIVAL_CTES) + f"""
SELECT visatype, CAST(date_trunc('month', arrival_date) AS DATE) AS arrival_month,
       CAST(count(*) AS BIGINT) AS n_admitted,
       CAST(count(*) FILTER (WHERE (departure_date IS NOT NULL AND departure_date > stay_to)
                           OR (departure_date IS NULL AND stay_to < as_of)) AS BIGINT) AS n_overstays,
       count(*) FILTER (WHERE (departure_date IS NOT NULL AND departure_date > stay_to)
                        OR (departure_date IS NULL AND stay_to < as_of)) / count(*) AS overstay_rate
FROM (
    SELECT visatype, arrival_date, departure_date, {_digits_date('max_stay_date', 5, 1, 3)} AS stay_to,
           (SELECT max(arrival_date) FROM fact) AS as_of
    FROM facts
) WHERE stay_to IS NOT NULL
GROUP BY 1, 2"""


def _orphan_keys(relation: str, child: str, key: str, parent: str, parent_key: str) -> str:
    return f"""
SELECT '{relation}' AS relation, CAST({key} AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS n_rows
FROM {child} WHERE {key} IS NOT NULL
  AND {key} NOT IN (SELECT {parent_key} FROM {parent} WHERE {parent_key} IS NOT NULL)
GROUP BY {key}"""


LAKE_ORPHAN_ROWS = _with(ARRIVAL_CTES, LABEL_CTES) + "\nUNION ALL".join(
    [
        _orphan_keys("dim_immigrants.cic_id -> fact_immigration.cic_id", "survivors", "cic_id", "fact", "cic_id"),
        _orphan_keys("dim_flight_details.cic_id -> fact_immigration.cic_id", "survivors", "cic_id", "fact", "cic_id"),
        _orphan_keys("dim_immigrants.cit -> dim_countries.code", "survivors", "cit", "country_codes", "code_num"),
        _orphan_keys("dim_immigrants.res -> dim_countries.code", "survivors", "res", "country_codes", "code_num"),
        _orphan_keys("arrivals.i94port -> dim_cities.code", "arrivals", "i94port", "cities", "code"),
    ]
)
