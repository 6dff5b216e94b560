"""Column names and explicit schemas for every layer.

Stored names are French because dashboards and exports depend on them: ``ville``/``nom`` city name,
``abbr`` city code, ``pays`` country, ``jour`` day, ``mois`` month, ``trimestre`` quarter, ``annee``
year, ``heure`` hour or time of day, ``fait`` fact. Schema inference is not used: the provider writes
whole-number concentrations without a decimal point, so they would be inferred as integers.
"""

POLLUTANTS = ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
MEASURES = ("aqi", *POLLUTANTS)
AQI_LEVELS = (1, 2, 3, 4, 5)

CITY_FIELDS = ("ville", "abbr", "pays", "latitude", "longitude")
CSV_FIELDS = (*CITY_FIELDS, "timestamp_utc", "date_utc", "heure_utc", *MEASURES)

# Maximum length, in characters, of each text column in the warehouse.
MAX_TEXT_LENGTHS = {"ville": 100, "abbr": 5, "pays": 5}

READING_KEY = ("abbr", "timestamp_utc")
MINUTE_KEY = ("abbr", "date_utc", "heure_utc")

POLLUTANT_COLUMNS_DDL = ", ".join(f"{name} double" for name in POLLUTANTS)
MEASURE_COLUMNS_DDL = f"aqi smallint, {POLLUTANT_COLUMNS_DDL}"
CITY_COLUMNS_DDL = (
    "ville string, abbr string, pays string, latitude double, longitude double"
)

# One row per monitored city.
REGISTRY_SCHEMA = "abbr string, nom string, lat double, lon double, pays string"

# One row per provider API call. http_status is null if no response was received.
API_CALLS_SCHEMA = (
    "call_id bigint, endpoint string, lat double, lon double, range_start timestamp, "
    "range_end timestamp, called_at timestamp, elapsed_ms int, http_status int, body string"
)

# One row per write to the raw folder. The latest landing for a path is that file's current content.
LANDINGS_SCHEMA = "landing_id bigint, doc_path string, landed_at timestamp, body string"

# One row per raw document entry, at index pos in its list. doc_kind is snapshot, hourly or backfill.
READINGS_SCHEMA = (
    f"doc_path string, pos int, doc_kind string, landed_at timestamp, {CITY_COLUMNS_DDL}, "
    f"timestamp_utc timestamp, {MEASURE_COLUMNS_DDL}"
)

# Clean CSV rows with all fields as strings. A delivery is one version of that CSV.
CSV_TEXT_SCHEMA = ", ".join(f"{name} string" for name in CSV_FIELDS)
DELIVERIES_SCHEMA = f"row_no bigint, delivery int, {CSV_TEXT_SCHEMA}"

# Star schema, with a grain of one fact per city and minute. Only pollutant columns are nullable.
DIM_CITY_SCHEMA = f"ville_id bigint, {CITY_COLUMNS_DDL}"
DIM_DATE_SCHEMA = (
    "date_id bigint, date_utc date, jour smallint, mois smallint, trimestre smallint, "
    "annee smallint, jour_semaine smallint, nom_jour string, nom_mois string"
)
DIM_TIME_SCHEMA = "heure_id bigint, heure_utc string, heure smallint, minute smallint, periode_journee string"
FACTS_SCHEMA = f"fait_id bigint, ville_id bigint, date_id bigint, heure_id bigint, {MEASURE_COLUMNS_DDL}"

VIEW_NAME = "vue_qualite_air_complete"
VIEW_DATE_FIELDS = (
    "date_utc",
    "jour",
    "mois",
    "trimestre",
    "annee",
    "nom_jour",
    "nom_mois",
)
VIEW_TIME_FIELDS = ("heure_utc", "heure", "periode_journee")
VIEW_FIELDS = ("fait_id", *CITY_FIELDS, *VIEW_DATE_FIELDS, *VIEW_TIME_FIELDS, *MEASURES)
