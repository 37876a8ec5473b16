"""Column lists and types shared by the whole package."""

from __future__ import annotations

from pyspark.sql import types as T

# Grouping keys of the monthly aggregate, in grouping order.
GROUP_KEYS = ["year", "month", "ORIGIN", "DEST", "OP_CARRIER"]

# The nine raw measure columns read as numbers.
MEASURES = [
    "DEP_DELAY", "ARR_DELAY", "TAXI_OUT", "TAXI_IN", "AIR_TIME",
    "O_PRCP", "O_WSPD", "D_PRCP", "D_WSPD",
]

# Raw columns the gold build uses.
USED_COLUMNS = ["FL_DATE", "ORIGIN", "DEST", "OP_CARRIER"] + MEASURES

# Every column of the raw flight row table, in table order.
FLIGHT_ROW_COLUMNS = [
    "source_file", "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST",
    "CRS_DEP_TIME", "DEP_DELAY", "TAXI_OUT", "TAXI_IN", "AIR_TIME", "ARR_DELAY",
    "DISTANCE", "O_PRCP", "O_WSPD", "D_PRCP", "D_WSPD", "REMARKS",
]

FLIGHT_ROW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FLIGHT_ROW_COLUMNS]
)

# Output columns of the customers gold table (1-20) and airline gold (1-25).
CUSTOMERS_COLUMNS = [
    "OP_CARRIER", "DEST", "ORIGIN", "year", "month", "total_flights",
    "avg_dep_delay", "avg_arr_delay", "avg_taxi_out", "avg_taxi_in", "avg_air_time",
    "on_time_dep_pct", "on_time_arr_pct",
    "avg_o_prcp", "avg_o_wspd", "avg_d_prcp", "avg_d_wspd",
    "origin_airport_name", "dest_airport_name", "carrier_full_name",
]
KPI_COLUMNS = [
    "journey_friction_index", "airport_bottleneck_score", "airline_reliability_score",
    "weather_disruption_index", "operational_health_score",
]
AIRLINE_COLUMNS = CUSTOMERS_COLUMNS + KPI_COLUMNS

# Mean columns of the gold tables and the raw measure each averages.
MEAN_OF = {
    "avg_dep_delay": "DEP_DELAY",
    "avg_arr_delay": "ARR_DELAY",
    "avg_taxi_out": "TAXI_OUT",
    "avg_taxi_in": "TAXI_IN",
    "avg_air_time": "AIR_TIME",
    "avg_o_prcp": "O_PRCP",
    "avg_o_wspd": "O_WSPD",
    "avg_d_prcp": "D_PRCP",
    "avg_d_wspd": "D_WSPD",
}

# The three name lookups: short name, join key, name column in gold,
# and the header names of the lookup CSV files.
LOOKUPS = {
    "origin": ("ORIGIN", "origin_airport_name", "Airport Name"),
    "dest": ("DEST", "dest_airport_name", "Airport Name"),
    "carrier": ("OP_CARRIER", "carrier_full_name", "Airline Name"),
}

# File names of the three lookup CSVs in the lake's lookup folder.
LOOKUP_FILE_NAMES = {
    "origin": "ORIGIN .csv",
    "dest": "DEST Airport.csv",
    "carrier": "OP_Carrier code to full airline name.csv",
}

# Parquet table names of the lookups when they are kept as tables.
LOOKUP_TABLES = {
    "origin": ("origin_airports", "code", "airport_name"),
    "dest": ("dest_airports", "code", "airport_name"),
    "carrier": ("carrier_names", "code", "airline_name"),
}

GOLD_DATABASE = "analytics_db"
