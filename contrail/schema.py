"""The fixed 55-column flight schema and the column sets the jobs project to."""

from __future__ import annotations

from pyspark.sql import types as T

# Flight CSV columns in file order, with the type each is read as. Flags and delays are read as
# doubles because the files write them as "0.00"; clock times are hhmm integers.
FLIGHT_FIELDS = [
    ("Year", T.IntegerType()),
    ("Quarter", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("DayofMonth", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("FlightDate", T.DateType()),
    ("UniqueCarrier", T.StringType()),
    ("AirlineID", T.StringType()),
    ("Carrier", T.StringType()),
    ("TailNum", T.StringType()),
    ("FlightNum", T.IntegerType()),
    ("Origin", T.StringType()),
    ("OriginCityName", T.StringType()),
    ("OriginState", T.StringType()),
    ("OriginStateFips", T.IntegerType()),
    ("OriginStateName", T.StringType()),
    ("OriginWac", T.StringType()),
    ("Dest", T.StringType()),
    ("DestCityName", T.StringType()),
    ("DestState", T.StringType()),
    ("DestStateFips", T.StringType()),
    ("DestStateName", T.StringType()),
    ("DestWac", T.StringType()),
    ("CRSDepTime", T.StringType()),
    ("DepTime", T.IntegerType()),
    ("DepDelay", T.DoubleType()),
    ("DepDelayMinutes", T.DoubleType()),
    ("DepDel15", T.StringType()),
    ("DepartureDelayGroups", T.StringType()),
    ("DepTimeBlk", T.StringType()),
    ("TaxiOut", T.StringType()),
    ("WheelsOff", T.StringType()),
    ("WheelsOn", T.StringType()),
    ("TaxiIn", T.StringType()),
    ("CRSArrTime", T.StringType()),
    ("ArrTime", T.IntegerType()),
    ("ArrDelay", T.StringType()),
    ("ArrDelayMinutes", T.DoubleType()),
    ("ArrDel15", T.StringType()),
    ("ArrivalDelayGroups", T.StringType()),
    ("ArrTimeBlk", T.StringType()),
    ("Cancelled", T.DoubleType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.DoubleType()),
    ("CRSElapsedTime", T.StringType()),
    ("ActualElapsedTime", T.StringType()),
    ("AirTime", T.StringType()),
    ("Flights", T.StringType()),
    ("Distance", T.StringType()),
    ("DistanceGroup", T.StringType()),
    ("CarrierDelay", T.StringType()),
    ("WeatherDelay", T.StringType()),
    ("NASDelay", T.StringType()),
    ("SecurityDelay", T.StringType()),
    ("LateAircraftDelay", T.StringType()),
]

FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS]
FLIGHT_TYPES = dict(FLIGHT_FIELDS)
FLIGHT_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in FLIGHT_FIELDS])

# The ten columns an itinerary needs, in the order the itinerary jobs project them.
ITINERARY_COLUMNS = [
    "Year", "Month", "FlightDate", "Origin", "Dest",
    "DepTime", "ArrTime", "ArrDelayMinutes", "Diverted", "Cancelled",
]

# The columns the monthly jobs read.
MONTHLY_COLUMNS = ["Year", "Month", "AirlineID", "ArrDelayMinutes", "Cancelled", "Diverted"]

# Columns of the keyed flight table, after the row key.
KEYED_COLUMNS = ["AirlineID", "Year", "Month", "ArrDelayMinutes", "Cancelled", "Diverted"]

MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]
