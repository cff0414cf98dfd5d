"""Row filters and tags over flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.flights import in_months, is_completed, is_valid

DEFAULT_ORIGIN = "ORD"
DEFAULT_DEST = "JFK"
DEFAULT_START = "2007-06"
DEFAULT_END = "2008-05"


def project(flights: DataFrame, columns: list[str]) -> DataFrame:
    return flights.select(*columns)


def completed(flights: DataFrame) -> DataFrame:
    """Flights neither cancelled nor diverted; a null flag counts as not completed."""
    return flights.where(is_completed())


def in_period(flights: DataFrame, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END,
              year_col: str | None = None) -> DataFrame:
    """Flights whose FlightDate lies in the inclusive month range; no-op when both ends are None."""
    if start is None and end is None:
        return flights
    return flights.where(in_months(start, end, year_col=year_col))


def in_year(flights: DataFrame, year: int = 2008) -> DataFrame:
    return flights.where(F.col("Year") == year)


def with_validity(flights: DataFrame, name: str = "is_valid") -> DataFrame:
    """Adds a boolean that is true exactly for completed flights; no row is dropped."""
    return flights.withColumn(name, is_valid())


def legs(flights: DataFrame, origin: str = DEFAULT_ORIGIN, dest: str = DEFAULT_DEST) -> DataFrame:
    """Tags first legs (origin -> hub, hub != dest) as leg 1 and second legs (hub -> dest, hub !=
    origin) as leg 2, with the hub. Direct origin -> dest flights are neither. Codes compare
    exactly. One scan emits both kinds."""
    first = (F.col("Origin") == origin) & (F.col("Dest") != dest)
    second = (F.col("Dest") == dest) & (F.col("Origin") != origin)
    return (
        flights.where(first | second)
        .withColumn("leg", F.when(first, F.lit(1)).otherwise(F.lit(2)))
        .withColumn("hub", F.when(first, F.col("Dest")).otherwise(F.col("Origin")))
    )


def period_legs(flights: DataFrame, origin: str = DEFAULT_ORIGIN, dest: str = DEFAULT_DEST,
                start: str | None = DEFAULT_START, end: str | None = DEFAULT_END) -> DataFrame:
    """Completed legs of origin -> hub -> dest itineraries flown in the period."""
    return legs(in_period(completed(flights), start, end), origin, dest)
