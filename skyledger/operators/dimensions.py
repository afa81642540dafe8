"""Build the station, region and area dimensions from feed documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import tables
from skyledger.feeds import STATION_FEEDS
from skyledger.operators.entries import Field, Walk, number, text
from skyledger.operators.merge import deduplicate_by_key

# When several documents list the same location, the one that sorts last by these columns takes precedence.
_SOURCE = ["data_date", "feed", "loaded_at", "file_name"]
_COORDINATES = ["latitude", "longitude"]
_STATION_ATTRIBUTES = ["name", *_COORDINATES, "device_id"]


def _extract_locations(
    documents: DataFrame, feeds, array_key: str, **fields: Field
) -> DataFrame:
    """Extract the location entries under ``array_key``. Malformed entries are skipped without causing a failure."""
    coordinates = {name: number(f"location.{name}") for name in _COORDINATES}
    return (
        Walk.over(documents, feeds)
        .each(array_key)
        .read(**fields, **coordinates)
        .entries()
        .filter("problem IS NULL")
    )


def _extract_stations(documents: DataFrame) -> DataFrame:
    return _extract_locations(
        documents,
        STATION_FEEDS,
        "stations",
        station_id=text("id"),
        name=text("name"),
        device_id=text("device_id"),
    )


def latest_stations(documents: DataFrame) -> DataFrame:
    """Return the latest record for each station in the station feeds."""
    stations = _extract_stations(documents)
    return deduplicate_by_key(
        stations,
        tables.STATIONS.key,
        _SOURCE,
        _STATION_ATTRIBUTES,
        position=["outer_index"],
    )


def latest_regions(documents: DataFrame) -> DataFrame:
    """Return each region in the air-quality feeds with its latest label coordinates."""
    regions = _extract_locations(
        documents, ["pm25", "psi"], "region_metadata", region_id=text("name")
    )
    return deduplicate_by_key(
        regions, tables.REGIONS.key, _SOURCE, _COORDINATES, position=["outer_index"]
    )


def latest_areas(documents: DataFrame) -> DataFrame:
    """Return each area in the two-hour forecast with its latest label coordinates."""
    areas = _extract_locations(
        documents, ["two-hour-forecast"], "area_metadata", name=text("name")
    )
    return deduplicate_by_key(
        areas, tables.AREAS.key, _SOURCE, _COORDINATES, position=["outer_index"]
    )


DIMENSION_BUILDERS = {
    tables.STATIONS: latest_stations,
    tables.REGIONS: latest_regions,
    tables.AREAS: latest_areas,
}


def build_station_history(documents: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each station's attributes.

    A version is valid from the date its attributes first appeared until the date they changed.
    The window functions process at most one row per station and day.
    """
    key_cols = list(tables.STATIONS.key)
    daily_snapshots = (
        _extract_stations(documents)
        .groupBy(*key_cols, "data_date")
        .agg(
            F.max_by(
                F.struct(*_STATION_ATTRIBUTES), F.struct("feed", "outer_index")
            ).alias("listing")
        )
    )
    station_window = Window.partitionBy(*key_cols).orderBy("data_date")
    changes = daily_snapshots.withColumn(
        "before", F.lag("listing").over(station_window)
    ).filter("NOT listing <=> before")
    return changes.select(
        *key_cols,
        F.row_number().over(station_window).cast("bigint").alias("version"),
        F.col("data_date").alias("valid_from"),
        F.lead("data_date").over(station_window).alias("valid_to"),
        "listing.*",
    )
