"""Typed feed tables.

Every table carries ``feed_id`` first, then the GTFS columns in a fixed order
with fixed Spark types.  Columns bind by *name*: a column absent from the
source becomes a typed null, unknown extra columns are ignored, and a missing
table becomes an empty DataFrame.  Ids stay text so leading zeros survive.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

# Column names and types of the landed tables, feed_id included.
TABLE_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "agency": [("feed_id", S), ("agency_id", S), ("agency_name", S), ("agency_url", S),
               ("agency_timezone", S), ("agency_lang", S), ("agency_phone", S)],
    "stops": [("feed_id", S), ("stop_id", S), ("stop_code", S), ("stop_name", S),
              ("stop_desc", S), ("stop_lat", D), ("stop_lon", D), ("zone_id", S),
              ("location_type", L), ("parent_station", S), ("wheelchair_boarding", S),
              ("platform_code", S), ("level_id", S)],
    "routes": [("feed_id", S), ("route_id", S), ("agency_id", S), ("route_short_name", S),
               ("route_long_name", S), ("route_desc", S), ("route_type", L),
               ("route_color", S), ("route_text_color", S)],
    "trips": [("feed_id", S), ("route_id", S), ("service_id", S), ("trip_id", S),
              ("trip_headsign", S), ("trip_short_name", S), ("direction_id", L),
              ("block_id", S), ("shape_id", S), ("wheelchair_accessible", S),
              ("bikes_allowed", S)],
    "stop_times": [("feed_id", S), ("trip_id", S), ("arrival_time", S), ("departure_time", S),
                   ("stop_id", S), ("stop_sequence", L), ("stop_headsign", S),
                   ("pickup_type", L), ("drop_off_type", L)],
    "shapes": [("feed_id", S), ("shape_id", S), ("shape_pt_lat", D), ("shape_pt_lon", D),
               ("shape_pt_sequence", L)],
    "calendar": [("feed_id", S), ("service_id", S)] + [(d, B) for d in WEEKDAYS]
                + [("start_date", S), ("end_date", S)],
    "calendar_dates": [("feed_id", S), ("service_id", S), ("date", S), ("exception_type", L)],
}

FEED_TABLES = list(TABLE_COLUMNS)

# Columns a member file must carry to be usable, by table.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "agency": ["agency_name", "agency_url", "agency_timezone"],
    "stops": ["stop_id"],
    "routes": ["route_id", "route_type"],
    "trips": ["route_id", "service_id", "trip_id"],
    "stop_times": ["trip_id", "stop_id", "stop_sequence"],
    "calendar": ["service_id"] + WEEKDAYS + ["start_date", "end_date"],
    "calendar_dates": ["service_id", "date", "exception_type"],
    "shapes": ["shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence"],
}


def table_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in TABLE_COLUMNS[name]])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the columns of table ``name`` by name, casting to the table types."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for col, dtype in TABLE_COLUMNS[name]:
        if col not in present:
            cols.append(F.lit(None).cast(dtype).alias(col))
        elif present[col] == dtype:
            cols.append(F.col(col))
        else:
            cols.append(F.col(col).try_cast(dtype).alias(col))
    return df.select(*cols)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], table_schema(name))


class Feed:
    """The eight tables of any number of feeds, as lazy DataFrames.

    A table is opened the first time a job asks for it, so a job reads only
    the tables it uses.
    """

    def __init__(self, loader):
        self._loader = loader
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._loader(name)
        return self._tables[name]

    agency = property(lambda self: self.table("agency"))
    stops = property(lambda self: self.table("stops"))
    routes = property(lambda self: self.table("routes"))
    trips = property(lambda self: self.table("trips"))
    stop_times = property(lambda self: self.table("stop_times"))
    shapes = property(lambda self: self.table("shapes"))
    calendar = property(lambda self: self.table("calendar"))
    calendar_dates = property(lambda self: self.table("calendar_dates"))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


# A feed without one of these is no feed; the others may be absent.
REQUIRED = ("stops", "routes", "trips", "stop_times")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` (a file or a folder) as a typed table.

    An absent optional table is empty; an absent required one is an error.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if not path_exists(spark, path):
        if name in REQUIRED:
            raise FileNotFoundError(f"the feed has no table {name}: {path}")
        return empty_table(spark, name)
    return conform(spark.read.parquet(path), name)


def read_station_stops(spark: SparkSession, folder: str) -> DataFrame:
    """An operator's own list of stops and their stations, beside the feeds; empty if there is none."""
    path = f"{folder.rstrip('/')}/station_stops.parquet"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "feed_id string, stop_id string, parent_station string")
    return spark.read.parquet(path).select("feed_id", "stop_id", "parent_station")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the calling job made itself in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def read_feed(spark: SparkSession, folder: str) -> Feed:
    """The feeds below ``folder``: ``{table}.parquet`` files, or tables landed from deliveries."""
    from transitlens.sources.landing import VERSIONS, read_landed

    if path_exists(spark, f"{folder.rstrip('/')}/{VERSIONS}"):
        return read_landed(spark, folder.rstrip("/"))
    return Feed(lambda name: read_table(spark, folder, name))


def feed_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Feed:
    """A feed from given DataFrames; tables not given are empty."""
    return Feed(lambda name: conform(frames[name], name) if name in frames
                else empty_table(spark, name))
