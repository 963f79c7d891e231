"""Shapefile sets written by Spark tasks.

The format follows the public ESRI Shapefile technical description: a ``.shp``
of geometries, a ``.shx`` index of record offsets, a dBase III ``.dbf``
attribute table (field names of at most 10 characters), a ``.prj`` with the
coordinate system and a ``.cpg`` naming the text encoding.  A text longer than an attribute
can hold goes on in further attributes (``BusNum``, ``BusNum_2``, ...).

The sets are written by a data source of Spark's own: ``df.write.format("shapefile")``.  What a
file's header has to say, such as its length and extent, comes along with the rows, so tasks
send each batch of records to its file at once and hold no more.  Tasks write into a folder of the run;
only when all have ended are the files moved to their places, so a failed task or job leaves
nothing.  Files are opened through ``pyarrow.fs``, which knows the store from the path.
"""

from __future__ import annotations

import datetime as dt
import struct
import sys
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from transitlens.session import reusable

# Executors run this module's functions; they travel with each task, so workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINT, POLYLINE = 1, 3

# Coordinate system of WGS-84 longitude and latitude in the ESRI WKT form.
WGS84_PRJ = ('GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,'
             '298.257223563]],PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]')

TEXT_WIDTH = 254
# offsets in a set's files are signed 32-bit numbers; half of that leaves room for every file
SET_BYTES = 1 << 30


def _header(shape_type: int, length_words: int, bbox: Sequence[float]) -> bytes:
    return (struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length_words)
            + struct.pack("<2i", 1000, shape_type)
            + struct.pack("<8d", *bbox, 0.0, 0.0, 0.0, 0.0))


def vertices(geometry: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vertices per point or line, and the x and y of them all; a shape that is null or has a null coordinate has none."""
    if pa.types.is_struct(geometry.type):
        counts, points = np.ones(len(geometry), np.int64), geometry
    else:
        counts, points = geometry.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), geometry.flatten()
    x, y = points.flatten()
    owner = np.repeat(np.arange(len(counts)), counts)
    missing = np.asarray(x.is_null()) | np.asarray(y.is_null())
    broken = np.isin(np.arange(len(counts)), owner[missing])
    whole = ~broken[owner]
    return np.where(broken, 0, counts), *(c.to_numpy(zero_copy_only=False).astype("<f8")[whole] for c in (x, y))


def records(shape_type: int, geometry: pa.Array, first: int) -> tuple[bytes, np.ndarray]:
    """Records of a ``.shp`` file, numbered from ``first``, and the 16-bit words of each without its head."""
    counts, xs, ys = vertices(geometry)
    some = counts > 0
    # places and sizes in 32-bit words, of which a coordinate takes two
    sizes = np.where(some, 7 if shape_type == POINT else 14 + 4 * counts, 3)
    at = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), "<i4")

    def put(places: np.ndarray, values: np.ndarray) -> None:
        out[places], out[places + 1] = np.ascontiguousarray(values, "<f8").view("<i4").reshape(-1, 2).T

    heads = out.view(">i4")
    heads[at], heads[at + 1] = first + np.arange(len(counts)), 2 * (sizes - 2)
    out[at + 2] = np.where(some, shape_type, 0)
    at, counts = at[some], counts[some]
    starts = np.cumsum(counts) - counts
    points = np.repeat(at + (3 if shape_type == POINT else 14), counts) + 4 * (np.arange(len(xs)) - np.repeat(starts, counts))
    put(points, xs)
    put(points + 2, ys)
    if shape_type == POLYLINE and len(at):
        for place, least_or_most, values in ((3, np.minimum, xs), (5, np.minimum, ys), (7, np.maximum, xs), (9, np.maximum, ys)):
            put(at + place, least_or_most.reduceat(values, starts))
        out[at + 11], out[at + 12] = 1, counts
    return out.tobytes(), 2 * (sizes - 2)


def _dbf_field(name: str, kind: str, width: int, decimals: int) -> bytes:
    return struct.pack("<11sc4xBB14x", name.encode("ascii"), kind.encode("ascii"), width, decimals)


def _dbf_value(value, kind: str, width: int, decimals: int) -> bytes:
    if value is None or (isinstance(value, float) and value != value):
        return b" " * width
    if kind == "D":
        return value.strftime("%Y%m%d").encode("ascii")
    text = f"{value:.{decimals}f}" if decimals else str(int(value))
    if len(text) > width:
        text = f"{value:.15e}"
    return text.rjust(width, " ").encode("ascii")


def text_pieces(value) -> list[bytes]:
    """A text in pieces of at most ``TEXT_WIDTH`` bytes, cut between characters and before blanks."""
    raw, pieces = b"" if value is None else str(value).encode("utf-8"), []
    while len(raw) > TEXT_WIDTH:
        end = TEXT_WIDTH
        # a piece must not end in a blank, which readers drop, or inside a character
        while end > 1 and (raw[end] & 0xC0 == 0x80 or raw[end - 1] == 0x20):
            end -= 1
        pieces.append(raw[:end])
        raw = raw[end:]
    return [*pieces, raw]


def field_spec(dtype: str) -> tuple[str, int, int]:
    """dBase kind, width and decimals for a Spark simple type name."""
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return "N", 20, 0
    if dtype in ("double", "float"):
        return "N", 24, 12
    if dtype == "date":
        return "D", 8, 0
    return "C", TEXT_WIDTH, 0


def attribute_names(name: str, parts: int) -> list[str]:
    """Names of a text's attributes, with the part at the end of all but the first."""
    suffixes = ["", *(f"_{part}" for part in range(2, parts + 1))]
    return [name[:10 - len(suffix)] + suffix for suffix in suffixes]


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it; a path without a scheme is a mounted folder."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else path


class SetFiles:
    """The five files of one set, written batch by batch.

    ``header`` has the set's number of records, the 16-bit words of its geometries with their
    record heads, its extent, and for each field how many attributes it needs.
    """

    def __init__(self, store: fs.FileSystem, stem: str, shape_type: int, fields: Sequence[tuple[str, str]], header: dict):
        self.shape_type, self.written, self.offset = shape_type, 0, 50
        names = [n for (name, _), parts in zip(fields, header["parts"], strict=True) for n in attribute_names(name, parts)]
        if any(len(n) > 10 for n in names) or len(set(names)) != len(names):
            raise ValueError(f"attribute names must be unique and at most 10 characters: {names}")
        self.specs = [(field_spec(dtype), parts) for (_, dtype), parts in zip(fields, header["parts"], strict=True)]
        every = [spec for spec, parts in self.specs for _ in range(parts)]
        self.record = 1 + sum(width for _, width, _ in every)
        if self.record > 65535 or len(every) > 255:
            raise ValueError(f"texts too long for an attribute table: {len(every)} attributes, {self.record} bytes a row")
        self.shp, self.shx, self.dbf = (store.open_output_stream(f"{stem}.{end}") for end in ("shp", "shx", "dbf"))
        extent = [header[c] or 0.0 for c in ("min_x", "min_y", "max_x", "max_y")]
        self.shp.write(_header(shape_type, 50 + header["words"], extent))
        self.shx.write(_header(shape_type, 50 + 4 * header["records"], extent))
        today = dt.date.today()
        self.dbf.write(struct.pack("<B3BIHH20x", 3, today.year - 1900, today.month, today.day, header["records"],
                                   32 + 32 * len(every) + 1, self.record)
                       + b"".join(_dbf_field(n, *spec) for n, spec in zip(names, every, strict=True)) + b"\r")
        for end, text in (("prj", WGS84_PRJ), ("cpg", "UTF-8")):
            with store.open_output_stream(f"{stem}.{end}") as file:
                file.write(text.encode("ascii"))

    def add(self, geometry: pa.Array, columns: Sequence[pa.Array]) -> None:
        shapes, words = records(self.shape_type, geometry, self.written + 1)
        self.shp.write(shapes)
        offsets = self.offset + np.cumsum(words + 4) - (words + 4)
        self.shx.write(np.column_stack([offsets, words]).astype(">i4").tobytes())
        self.written, self.offset = self.written + len(words), self.offset + int((words + 4).sum())
        table, at = np.full((len(words), self.record), 0x20, np.uint8), 1
        for column, (spec, parts) in zip(columns, self.specs, strict=True):
            width, values = spec[1], column.to_pylist()
            if spec[0] == "C":
                pieces = [text_pieces(value) for value in values]
                cells = [[p[i] if i < len(p) else b"" for p in pieces] for i in range(parts)]
            else:
                cells = [[_dbf_value(value, *spec) for value in values]]
            for texts in cells:
                filled = np.arange(width) < np.fromiter(map(len, texts), np.int64, len(texts))[:, None]
                table[:, at:at + width][filled] = np.frombuffer(b"".join(texts), np.uint8)
                at += width
        self.dbf.write(table.tobytes())

    def close(self) -> None:
        self.dbf.write(b"\x1a")
        for file in (self.shp, self.shx, self.dbf):
            file.close()


@dataclass
class WrittenSets(WriterCommitMessage):
    """(feed, date, set number, stem in the run's folder, records) of what a task wrote."""

    sets: list[tuple[str, dt.date, int, str, int]]


class ShapefileWriter(DataSourceArrowWriter):
    def __init__(self, schema: T.StructType, target: str, shape_type: int):
        self.target, self.shape_type = target, shape_type
        own = {"feed_id", "service_date", "set_no", "header", "geometry"}
        self.fields = [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name not in own]
        self.run = f"_unfinished-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenSets:
        store, base = open_store(self.target)
        folder = f"{base}/{self.run}/{TaskContext.get().taskAttemptId()}"
        store.create_dir(folder)
        sets, files, current = [], None, None
        for batch in iterator:
            start = 0
            for key, rows in groupby(zip(*(batch.column(c).to_pylist() for c in ("feed_id", "service_date", "set_no")))):
                part = batch.slice(start, sum(1 for _ in rows))
                start += part.num_rows
                if key != current:
                    if files:
                        files.close()
                    header = part.column("header")[0].as_py()
                    current, stem = key, f"{folder}/{len(sets)}"
                    files = SetFiles(store, stem, self.shape_type, self.fields, header)
                    sets.append((*key, stem, header["records"]))
                files.add(part.column("geometry"), [part.column(name) for name, _ in self.fields])
        if files:
            files.close()
        return WrittenSets(sets)

    def commit(self, messages: list[WrittenSets | None]) -> None:
        store, base = open_store(self.target)
        listed = []
        for feed, day, number, stem, records in (s for m in messages if m for s in m.sets):
            folder = f"{base}/feed_id={quote(feed, safe=' ')}/service_date={day}"
            store.create_dir(folder)
            for end in ("shp", "shx", "dbf", "prj", "cpg"):
                store.move(f"{stem}.{end}", f"{folder}/part-{number:05d}.{end}")
            scheme = self.target.partition("://")[0] + "://" if not isinstance(store, fs.LocalFileSystem) else ""
            listed.append({"feed_id": feed, "service_date": day, "path": f"{scheme}{folder}/part-{number:05d}.shp", "records": records})
        store.create_dir(f"{base}/_sets")
        kinds = pa.schema([("feed_id", pa.string()), ("service_date", pa.date32()), ("path", pa.string()), ("records", pa.int64())])
        pq.write_table(pa.Table.from_pylist(listed, kinds), f"{base}/_sets/sets.parquet", filesystem=store)
        self._leave(store, base)

    def abort(self, messages: list[WrittenSets | None]) -> None:
        self._leave(*open_store(self.target))

    def _leave(self, store: fs.FileSystem, base: str) -> None:
        """Deletes the folder that this run made for its tasks."""
        if store.get_file_info(f"{base}/{self.run}").type != fs.FileType.NotFound:
            store.delete_dir(f"{base}/{self.run}")


class ShapefileSource(DataSource):
    """Spark data source ``shapefile``; ``write_sets`` prepares the rows it needs."""

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def writer(self, schema: T.StructType, overwrite: bool) -> ShapefileWriter:
        return ShapefileWriter(schema, self.options["path"], int(self.options["shape_type"]))


@F.pandas_udf(T.IntegerType())
def _parts(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: len(text_pieces(text)))


def write_sets(layer: DataFrame, target: str, shape_type: int) -> DataFrame:
    """Writes a layer with feed_id, service_date and geometry as sets below ``target``; returns their list.

    One set per feed and date; only what exceeds the size a set can have goes on in further ones.
    A set that is already there is replaced.
    """
    spark, keys = layer.sparkSession, ["feed_id", "service_date"]
    spark.dataSource.register(ShapefileSource)
    layer = reusable(layer)
    fields = [f for f in layer.schema.fields if f.name not in (*keys, "geometry")]
    points = F.array("geometry") if shape_type == POINT else F.col("geometry")
    whole = F.coalesce(F.forall(points, lambda p: p["x"].isNotNull() & p["y"].isNotNull()) & (F.size(points) > 0), F.lit(False))
    words = F.when(~whole, 6).when(F.lit(shape_type == POINT), 14).otherwise(28 + 8 * F.size(points))
    rows = layer.withColumns({"words": words.cast("long"), "xs": F.when(whole, F.transform(points, lambda p: p["x"])),
                              "ys": F.when(whole, F.transform(points, lambda p: p["y"]))})
    bytes_held = F.sum(2 * F.col("words") + TEXT_WIDTH * len(fields))
    sets = rows.groupBy(*keys).agg(F.ceil(bytes_held / SET_BYTES).alias("sets"))
    # there is a row per set, and their list goes through Spark's driver in any case, so records need not move to meet them
    rows = rows.join(F.broadcast(sets), keys).withColumn("set_no", F.pmod(F.xxhash64(*[f.name for f in fields]), "sets").cast("int"))
    parts = [F.max(_parts(f.name)) if isinstance(f.dataType, T.StringType) else F.lit(1) for f in fields]
    header = F.struct(F.count("*").alias("records"), F.sum("words").alias("words"), F.array(*parts).alias("parts"),
                      *[each(of(axis)).alias(name) for name, each, of, axis in (
                          ("min_x", F.min, F.array_min, "xs"), ("min_y", F.min, F.array_min, "ys"),
                          ("max_x", F.max, F.array_max, "xs"), ("max_y", F.max, F.array_max, "ys"))])
    headers = rows.groupBy(*keys, "set_no").agg(header.alias("header"))
    (rows.join(F.broadcast(headers), [*keys, "set_no"]).select(*keys, "set_no", "header", "geometry", *[f.name for f in fields])
     .repartition(*keys, "set_no").sortWithinPartitions(*keys, "set_no")
     .write.format("shapefile").mode("append").option("shape_type", str(shape_type)).save(target))
    return spark.read.parquet(f"{target}/_sets")


def read_set(stem: str) -> tuple[list[list[tuple[float, float]]], list[str], list[list]]:
    """Reads back a set written by ``write_set``: geometries, field names, attribute rows."""
    geometries = []
    with open(f"{stem}.shp", "rb") as shp:
        shp.seek(100)
        while True:
            head = shp.read(8)
            if len(head) < 8:
                break
            _, words = struct.unpack(">2i", head)
            body = shp.read(words * 2)
            kind = struct.unpack("<i", body[:4])[0]
            if kind == POINT:
                geometries.append([struct.unpack("<2d", body[4:20])])
            elif kind == POLYLINE:
                parts, npts = struct.unpack("<2i", body[36:44])
                start = 44 + 4 * parts
                flat = struct.unpack(f"<{2 * npts}d", body[start:start + 16 * npts])
                geometries.append(list(zip(flat[0::2], flat[1::2])))
            else:
                geometries.append([])
    with open(f"{stem}.dbf", "rb") as dbf:
        head = dbf.read(32)
        count, header_len, record_len = struct.unpack("<IHH", head[4:12])
        fields = []
        while True:
            desc = dbf.read(32)
            if desc[:1] == b"\r":
                break
            fields.append((desc[:11].split(b"\0")[0].decode("ascii"), desc[11:12].decode("ascii"),
                           desc[16], desc[17]))
        dbf.seek(header_len)
        rows = []
        for _ in range(count):
            raw = dbf.read(record_len)[1:]
            row, pos = [], 0
            for _, kind, width, dec in fields:
                cell = raw[pos:pos + width]
                pos += width
                text = cell.decode("utf-8").strip()
                if text == "":
                    row.append(None)
                elif kind == "N":
                    row.append(float(text) if dec else int(text))
                else:
                    row.append(cell.decode("utf-8").rstrip(" "))
            rows.append(row)
    return geometries, [f[0] for f in fields], rows
