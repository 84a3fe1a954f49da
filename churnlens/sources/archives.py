"""Loading of zipped CSV exports into raw tables, as a batch or as a stream of archives.

An export is a folder of zip archives, each holding one UTF-8 CSV file with a header row. An empty field
is NULL, a quoted empty field is empty text. :class:`ZippedCsv` is a data source for such folders: each archive
is one partition, unpacked and parsed a few thousand records at a time, so its size doesn't matter. Fields are
typed by the table's declared schema.

A load takes the archives that no earlier load has finished, in groups. Each group is written to its own
folder, then a marker names the folder and its archives. A load that stops part-way leaves at most a folder
without a marker, which no reader sees, so running it again neither repeats nor skips an archive. An archive
is known by its file name. Run one load of a table at a time.
"""

from __future__ import annotations

import csv
import io
import json
import sys
import uuid
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from churnlens.sources.publish import list_names, read_marker, write_marker

RECORDS_PER_BATCH = 4096
ADDED = ("archive", "damage")


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def archive_names(folder: str) -> list[str]:
    store, path = store_of(folder)
    files = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(f.base_name for f in files if f.is_file and f.base_name.endswith(".zip"))


def csv_records(path: str, columns: list[str]) -> Iterator[list[str | None]]:
    """The records of the one CSV file in a zip archive, in the order of ``columns``."""
    csv.field_size_limit(sys.maxsize)
    store, inner = store_of(path)
    with store.open_input_file(inner) as data, zipfile.ZipFile(data) as z:
        members = [m for m in z.namelist() if not m.endswith("/")]
        if len(members) != 1:
            raise ValueError(f"{path} holds {len(members)} files instead of one")
        with io.TextIOWrapper(z.open(members[0]), encoding="utf-8", newline="") as text:
            reader = csv.reader(text, quoting=csv.QUOTE_NOTNULL, strict=True)
            header = next(reader, [])
            if sorted(header) != sorted(columns):
                raise ValueError(f"{path} has the columns {header} instead of {columns}")
            place = [header.index(c) for c in columns]
            for record in reader:
                if len(record) != len(header):
                    raise ValueError(f"{path}, line {reader.line_num}: {len(record)} fields instead of {len(header)}")
                yield [record[i] for i in place]


class Archive(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class Archives:
    """Archives of a folder. Text columns come from the CSV; ``archive`` and ``damage``, where asked for, are added.

    With ``damage`` an archive is read through once before any row is passed on, and one that can't be read to its
    end gives a single row that says why. Without it such an archive ends the read.
    """

    def __init__(self, schema: T.StructType, options: dict):
        self.names, self.folder, self.options = schema.fieldNames(), options["path"].rstrip("/"), dict(options)

    def parts(self, names: list[str]) -> list[Archive]:
        return [Archive(f"{self.folder}/{n}") for n in names]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        columns, name = [c for c in self.names if c not in ADDED], partition.path.rsplit("/", 1)[1]

        def batch(rows: list, damage: str | None = None) -> pa.RecordBatch:
            values = dict(zip(columns, zip(*rows))) | {"archive": [name] * len(rows), "damage": [damage] * len(rows)}
            return pa.RecordBatch.from_arrays([pa.array(values[c], pa.string()) for c in self.names], names=self.names)

        if "damage" in self.names:
            try:
                deque(csv_records(partition.path, columns), maxlen=0)
            except (zipfile.BadZipFile, zlib.error, EOFError, ValueError, csv.Error) as error:
                yield batch([[None] * len(columns)], f"{type(error).__name__}: {error}")
                return
        records = csv_records(partition.path, columns)
        while rows := list(islice(records, RECORDS_PER_BATCH)):
            yield batch(rows)


class ArchiveReader(Archives, DataSourceReader):
    """The archives that the option ``archives`` lists, or all."""

    def partitions(self) -> list[Archive]:
        return self.parts(json.loads(self.options["archives"]) if "archives" in self.options else archive_names(self.folder))


class ArchiveStreamReader(Archives, DataSourceStreamReader):
    """Archives as they arrive.

    They are noted in the folder ``log``, one file for each group of new ones. The offset is the number of groups,
    so a restarted stream reads the same groups again, whatever has been added since.
    """

    def initialOffset(self) -> dict:
        return {"groups": 0}

    def latestOffset(self) -> dict:
        store, log = store_of(self.options["log"])
        store.create_dir(log)
        groups = sum(f.base_name.isdigit() for f in store.get_file_info(fs.FileSelector(log)))
        seen = {name for n in range(groups) for name in self.group(n)}
        new = [n for n in archive_names(self.folder) if n not in seen]
        if not new:
            return {"groups": groups}
        with store.open_output_stream(f"{log}/{groups:012d}.new") as f:
            f.write(json.dumps(new).encode())
        store.move(f"{log}/{groups:012d}.new", f"{log}/{groups:012d}")
        return {"groups": groups + 1}

    def group(self, n: int) -> list[str]:
        store, log = store_of(self.options["log"])
        with store.open_input_stream(f"{log}/{n:012d}") as f:
            return json.loads(f.read())

    def partitions(self, start: dict, end: dict) -> list[Archive]:
        return self.parts([name for n in range(start["groups"], end["groups"]) for name in self.group(n)])


class ZippedCsv(DataSource):
    """``format("zipped_csv")``: a folder of zipped CSV files, with a schema of text columns."""

    @classmethod
    def name(cls) -> str:
        return "zipped_csv"

    def reader(self, schema: T.StructType) -> ArchiveReader:
        return ArchiveReader(schema, self.options)

    def streamReader(self, schema: T.StructType) -> ArchiveStreamReader:
        return ArchiveStreamReader(schema, self.options)


def as_text(schema: T.StructType, *added: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in [*schema.fieldNames(), *added]])


def typed(schema: T.StructType) -> list[Column]:
    """The columns of a schema from their text; a value that its type cannot hold fails the read."""
    def column(field: T.StructField) -> Column:
        raw = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            return raw
        value = raw.try_cast(field.dataType)
        bad = F.raise_error(F.concat(F.lit(f"{field.name} is not {field.dataType.simpleString()}: "), raw))
        return F.when(raw.isNull() | value.isNotNull(), value).otherwise(bad).alias(field.name)

    return [column(f) for f in schema]


def read_archives(spark: SparkSession, folder: str, names: list[str], schema: T.StructType) -> DataFrame:
    """Rows of some zipped CSV files of a folder."""
    spark.dataSource.register(ZippedCsv)
    return spark.read.format("zipped_csv").schema(as_text(schema)).option("archives", json.dumps(names)).load(folder).select(*typed(schema))


def _loads(spark: SparkSession, root: str, table: str) -> list[dict]:
    folder = f"{root}/{table}/_loads"
    return [json.loads(read_marker(spark, f"{folder}/{name}")) for name in list_names(spark, folder)]


def load_archives(spark: SparkSession, folder: str, table: str, schema: T.StructType, root: str,
                  archives_per_group: int = 1000) -> DataFrame:
    """Load the new archives of ``folder`` into the raw table ``table`` under ``root``; returns the whole table."""
    done = {a for load in _loads(spark, root, table) for a in load["archives"]}
    new = [n for n in list_names(spark, folder) if n.endswith(".zip") and n not in done]
    for at in range(0, len(new), archives_per_group):
        group, load_id = new[at:at + archives_per_group], uuid.uuid4().hex
        data = f"{root}/{table}/data/{load_id}"
        read_archives(spark, folder, group, schema).write.parquet(data)
        write_marker(spark, f"{root}/{table}/_loads/{load_id}", json.dumps({"data": data, "archives": group}))
    return loaded_table(spark, root, table, schema)


def loaded_table(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All rows of a raw table from its finished loads."""
    folders = [load["data"] for load in _loads(spark, root, table)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def run_archive_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType, root: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Load archives into the raw table ``table`` under ``root`` as they arrive in ``folder``.

    Every row keeps the name of its ``archive``. Damaged archives add no rows and are listed by :func:`damaged_archives`.
    Each batch is written to its own folder, which counts once a marker named after the batch exists.
    """
    spark.dataSource.register(ZippedCsv)
    rows = (spark.readStream.format("zipped_csv").schema(as_text(schema, *ADDED)).option("log", f"{checkpoint}/arrived").load(folder)
            .select(*typed(schema), *ADDED))

    def handle(batch: DataFrame, batch_id: int) -> None:
        marker = f"b{batch_id:012d}"
        if marker not in list_names(spark, f"{root}/{table}/_loads"):
            data = f"{root}/{table}/data/{uuid.uuid4().hex}"
            batch.write.parquet(data)
            write_marker(spark, f"{root}/{table}/_loads/{marker}", json.dumps({"data": data}))

    writer = rows.writeStream.option("checkpointLocation", f"{checkpoint}/stream").foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def streamed_table(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All rows that the stream has loaded, with the name of their ``archive``."""
    full = T.StructType([*schema.fields, *(T.StructField(c, T.StringType()) for c in ADDED)])
    return loaded_table(spark, root, table, full).where("damage is null").drop("damage")


def damaged_archives(spark: SparkSession, root: str, table: str) -> DataFrame:
    """``archive`` and ``damage`` of the archives that couldn't be read."""
    return loaded_table(spark, root, table, T.StructType([T.StructField(c, T.StringType()) for c in ADDED])).where("damage is not null")
