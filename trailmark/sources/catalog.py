"""Layered Parquet catalog: namespaces as folders, immutable table versions.

Layout below a root folder: ``<root>/<layer>/<table>/v000001`` ...  A version
is complete when Spark's commit marker ``_SUCCESS`` is in it; readers take the
newest complete version, so a job never overwrites the data it reads and a
failed write is simply ignored and redone by the next run.

Large tables that change a little with each load are stored by event day.  A
version of such a table is a short list of days with the folder that holds each
day's rows, so a run writes only the days that it changes, and earlier versions
stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmark.operators.dedup import assert_unique
from trailmark.schemas import TYPED_ACTIONS, TYPED_PAGES, TYPED_SIGNUPS
from trailmark.session import shared_root

_NO_DAY, _SCHEMA_ONLY = "none", "schema"
_PARTS_OF_A_DAY = 8
# A day in more files than this is gathered anew when it is next written.
_MOST_FILES_OF_A_DAY = 32
# Keys that every task can hold at once.
_MOST_KEYS_TO_SEND = 1_000_000
LAYERS = ("staging", "typed", "quarantine", "analytics")
TYPED_TABLES = {"actions": TYPED_ACTIONS, "signups": TYPED_SIGNUPS, "page_categories": TYPED_PAGES}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def event_day(time_column: str) -> Column:
    """The name of the day under which a row is stored."""
    return F.coalesce(F.to_date(time_column).cast("string"), F.lit(_NO_DAY)).alias("event_day")


class Catalog:
    """Tables of the staging, typed, quarantine and analytics layers under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, name: str) -> "Catalog":
        """A fresh catalog below the shared folder of ``spark.checkpoint.dir``."""
        return cls(spark, f"{shared_root(spark)}/trailmark/{name}-{uuid.uuid4().hex[:12]}")

    def create_namespaces(self) -> None:
        for layer in LAYERS:
            mkdirs(self.spark, f"{self.root}/{layer}")

    def create_tables(self, tables: dict[str, StructType] = TYPED_TABLES, layer: str = "typed") -> None:
        """Create each missing table as an empty first version with its declared schema."""
        for name, schema in tables.items():
            if not self.versions(layer, name):
                self.write_version(self.spark.createDataFrame([], schema), layer, name)

    def register_views(self) -> list[str]:
        """Register the newest version of every table as temp view ``<layer>_<table>``.

        For ad-hoc SQL over the layers: ``spark.sql("SELECT ... FROM typed_actions")``.
        """
        names = []
        for layer in LAYERS:
            for table in list_dirs(self.spark, f"{self.root}/{layer}"):
                df = self.read(layer, table)
                if df is None and exists(self.spark, f"{self.table_path(layer, table)}/data"):
                    df = self.spark.read.parquet(f"{self.table_path(layer, table)}/data")
                if df is not None:
                    df.createOrReplaceTempView(f"{layer}_{table}")
                    names.append(f"{layer}_{table}")
        return names

    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def versions(self, layer: str, table: str) -> list[str]:
        base = self.table_path(layer, table)
        return [d for d in list_dirs(self.spark, base)
                if d.startswith("v") and exists(self.spark, f"{base}/{d}/_SUCCESS")]

    def latest_path(self, layer: str, table: str) -> str | None:
        v = self.versions(layer, table)
        return f"{self.table_path(layer, table)}/{v[-1]}" if v else None

    def read(self, layer: str, table: str, version: str | None = None) -> DataFrame | None:
        """The newest version of a table, or a given one; None if there is none."""
        path = f"{self.table_path(layer, table)}/{version}" if version else self.latest_path(layer, table)
        if path is None:
            return None
        stored = self.spark.read.parquet(path)
        if stored.columns != ["event_day", "folder"]:
            return stored
        return self.spark.read.parquet(*[d.folder for d in stored.collect()])

    def stored_days(self, layer: str, table: str, version: str | None = None) -> dict[str, str]:
        """Which folder holds each event day of a table stored by day (rows without a time: day ``none``).

        A day whose rows change gets another folder, so two versions differ in the days whose folders differ.
        """
        path = f"{self.table_path(layer, table)}/{version}" if version else self.latest_path(layer, table)
        listed = self.spark.read.parquet(path).collect() if path else []
        return {d.event_day: d.folder for d in listed if d.event_day != _SCHEMA_ONLY}

    def replace_rows(self, rows: DataFrame, layer: str, table: str, key: str, time_column: str,
                     whole: bool = False, derived: dict[str, Column] | None = None) -> DataFrame:
        """Store rows by event day in place of those with the same keys; returns the new version of the table.

        Only days that gain or lose a row are written; all others keep their files.  With ``whole`` the rows
        are the entire table.  Keys are checked unique before the version is published, and a run that stops
        before that leaves the earlier version as it was.

        ``derived`` are further columns that follow from those of ``rows``; they are added after the rows were shuffled.
        Where few rows of the earlier version are replaced, the others are copied day by day without a shuffle.
        """
        base = f"{self.table_path(layer, table)}/days/{uuid.uuid4().hex}"
        data, schema, replaced = f"{base}/rows", f"{base}/schema", f"{base}/replaced"
        derived = derived or {}

        def write(df: DataFrame) -> set[str]:
            df.write.mode("append").partitionBy("event_day").parquet(data)
            return {d.split("=", 1)[1] for d in list_dirs(self.spark, data)}

        def gathered(df: DataFrame) -> DataFrame:
            # Few files a day, and still several tasks for a day with many rows.
            part = F.pmod(F.xxhash64(key), F.lit(_PARTS_OF_A_DAY))
            return df.withColumn("event_day", event_day(time_column)).repartition("event_day", part).withColumns(derived)

        written = write(gathered(rows))
        empty = self.spark.createDataFrame([], rows.withColumns(derived).schema)
        empty.write.parquet(schema)
        before = {} if whole else self.stored_days(layer, table)
        if before and written:
            keys = self.spark.read.parquet(data).select(key)
            self._days(before, before).select(key, event_day(time_column)).join(keys, key, "left_semi").write.parquet(replaced)
            gone = self.spark.read.parquet(replaced)
            touched = (written | {r.event_day for r in gone.select("event_day").distinct().collect()}) & set(before)
            if touched:
                old, gone = self._days(before, touched), gone.select(key)
                if gone.count() <= _MOST_KEYS_TO_SEND and len(old.inputFiles()) <= _MOST_FILES_OF_A_DAY * len(touched):
                    stay = old.join(F.broadcast(gone), key, "left_anti").select(*empty.columns, event_day(time_column))
                else:
                    stay = gathered(old.join(gone, key, "left_anti").select(rows.columns))
                written = write(stay)
            before = {d: folder for d, folder in before.items() if d not in touched}
        if written:
            assert_unique(self.spark.read.parquet(data), [key], f"{layer} {table}")
        days = before | {d: f"{data}/event_day={d}" for d in written}
        listed = [*sorted(days.items()), (_SCHEMA_ONLY, schema)]
        self.write_version(self.spark.createDataFrame(listed, "event_day string, folder string").coalesce(1), layer, table)
        return self.spark.read.parquet(*[folder for _, folder in listed])

    def _days(self, folders: dict[str, str], days) -> DataFrame:
        return self.spark.read.parquet(*[folders[d] for d in sorted(days)])

    def record_inputs(self, table: str, inputs: tuple[str, ...]) -> None:
        """Note which newest versions belong to the state that an analytics table was just brought to.

        ``inputs`` are typed tables or tables of the analytics layer.  A later run
        finds out what changed from this record.  A run that stops before it is
        written is simply repeated from the record before.
        """
        row = tuple(self.versions(self._layer_of(name), name)[-1] for name in inputs)
        schema = ", ".join(f"{name} string" for name in inputs)
        self.write_version(self.spark.createDataFrame([row], schema), "analytics", f"{table}_inputs")

    def recorded_inputs(self, table: str) -> dict[str, DataFrame]:
        """The tables as last recorded for an analytics table; empty without a record."""
        record = self.read("analytics", f"{table}_inputs")
        return {} if record is None else {
            t: self.read(self._layer_of(t), t, v) for t, v in record.first().asDict().items()}

    @staticmethod
    def _layer_of(table: str) -> str:
        return "typed" if table in TYPED_TABLES else "analytics"

    def _next_path(self, layer: str, table: str) -> str:
        base = self.table_path(layer, table)
        taken = [int(d[1:]) for d in list_dirs(self.spark, base) if d[1:].isdigit()]
        return f"{base}/v{(max(taken) + 1 if taken else 1):06d}"

    def write_version(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Write ``df`` as the next version of the table and return it read back."""
        path = self._next_path(layer, table)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def publish(self, df: DataFrame, layer: str, table: str, key: str) -> DataFrame:
        """Write ``df`` as the next version once its key is known to be unique, and return it read back.

        The rows are first written to a folder that readers ignore.  If the
        check fails, it raises and the newest version stays what it was.
        """
        base = self.table_path(layer, table)
        pending = f"{base}/_pending-{uuid.uuid4().hex}"
        df.write.parquet(pending)
        assert_unique(self.spark.read.parquet(pending), [key], f"{layer} {table}")
        path = self._next_path(layer, table)
        fs, source = _fs(self.spark, pending)
        if not fs.rename(source, _fs(self.spark, path)[1]):
            raise OSError(f"could not publish {path}")
        return self.spark.read.parquet(path)

    def append(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Append ``df`` to a Parquet dataset (one folder, files added per write)."""
        path = f"{self.table_path(layer, table)}/data"
        df.write.mode("append").parquet(path)
        return self.spark.read.parquet(path)
