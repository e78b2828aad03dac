"""Tables that jobs change step by step and later jobs read.

A stored table consists of parts, such as the months of the sales.  Each part is a
list of folders that never change once written.  A version is one small record that
names the current folders of every part, the highest id that each table ever gave, and
the steps that led to it.  A step writes the folders of the parts that it changes, then its
version; parts without changes keep their folders.  A step that changes a few rows of a large
table writes only these, as a further folder that readers lay over the older ones.  A step that fails leaves no version,
and one that is done is found in the record and not run again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millstone.operators.keys import checked_broadcast
from millstone.schema import SALES, SCHEMAS
from millstone.sources import sinks
from millstone.sources.tables import Tables, table_path
from millstone.streaming.daily_sales import source_files

PART = "_part"  # the column by which a table is written in parts
WHOLE = "all"
CHANGES = ".changes"  # ends the names of folders that hold changed rows
MARKS = T.StructType().add("present", "boolean").add("replaces", "boolean").add("step", "integer")


@dataclass(frozen=True)
class Version:
    """Folders by table and part, and finished steps with their result folders.

    ``highest`` holds the highest id that each table ever gave, ``nameable`` the highest
    that requests may name: rows that the steps created are unknown to them.
    """

    parts: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    highest: dict[str, int] = field(default_factory=dict)
    nameable: dict[str, int] = field(default_factory=dict)
    steps: dict[str, str] = field(default_factory=dict)

    def with_parts(self, table: str, changed: dict[str, list[str]]) -> Version:
        """This version with other folders for some parts of ``table``; a part without folders ends."""
        merged = {part: paths for part, paths in (self.parts.get(table, {}) | changed).items() if paths}
        return replace(self, parts=self.parts | {table: merged})

    def after(self, changes: Version) -> Version:
        """This version with the parts and highest ids of ``changes``, which never lower an id."""
        version = self
        for table, parts in changes.parts.items():
            version = version.with_parts(table, parts)
        highest = {name: max(i, self.highest.get(name, 0)) for name, i in changes.highest.items()}
        return replace(version, highest=self.highest | highest)

    def with_step(self, step: str, result: str) -> Version:
        return replace(self, steps=self.steps | {step: result})


def latest(spark: SparkSession, job: str) -> Version:
    """The newest version that ``job`` wrote, or an empty one."""
    run = sinks.latest_committed(spark, job)
    return Version(**json.loads(spark.read.text(f"{run}/version").first()[0])) if run else Version()


def commit(spark: SparkSession, run: str, version: Version) -> Version:
    """Make ``version`` the newest one; written after all folders that it names."""
    spark.range(1).select(F.lit(json.dumps(asdict(version))).alias("value")).coalesce(1).write.text(f"{run}/version")
    sinks.commit(spark, run)
    return version


def write_parts(rows: DataFrame, part: str, path: str) -> dict[str, list[str]]:
    """Write ``rows`` with one folder for each value of the column ``part``; the folders by value."""
    named = rows.withColumn(PART, F.col(part).cast("string"))
    # Large parts are split into several files, small ones share a task.
    sinks.write_parquet(named.hint("rebalance", PART), path, partition_by=[PART])
    files = rows.sparkSession.read.schema(rows.schema).parquet(path).inputFiles()
    values = {file.rsplit("/", 2)[1].removeprefix(f"{PART}=") for file in files if f"/{PART}=" in file}
    return {value: [f"{path}/{PART}={value}"] for value in sorted(values)}


def is_changes(path: str) -> bool:
    return path.rsplit("/", 2)[1].endswith(CHANGES)


def fingerprint(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> str:
    """A short digest of the names, sizes and change times of the files of ``tables``.

    Jobs keep their versions under it, so that replaced input starts a new chain.
    """
    digest = hashlib.sha1(data_dir.encode())
    for name in sorted(tables):
        files = source_files(spark, table_path(data_dir, name))
        state = files.agg(F.count("*"), F.sum("length"), F.sum(F.xxhash64("path", "modificationTime", "length") / 2**20)).first()
        digest.update(repr((name, *state)).encode())
    return digest.hexdigest()[:16]


class StoredTables(Tables):
    """The sales model as of a version; tables that it doesn't hold come from ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, version: Version):
        super().__init__(spark, data_dir)
        self.version = version
        self.highest = version.highest

    def read(self, table: str, parts: Iterable[str] | None = None, schema=None) -> DataFrame:
        """A stored table, or only some of its parts."""
        stored = self.version.parts.get(table, {})
        chosen = stored if parts is None else [p for p in parts if p in stored]
        schema = schema or SCHEMAS[table]
        paths = [path for part in chosen for path in stored[part]]
        changed = [path for path in paths if is_changes(path)]
        whole = [path for path in paths if not is_changes(path)]
        rows = self.spark.read.schema(schema).parquet(*whole) if whole else self.spark.createDataFrame([], schema)
        if not changed:
            return rows
        newest = self.newest_changes(changed, schema)
        # Few ids go to the table, which isn't shuffled for them.
        older = checked_broadcast(newest.where("replaces").select("id"))
        columns = schema.fieldNames()
        return rows.join(older, "id", "left_anti").select(*columns).unionByName(newest.where("present").select(*columns))

    def newest_changes(self, paths: list[str], schema: T.StructType) -> DataFrame:
        """The last change of each id in these folders, with its :data:`MARKS`."""
        rows = self.spark.read.schema(T.StructType([*schema.fields, *MARKS.fields])).parquet(*paths)
        if len({path.rsplit("/", 1)[0] for path in paths}) == 1:  # a step changes each id once
            return rows
        return rows.groupBy("id").agg(F.max_by(F.struct(*rows.columns), "step").alias("v")).select("v.*")

    def write_changes(self, table: str, rows: DataFrame, part: str, path: str) -> dict[str, list[str]]:
        """Write changed rows beside the older folders of their parts, which stay; the folders by part.

        ``rows`` hold each id once and carry ``present``, false for rows that are gone.
        """
        replaces = F.col("id") <= self.highest[table] if table in self.highest else F.lit(True)
        marked = rows.withColumns({"replaces": replaces, "step": F.lit(len(self.version.steps))})
        stored = self.version.parts.get(table, {})
        return {name: folders + stored.get(name, []) for name, folders in write_parts(marked, part, path + CHANGES).items()}

    def load(self, name: str) -> DataFrame:
        if name == "sale_records" and "sales" in self.version.parts:
            return self.read("sales", schema=SALES)
        return self.read(name) if name in self.version.parts else super().load(name)

    @property
    def sales(self) -> DataFrame:
        """The stored sales hold each sale once."""
        return self.sale_records if "sales" in self.version.parts else super().sales

    def known(self, name: str) -> DataFrame:
        rows, limit = getattr(self, name), self.version.nameable.get("sales" if name == "sale_records" else name)
        return rows if limit is None else rows.where(F.col("id") <= limit)
