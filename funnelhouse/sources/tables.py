"""A warehouse: named Parquet tables in one shared folder.

Parquet has no keys, so keyed writes are composed from anti-joins and appends
(see ``funnelhouse.operators.merge``); control tables are append-only logs read
as their latest row per key.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelhouse.operators.merge import latest_per_key
from funnelhouse.schemas import DEFAULTS, LOG_KEYS, TABLE_VERSIONS, TABLES

# Most bytes of these tables are ids in hexadecimal text, which zstd halves and Spark's default doesn't shrink.
COMPRESSION = "zstd"


def conform(df: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """``df`` with the schema's columns in order and types; omitted columns take their default."""
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = F.lit(defaults.get(field.name))
            cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Warehouse:
    """Parquet tables under ``root``, each read with its declared schema."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType] | None = None,
                 fresh: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(TABLES if schemas is None else schemas)
        self._present: set[str] = set()
        self._replaced: set[str] = set()
        # A fresh warehouse holds only the tables written through this object.
        self._fresh = fresh

    @classmethod
    def new(cls, spark: SparkSession, name: str) -> "Warehouse":
        """An empty warehouse in a new folder under the session's shared folder."""
        from funnelhouse.session import new_workspace
        return cls(spark, new_workspace(spark, name), fresh=True)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def ensure(self, name: str) -> None:
        """Create the table, empty, if it does not exist yet."""
        if name in self._present:
            return
        empty = self.spark.createDataFrame([], self.schemas[name])
        empty.write.mode("ignore").parquet(self.path(name))
        self._present.add(name)

    def read(self, name: str) -> DataFrame:
        """The stored table; a table never written reads as an empty frame of its schema."""
        if self._fresh and name not in self._present:
            return self.spark.createDataFrame([], self.schemas[name])
        return self._scan(self._folder(name), self.schemas[name])

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)

    def _versions(self, name: str) -> tuple[int, str]:
        """Number and folder of the version that last replaced a table; 0 and its own folder without one."""
        if self._fresh and not self._replaced:
            return 0, self.path(name)
        log = self._scan(self.path("table_versions"), TABLE_VERSIONS).filter(F.col("table_name") == name)
        last = log.agg(F.max(F.struct("version", "folder"))).first()[0]
        return (last.version, f"{self.root}/{last.folder}") if last else (0, self.path(name))

    def _folder(self, name: str) -> str:
        if self._fresh and name not in self._replaced:
            return self.path(name)
        return self._versions(name)[1]

    def current(self, name: str) -> DataFrame:
        """The latest row per key of a table that is a log of changes."""
        return latest_per_key(self.read(name), LOG_KEYS[name], "logged_at").drop("logged_at")

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows; columns the frame omits take the table's defaults."""
        rows = conform(df, self.schemas[name], DEFAULTS.get(name))
        rows.write.mode("append").parquet(self._folder(name), compression=COMPRESSION)
        self._present.add(name)

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a table; the frame may read the table itself.

        The rows go to a new folder, which one log row then makes the current version. A
        write that stops before that leaves the old table whole. Older versions stay for
        readers that have started on them.
        """
        folder = f"{name}-{uuid.uuid4().hex}"
        conform(df, self.schemas[name], DEFAULTS.get(name)).write.parquet(f"{self.root}/{folder}", compression=COMPRESSION)
        entry = self.spark.createDataFrame([(name, self._versions(name)[0] + 1, folder)], TABLE_VERSIONS)
        entry.coalesce(1).write.mode("append").parquet(self.path("table_versions"))
        self._present.add(name)
        self._replaced.add(name)
