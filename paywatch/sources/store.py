"""A schema of Parquet tables at a shared location, registered in the session catalog.

Tables are external: data lives under ``root/<table>`` and the catalog entry
points at it, so a new session (or a restarted job) finds the same table and
an overwrite never collides with a stale managed location.

Every overwrite writes a version of its own, in a new folder, and then points
the catalog entry at it. Two jobs that replace one table at the same time do
not touch each other's files, and each returns what it wrote itself. A new
session finds the latest complete version. Earlier versions stay where they
are, as others may still read them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paywatch.schemas import GOLD_ANOMALY, GOLD_KPI_5M, GAME_EVENTS, PAYMENT_ATTEMPTS, ddl


class TableStore:
    """Namespace ``database`` whose tables are Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "paywatch"):
        self.spark = spark
        self.database = database
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        self.root = (root or f"{warehouse}/{database}.db").rstrip("/")
        self._versions: dict[str, str] = {}

    def path(self, name: str) -> str:
        """Folder of the table's data: the version this store wrote or found first, else one that streams write in place."""
        if name not in self._versions:
            found = self._latest_version(name)
            if not found:
                return f"{self.root}/{name}"
            self._versions[name] = found
        return f"{self._versions[name]}/data"

    def _latest_version(self, name: str) -> str | None:
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}.versions/*/data/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        folders = [str(f.getPath().getParent().getParent()) for f in found or []]
        return max(folders, key=lambda f: f.rsplit("/", 1)[1], default=None)

    def create_schema(self, comment: str = "Payment monitoring tables") -> DataFrame:
        """Create the namespace if missing and return the catalog's namespace listing."""
        safe = comment.replace("'", "")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` COMMENT '{safe}' "
                       f"LOCATION '{self.root}'")
        return self.spark.sql("SHOW DATABASES")

    def create_tables(self) -> DataFrame:
        """Create the four monitoring tables, typed and empty, if missing."""
        self.create_schema()
        specs = {
            "silver_payments": (PAYMENT_ATTEMPTS, "Clean payment attempts, one per attempt_id"),
            "silver_game_events": (GAME_EVENTS, "Clean game events, one per event_id"),
            "gold_kpi_5m": (GOLD_KPI_5M, "Five-minute payment KPIs per platform, version, region, provider"),
            "gold_anomaly": (GOLD_ANOMALY, "Anomaly scores per five-minute bucket and metric"),
        }
        for name, (schema, comment) in specs.items():
            if not self.exists(name):
                self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(name))
            self._register(name, schema, comment)
        return self.list_tables()

    def list_tables(self) -> DataFrame:
        return self.spark.sql(f"SHOW TABLES IN `{self.database}`")

    def exists(self, name: str) -> bool:
        jvm = self.spark._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)

    def _register(self, name: str, schema: T.StructType | None = None, comment: str | None = None,
                  partition_by: str | None = None) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        qualified = f"`{self.database}`.`{name}`"
        if self.spark.catalog.tableExists(f"{self.database}.{name}"):
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.catalog.createTable(f"{self.database}.{name}", path=self.path(name), source="parquet",
                                           **({"description": comment} if comment else {}))
        if partition_by:
            self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")

    def overwrite(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Replace a table's data and schema with ``df``; returns the table as stored.

        With ``partition_by`` the table is stored in one folder per value (a UTC
        date), so later reads and refreshes prune to the dates they need. Rows
        are first rebalanced on that column: adaptive execution cuts each date
        into evenly sized tasks, so every task writes one file of one date
        instead of one small file per date.
        """
        version = f"{self.root}/{name}.versions/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame([], df.schema).coalesce(1).write.parquet(f"{version}/schema")
        writer = df.write
        if partition_by:
            writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        writer.parquet(f"{version}/data")
        self._versions[name] = version
        self._reset(name, partition_by, df.schema)
        return self.read(name)

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: str) -> DataFrame:
        """Replace only the partitions that ``df`` holds rows for; others stay as stored."""
        (df.hint("rebalance", partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_by).parquet(self.path(name)))
        self._reset(name, partition_by)
        return self.read(name)

    def append(self, df: DataFrame, name: str, partition_by: str | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(name))
        self._reset(name, partition_by)

    def _reset(self, name: str, partition_by: str | None, schema: T.StructType | None = None) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS `{self.database}`.`{name}`")
        self.publish(name, partition_by, schema)

    def publish(self, name: str, partition_by: str | list[str] | None = None,
                schema: T.StructType | None = None, new_partitions: list[dict] | None = None) -> None:
        """Make data written under ``path(name)`` queryable as ``database.name``.

        The first call in a session registers the table (with ``schema`` when
        given, so an empty folder can be registered too) and recovers every
        partition folder once, so a restarted job sees what earlier runs wrote.
        Later calls refresh the table and add only ``new_partitions`` (a
        streaming batch knows what it wrote), or recover all when none are named.
        """
        qualified = f"`{self.database}`.`{name}`"
        parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
        registered = self._registered_here(name)
        if not registered:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
            if schema is None:
                self.spark.catalog.createTable(f"{self.database}.{name}", path=self.path(name), source="parquet")
            else:
                partitioned = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({ddl(schema)}) USING parquet{partitioned} "
                               f"LOCATION '{self.path(name)}'")
        else:
            self.spark.sql(f"REFRESH TABLE {qualified}")
        if not parts:
            return
        if not registered or new_partitions is None:
            self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
            return
        for values in new_partitions:
            spec = ", ".join(f"`{k}` = '{v}'" for k, v in values.items())
            self.spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS PARTITION ({spec})")

    def open(self, name: str, partition_by: str | list[str] | None = None) -> DataFrame | None:
        """The catalog table ``name`` if its folder exists (registering it in this session if needed), else None."""
        if not self._registered_here(name):
            if not self.exists(name):
                return None
            self.publish(name, partition_by)
        return self.table(name)

    def _registered_here(self, name: str) -> bool:
        """Whether the catalog holds ``name`` at this store's folder; an entry elsewhere is dropped (external, no data loss)."""
        if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            return False
        qualified = f"`{self.database}`.`{name}`"
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").collect()
        location = rows[0]["data_type"].rstrip("/") if rows else ""
        if location.replace("file:", "") == self.path(name).replace("file:", ""):
            return True
        self.spark.sql(f"DROP TABLE {qualified}")
        return False

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """The stored table, under ``schema`` or the one it was written with, so that a table without rows reads too."""
        path = self.path(name)
        if schema is None and name in self._versions:
            schema = self.spark.read.parquet(f"{self._versions[name]}/schema").schema
        return (self.spark.read.schema(schema) if schema is not None else self.spark.read).parquet(path)

    def table(self, name: str) -> DataFrame:
        """The catalog table: partition filters are resolved against the catalog's partition list
        before any folder is listed, so a read of a few dates stays cheap however many partitions exist."""
        return self.spark.table(f"`{self.database}`.`{name}`")


