"""The ledger warehouse: five Parquet tables under one root, with versions and views.

Layout: ``<root>/<table>/v=<n>/`` holds version n of a table. The current
version is the highest one whose write finished (its ``_SUCCESS`` marker
exists), so a failed rewrite never replaces good data: readers switch only
after the new version is complete. Keyed appends add files to the current
version; rewrites (the wallet upsert) write the next version.

``bank_transactions`` is partitioned by ``booking_month``: a transaction id
includes its booking date, so a repeat can only be in the same month, and a load
joins its batch against the stored months it touches only. Readers drop the
partition column so the stored schema is unchanged.

All file-system access goes through Hadoop's FileSystem API, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.plans.workspace import new_folder
from ledgerspark.schemas import TABLES

PARTITION_COLUMNS = {"bank_transactions": "booking_month"}
MONTH_FORMAT = "yyyy-MM"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if it does not exist yet."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def scratch_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` on the storage that all executors share."""
    return new_folder(spark, f"ledgerspark-{name}")


@dataclass
class LoadResult:
    """Counts of one load, gathered while it wrote (no second pass over the target).

    batch: the records that a keyed load read, as stored for it.
    """

    table: str
    read: int = 0
    rejected: int = 0
    inserted: int = 0
    updated: int = 0
    skipped: int = 0
    batch: DataFrame | None = field(default=None, repr=False, compare=False)

    def as_row(self) -> tuple:
        return (self.table, self.read, self.inserted, self.skipped, self.updated, self.rejected)


class Warehouse:
    """Tables of one ledger under ``root``.

    With a ``database``, writes keep that catalog database's tables in step
    (``ledgerspark.plans.catalog`` creates them). With ``buckets`` as well, tables that are
    not partitioned are stored in so many buckets by key, so that a load joins its batch to
    them without moving stored rows. Take about as many as shuffle partitions, and
    the same number whenever the warehouse is opened.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None, buckets: int | None = None):
        if buckets and not database:
            raise ValueError("buckets need a database")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.buckets = buckets

    # ------------------------------------------------------------ versions

    def current_version(self, table: str) -> int | None:
        names = [name for name in list_dirs(self.spark, f"{self.root}/{table}") if name.startswith("v=")]
        for name in sorted(names, key=lambda name: int(name[2:]), reverse=True):
            if path_exists(self.spark, f"{self.root}/{table}/{name}/_SUCCESS"):
                return int(name[2:])
        return None

    def version_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version:06d}"

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def create_missing(self) -> list:
        """Create every absent table as an empty version 1; returns the names created."""
        created = []
        for table, (schema, _) in TABLES.items():
            if not self.exists(table):
                self._write(table, self.spark.createDataFrame([], schema), 1, "errorifexists")
                created.append(table)
        return created

    def list_tables(self) -> list:
        return [t for t in TABLES if self.exists(t)]

    # ------------------------------------------------------------ reads and writes

    def read(self, table: str) -> DataFrame:
        """The current version of ``table`` in its stored schema (empty if absent)."""
        schema, _ = TABLES[table]
        v = self.current_version(table)
        if v is None:
            return self.spark.createDataFrame([], schema)
        return self._stored(table, v).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def _bucketed(self, table: str) -> bool:
        return bool(self.buckets) and table not in PARTITION_COLUMNS

    def _stored(self, table: str, version: int) -> DataFrame:
        """A version as stored; bucketed tables are read through the catalog, which knows their buckets."""
        if self._bucketed(table):
            if not self._in_catalog(table):
                self.create_catalog_table(table)
            return self.spark.table(f"{self.database}.{table}")
        return self.spark.read.schema(self._file_schema(table)).parquet(self.version_path(table, version))

    def _in_catalog(self, table: str) -> bool:
        return bool(self.database) and self.spark.catalog.tableExists(f"{self.database}.{table}")

    def _file_schema(self, table: str):
        from pyspark.sql.types import StringType, StructField, StructType

        schema, _ = TABLES[table]
        part = PARTITION_COLUMNS.get(table)
        fields = list(schema.fields) + ([StructField(part, StringType())] if part else [])
        return StructType(fields)

    def _with_partition(self, table: str, df: DataFrame) -> DataFrame:
        part = PARTITION_COLUMNS.get(table)
        if part == "booking_month":
            return df.withColumn(part, F.date_format("booking_date", MONTH_FORMAT))
        return df

    def _write(self, table: str, df: DataFrame, version: int, mode: str) -> None:
        schema, _ = TABLES[table]
        out = self._with_partition(table, df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
        part = PARTITION_COLUMNS.get(table)
        if self._bucketed(table):
            # Buckets are written through a catalog table; this one lasts for the write.
            passing = f"{table}_v{version}"
            self.create_catalog_table(table, version, passing)
            out.write.insertInto(f"{self.database}.{passing}")
            self.spark.sql(f"DROP TABLE {self.database}.{passing}")
        else:
            writer = out.write.mode(mode)
            (writer.partitionBy(part) if part else writer).parquet(self.version_path(table, version))
        if self._in_catalog(table):
            self.spark.sql(f"ALTER TABLE {self.database}.{table} SET LOCATION '{self.version_path(table, version)}'")
            self.spark.catalog.refreshTable(f"{self.database}.{table}")

    def create_catalog_table(self, table: str, version: int | None = None, name: str | None = None) -> None:
        """Point a catalog table at a version, by default the current one.

        Its partitions are found by listing, so no load has to add them.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        _, keys = TABLES[table]
        part = PARTITION_COLUMNS.get(table)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self._file_schema(table).fields)
        layout = f"PARTITIONED BY ({part})" if part else f"CLUSTERED BY ({', '.join(keys)}) INTO {self.buckets} BUCKETS" if self.buckets else ""
        path = self.version_path(table, version or self.current_version(table))
        setting = "spark.sql.hive.manageFilesourcePartitions"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "false")
        try:
            self.spark.sql(f"CREATE TABLE {self.database}.{name or table} ({columns}) USING parquet {layout} LOCATION '{path}'")
        finally:
            self.spark.conf.set(setting, before)

    def stored_keys_for(self, table: str, batch: DataFrame) -> DataFrame:
        """Stored key columns, restricted to the partitions the batch touches.

        For the month-partitioned ledger, the stored scan is pruned to the range
        from the batch's first month to its last. Other tables return all stored keys.
        """
        _, keys = TABLES[table]
        v = self.current_version(table)
        if v is None:
            return self.spark.createDataFrame([], TABLES[table][0]).select(*keys)
        part = PARTITION_COLUMNS.get(table)
        stored = self._stored(table, v)
        if part:
            first, last = self._with_partition(table, batch).agg(F.min(part), F.max(part)).first()
            stored = stored.where(F.col(part).between(F.lit(first), F.lit(last)))
        return stored.select(*keys)

    def write_version(self, table: str, df: DataFrame) -> int:
        """Write ``df`` as the next version of ``table``; it becomes current once complete."""
        nxt = (self.current_version(table) or 0) + 1
        self._write(table, df, nxt, "errorifexists")
        return nxt

    def append_unseen(self, table_path: str, df: DataFrame, keys: list) -> None:
        """Append the rows whose key a side table does not hold yet, so a repeated load adds nothing."""
        if path_exists(self.spark, f"{self.root}/{table_path}"):
            df = df.join(self.read_side(table_path).select(*keys), keys, "left_anti").select(*df.columns)
        self.append_rows(table_path, df)

    def append_rows(self, table_path: str, df: DataFrame) -> None:
        """Append free-form rows (quarantine, audits) to a side table under the root."""
        df.write.mode("append").parquet(f"{self.root}/{table_path}")

    def read_side(self, table_path: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table_path}")

    # ------------------------------------------------------------ views

    def register_views(self, prefix: str = "") -> list:
        """Register the five tables and the two report views as temporary views."""
        from ledgerspark.operators import reports as R

        names = []
        for table in TABLES:
            self.read(table).createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
        R.net_worth(self.read("portfolio_snapshots")).createOrReplaceTempView(prefix + "net_worth")
        R.securities_portfolio(self.read("securities_orders")).createOrReplaceTempView(prefix + "securities_portfolio")
        return names + [prefix + "net_worth", prefix + "securities_portfolio"]

    def sql(self, text: str, args: dict | None = None) -> DataFrame:
        """Run a user's SQL over the tables and views (Spark SQL dialect, named parameters)."""
        self.register_views()
        return self.spark.sql(text, args=args)
