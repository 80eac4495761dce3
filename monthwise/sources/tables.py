"""Readers for the warehouse tables.

A warehouse is a folder holding one Parquet dataset per table
(``<folder>/<table>.parquet``).  Readers declare the schema, so Catalyst prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise import schemas
from monthwise.sources.commits import CommittedTables


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def existing_folders(spark: SparkSession, folders: list[str]) -> list[str]:
    """The folders of ``folders`` that hold committed data (on any Hadoop file system).

    A job that stopped during its first write leaves a folder with nothing but
    hidden working files, which counts as not there.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(conf)
        if fs.exists(path) and any(status.getPath().getName()[0] not in "_." for status in fs.listStatus(path)):
            found.append(folder)
    return found


def read_table(spark: SparkSession, base_dir: str, name: str, *extra_paths: str) -> DataFrame:
    """Read table ``name`` from a warehouse folder with its declared schema.

    ``extra_paths`` are further Parquet folders of the same table, such as the
    rows a load appended, read as one table with the base.
    """
    schema = schemas.TABLES[name]
    paths = [table_path(base_dir, name), *extra_paths]
    return spark.read.schema(schema).parquet(*paths)


class Warehouse:
    """Lazy handles on the tables of one warehouse folder.

    ``loads_dir`` is the work folder of earlier loads; the rows that they
    appended there belong to the stored tables.
    """

    def __init__(self, spark: SparkSession, base_dir: str, loads_dir: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.loads_dir = loads_dir

    def table(self, name: str) -> DataFrame:
        appended = CommittedTables(self.spark, self.loads_dir).folders(name) if self.loads_dir else []
        return read_table(self.spark, self.base_dir, name, *appended)

    @property
    def catalog(self) -> DataFrame:
        return self.table("indicator_catalog")

    @property
    def economies(self) -> DataFrame:
        return self.table("economies")

    @property
    def registry(self) -> DataFrame:
        return self.table("series_registry")

    @property
    def observations(self) -> DataFrame:
        return self.table("observations")

    @property
    def batches(self) -> DataFrame:
        return self.table("series_batches")

    @property
    def surveys(self) -> DataFrame:
        return self.table("forecast_surveys")

    @property
    def pages(self) -> DataFrame:
        return self.table("survey_pages")
