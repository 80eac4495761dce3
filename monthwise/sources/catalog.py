"""The indicator dimension and series lookups by group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from monthwise import schemas
from monthwise.sources.tables import table_path


class CatalogError(ValueError):
    """The indicator dimension breaks its keys or rules."""


class UnknownGroupError(ValueError):
    """A series group that the catalog does not know was asked for."""


MONTHLY_RULES = ("mean", "last")


def catalog_problems(catalog: DataFrame) -> DataFrame:
    """Rows describing each broken catalog rule; empty when the catalog is sound."""
    problems = catalog.select(
        F.lit("indicator_catalog").alias("table_name"),
        F.inline(F.array_compact(F.array(
            F.when(F.col("code").isNull(), F.struct(F.lit("code").alias("column_name"),
                                                      F.lit("not_null").alias("check_name"))),
            F.when(F.col("indicator").isNull(), F.struct(F.lit("indicator").alias("column_name"),
                                                           F.lit("not_null").alias("check_name"))),
            F.when(~F.coalesce(F.col("monthly_rule").isin(*MONTHLY_RULES), F.lit(False)),
                   F.struct(F.lit("monthly_rule").alias("column_name"), F.lit("accepted_values").alias("check_name"))),
        ))),
    )
    dup_code = (catalog.where(F.col("code").isNotNull()).groupBy("code").count().where("count > 1")
                .select(F.lit("indicator_catalog").alias("table_name"), F.lit("code").alias("column_name"),
                        F.lit("unique").alias("check_name")))
    dup_ind = (catalog.where(F.col("indicator").isNotNull()).groupBy("indicator").count().where("count > 1")
               .select(F.lit("indicator_catalog").alias("table_name"), F.lit("indicator").alias("column_name"),
                       F.lit("unique").alias("check_name")))
    return problems.unionByName(dup_code).unionByName(dup_ind)


def load_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the indicator dimension with declared types and check its keys.

    Code is an integer, every other column text.  The load fails, returning
    nothing, when code or indicator is NULL or repeated, or a monthly rule is
    not ``mean`` or ``last``.  CSV input needs a header row.
    """
    reader = spark.read.schema(schemas.INDICATOR_CATALOG)
    catalog = reader.option("header", True).csv(path) if fmt == "csv" else reader.parquet(path)
    found = (catalog_problems(catalog).groupBy("check_name", "column_name").agg(F.count("*").alias("n"))
             .orderBy("check_name", "column_name").collect())
    if found:
        described = ", ".join(f"{r.check_name}({r.column_name}) x{r.n}" for r in found)
        raise CatalogError(f"indicator catalog rejected: {described}")
    return catalog


def catalog_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The checked indicator dimension of a warehouse folder."""
    return load_catalog(spark, table_path(base_dir, "indicator_catalog"))


def series_of_group(observations: DataFrame, registry: DataFrame, catalog: DataFrame, group: str) -> DataFrame:
    """Observations of the series registered in ``group``, with frequency and active flag.

    An unknown group (not a catalog ``series_group``) raises before any data is
    read.  Observations of unregistered series are left out.
    """
    known = catalog.where(F.col("series_group") == group).limit(1).count()
    if known == 0:
        raise UnknownGroupError(f"unknown series group {group!r}")
    members = registry.where(F.col("series_group") == group).select("series_id", "frequency", "active")
    return observations.join(members, "series_id", "inner").select(
        "series_id", "obs_date", "economy_id", "indicator", "value", "frequency", "active")
