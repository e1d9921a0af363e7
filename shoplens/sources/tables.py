"""Batch readers for the raw tables.

``Tables`` binds each table to its declared schema, either from a folder of
``<name>.parquet`` datasets or from a catalog database. Column pruning and
filter pushdown reach the Parquet scan because readers are plain
``spark.read``/``spark.table`` calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas


class Tables:
    """Reader of the raw inputs at one location.

    ``location`` is a folder holding ``<table>.parquet`` paths, or, with
    ``catalog=True``, a catalog database name.
    """

    def __init__(self, spark: SparkSession, location: str, catalog: bool = False):
        self.spark = spark
        self.location = location.rstrip("/")
        self.catalog = catalog

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = schemas.RAW[name]
        if self.catalog:
            df = self.spark.table(f"{self.location}.{name}")
            return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return self.spark.read.schema(schema).parquet(self.path(name))

    def actions(self) -> DataFrame:
        return self.read("user_visit_action")

    def users(self) -> DataFrame:
        return self.read("user_info")

    def products(self) -> DataFrame:
        return self.read("product_info")

    def cities(self) -> DataFrame:
        return self.read("city_info")

    def ads_log(self) -> DataFrame:
        return self.read("ads_log")

    def ads_replay(self) -> DataFrame:
        return self.read("ads_replay")

    def blacklist(self) -> DataFrame:
        return self.read("ad_blacklist")

    def text_lines(self) -> DataFrame:
        return self.read("text_lines")


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)
