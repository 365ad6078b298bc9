"""Access to the stored input and output tables.

A table is a Parquet dataset named ``<root>/<name>.parquet`` (a file or a
folder of part files, possibly partitioned).  Reads are lazy: filters and
projections applied afterwards are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "card_txns", "cardholders", "mcc_categories", "postal_codes", "retailer_info",
    "merchant_stores", "merchant_competitors", "promotions", "promotion_customers",
    "loyalty_txns", "loyalty_merchants", "portal_stores",
    "documents", "benchmark", "conversations",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazy readers for the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
