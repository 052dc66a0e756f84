"""Typed readers for the raw retail exports.

Each raw table is one Parquet dataset named after the table inside a data
folder.  Reads always apply the declared schema, so a column whose stored type
drifts fails loudly instead of being silently re-inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyspark import schemas


@dataclass(frozen=True)
class RetailTables:
    """The four raw retail tables, exactly as exported (nothing cleaned)."""

    shoppers: DataFrame
    products: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "shoppers": self.shoppers,
            "products": self.products,
            "shop_orders": self.shop_orders,
            "order_items": self.order_items,
        }


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_retail(spark: SparkSession, data_dir: str) -> RetailTables:
    """Read the four raw retail tables of a data folder."""
    return RetailTables(
        shoppers=read_table(spark, data_dir, "shoppers"),
        products=read_table(spark, data_dir, "products"),
        shop_orders=read_table(spark, data_dir, "shop_orders"),
        order_items=read_table(spark, data_dir, "order_items"),
    )
