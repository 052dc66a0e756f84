"""A small hand-worked retail data set with known answers.

It holds a non-buyer (customer 8), a completed order without lines (9), a
free line (item 7), a month without completed orders (March), tied order
counts, and seven buyers - enough to tell a quantile cut from ntile.
All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tallyspark import schemas
from tallyspark.sources.raw import RetailTables

D = dt.date
T0 = dt.datetime(2024, 6, 1, 0, 0, 0)

SHOPPERS = [
    (1, "Ann", "ann@example.com", 30, "F", "North", "Email", D(2024, 1, 5)),
    (2, "Bo", "bo@example.com", 40, "M", "North", "Email", D(2024, 1, 20)),
    (3, "Cy", "cy@example.com", 50, "M", "South", "Direct", D(2024, 2, 2)),
    (4, "Di", "di@example.com", 35, "F", "South", "Direct", D(2024, 2, 10)),
    (5, "Ed", "ed@example.com", 45, "M", "East", "Email", D(2024, 2, 15)),
    (6, "Flo", "flo@example.com", 25, "F", "East", "Direct", D(2024, 4, 1)),
    (7, "Gus", "gus@example.com", 60, "M", "West", "Email", D(2024, 4, 3)),
    (8, "Hal", "hal@example.com", 33, "Other", "West", "Referral", D(2024, 4, 9)),
]
PRODUCTS = [
    (1, "Widget", "Tools", 100.00, 60.00),
    (2, "Gadget", "Tools", 20.00, 9.00),
    (3, "Atlas", "Maps", 10.00, 7.00),
]
ORDERS = [
    (1, 1, D(2024, 1, 10), "Completed", "Card", 0),
    (2, 2, D(2024, 1, 25), "Completed", "Cash", 10),
    (3, 1, D(2024, 2, 5), "Completed", "Card", 0),
    (4, 3, D(2024, 2, 12), "Completed", "Card", 0),
    (5, 4, D(2024, 2, 20), "Completed", "Cash", 100),
    (6, 5, D(2024, 4, 2), "Completed", "Card", 5),
    (7, 6, D(2024, 4, 10), "Completed", "Cash", 0),
    (8, 7, D(2024, 4, 15), "Completed", "Card", 0),
    (9, 1, D(2024, 4, 30), "Completed", "Card", 0),
    (10, 8, D(2024, 4, 20), "Cancelled", "Card", 0),
    (11, 2, D(2024, 3, 3), "Returned", "Cash", 0),
]
ITEMS = [
    (1, 1, 1, 1, 100.00, 0, 100.00),
    (2, 1, 2, 2, 20.00, 0, 40.00),
    (3, 2, 1, 2, 100.00, 10, 180.00),
    (4, 3, 3, 3, 10.00, 0, 30.00),
    (5, 4, 2, 1, 20.00, 0, 20.00),
    (6, 4, 3, 1, 10.00, 0, 10.00),
    (7, 5, 3, 1, 10.00, 100, 0.00),
    (8, 6, 1, 1, 100.00, 5, 95.00),
    (9, 7, 2, 3, 20.00, 0, 60.00),
    (10, 8, 1, 4, 100.00, 0, 400.00),
    (11, 10, 2, 1, 20.00, 0, 20.00),
    (12, 11, 1, 1, 100.00, 0, 100.00),
    (13, 11, 3, 2, 10.00, 0, 20.00),
]


def fixture_tables(spark: SparkSession) -> RetailTables:
    return RetailTables(
        shoppers=spark.createDataFrame(SHOPPERS, schemas.SHOPPERS),
        products=spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
        shop_orders=spark.createDataFrame([o + (T0,) for o in ORDERS], schemas.SHOP_ORDERS),
        order_items=spark.createDataFrame([i + (T0,) for i in ITEMS], schemas.ORDER_ITEMS),
    )
