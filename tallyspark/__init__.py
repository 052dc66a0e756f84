"""tallyspark: retail order analytics on Apache Spark.

The library turns four raw retail exports (shoppers, products, shop_orders and
order_items) into cleaned current views, derived tables (enriched lines and
orders, monthly revenue, RFM customer metrics, product performance), analytics
results, dashboard tables and data-quality reports.  Every operator is a
function from DataFrames to a DataFrame built from Spark's own functions, so
Catalyst plans it and the work scales out with the cluster.
"""

__version__ = "0.1.0"
