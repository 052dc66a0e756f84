"""Tables stored with one row per key are not sorted out again by later steps."""

from tallyspark import jobs
from tallyspark.operators.versions import current_orders, distinct_lines


def test_stored_rows_are_sorted_out_once(spark, tmp_path):
    orders = spark.sql("""select * from values (1L, 5L, date'2025-01-02', 'Completed', 'PayPal', 0, timestamp_ntz'2025-01-03'),
        (1L, 5L, date'2025-01-02', 'Returned', 'PayPal', 0, timestamp_ntz'2025-01-04')
        as t(order_id, customer_id, order_date, status, payment_method, discount_pct, loaded_at)""")
    lines = spark.sql("""select 7L item_id, 1L order_id, 3L product_id, cast(2 as bigint) quantity, 1.5D unit_price,
        0 discount_pct, 3.0D line_total, timestamp_ntz'2025-01-03' loaded_at from range(2)""")
    for name, rows in {"shop_orders": orders, "order_items": lines}.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("shoppers", "products"):
        spark.createDataFrame([], jobs.schemas.SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    raw = jobs.settled(spark, str(tmp_path)).raw
    assert [r.status for r in raw.shop_orders.collect()] == ["Returned"] and raw.order_items.count() == 1
    assert current_orders(raw.shop_orders) is raw.shop_orders
    assert distinct_lines(raw.order_items) is raw.order_items


def test_kept_tables_are_not_derived_again(spark, small_dir):
    made = jobs.derived(spark, small_dir)
    months = made.monthly_revenue
    made.keep("monthly_revenue")
    assert months.inputFiles() and not made.monthly_revenue.inputFiles()
    assert made.monthly_revenue.count() == months.count()
