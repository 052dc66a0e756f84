"""Sessions and late-line alerts don't depend on how their streams are cut."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from compare import assert_same_rows, duckdb_rows
from tallyspark import jobs, schemas
from tallyspark.query_sql import query_sql
from tallyspark.streaming.awaiting import orders_without_timely_lines
from tallyspark.streaming.orders import read_order_stream
from tallyspark.streaming.sessions import session_stream

NIGHT = dt.datetime(2024, 5, 1, 23, 0)


def event(number, minutes, user=1, kind="view"):
    return {"event_id": number, "ts": None if minutes is None else NIGHT + dt.timedelta(minutes=minutes),
            "user_id": user, "event_type": kind, "value": None, "props": None}


def test_late_events_extend_and_join_sessions(spark, tmp_path):
    schema = pa.schema([("event_id", pa.int64()), ("ts", pa.timestamp("us")), ("user_id", pa.int64()),
                        ("event_type", pa.string()), ("value", pa.float64()), ("props", pa.string())])
    arrivals = [
        [event(1, 0), event(2, 50), event(3, 75, kind="purchase"), event(4, None), event(5, 3, None)],
        [event(1, 0), event(6, 105), event(7, 10, user=2), event(7, 11, user=2, kind="Purchase")],
        [event(8, 25, kind="purchase"), event(9, 1500)],  # the first joins two sessions
        [event(4, None)],
    ]
    stops = []
    for k, rows in enumerate(arrivals):
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"events-{k}.parquet")
        got = session_stream(spark, read_order_stream(spark, str(tmp_path), "events"), f"{tmp_path}/work")
        stops.append(sorted((r.user_id, (r.session_start - NIGHT).seconds // 60, (r.session_end - NIGHT).seconds // 60,
                             r.events, r.purchases) for r in got.collect()))
    assert stops[0] == [(1, 0, 0, 1, 0), (1, 50, 75, 2, 1)]
    assert stops[1] == [(1, 0, 0, 1, 0), (1, 50, 75, 2, 1), (1, 105, 105, 1, 0), (2, 10, 11, 2, 0)]
    assert stops[2] == stops[3] == [(1, 0, 75, 4, 2), (1, 60, 60, 1, 0), (1, 105, 105, 1, 0), (2, 10, 11, 2, 0)]
    assert got.columns == ["user_id", "session_start", "session_end", "events", "purchases"]


def test_orders_are_raised_once_in_any_number_of_batches(spark, small_dir, tmp_path):
    tables = {name: pq.read_table(f"{small_dir}/{name}.parquet") for name in ("shop_orders", "order_items")}
    cuts = [dt.datetime(2000, 1, 1), dt.datetime(2023, 3, 1), dt.datetime(2023, 3, 3), dt.datetime(2025, 1, 1),
            dt.datetime(2100, 1, 1)]
    before = set()
    for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
        for name, table in tables.items():
            at = table["loaded_at"]
            own = pc.and_(pc.greater_equal(at, pa.scalar(start, at.type)), pc.less(at, pa.scalar(end, at.type)))
            pq.write_table(table.filter(own), tmp_path / f"{name}-{k}.parquet")
        streams = [read_order_stream(spark, str(tmp_path), name) for name in tables]
        rows = [tuple(r) for r in orders_without_timely_lines(spark, *streams, f"{tmp_path}/work").collect()]
        assert len(set(rows)) == len(rows) and before <= set(rows)
        before = set(rows)
    expected = duckdb_rows(small_dir, query_sql("orders_awaiting_lines"))[1]
    assert_same_rows(rows, expected)


def test_streams_of_empty_tables(spark, tmp_path):
    for name, schema in {"events": schemas.EVENTS, "shop_orders": schemas.SHOP_ORDERS,
                         "order_items": schemas.ORDER_ITEMS}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.event_sessions(spark, str(tmp_path)).count() == 0
    assert jobs.orders_awaiting_lines(spark, str(tmp_path)).count() == 0
