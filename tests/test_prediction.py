"""Models are held against what happened after the date they learned up to."""

from datetime import timedelta

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.operators import prediction
from tallyspark.operators.versions import completed, current_orders
from tallyspark.sources.raw import read_retail


@pytest.fixture(scope="module")
def middle_dir(small_dir):
    return small_dir.replace("sf0.001", "sf0.01")


def later_orders(raw):
    end = jobs.LEARNING_DATE + timedelta(days=90)
    return completed(current_orders(raw.shop_orders)).where(
        f"order_date >= '{jobs.LEARNING_DATE}' and order_date < '{end}' and customer_id is not null")


def test_likelihood_tells_who_comes_back(spark, middle_dir):
    got = jobs.purchase_likelihood(spark, middle_dir).toPandas()
    raw = read_retail(spark, middle_dir)
    came = got.customer_id.isin([r[0] for r in later_orders(raw).select("customer_id").distinct().collect()])
    assert got.customer_id.is_unique and got.likelihood.between(0, 1).all()
    assert set(got.customer_id) == {r[0] for r in prediction.known_orders(raw.shop_orders, jobs.LEARNING_DATE)
                                    .select("customer_id").distinct().collect()}
    ranks = got.likelihood.rank()
    hits, misses = came.sum(), (~came).sum()
    right = (ranks[came].sum() - hits * (hits + 1) / 2) / (hits * misses)
    assert right >= 0.7, right
    assert abs(got.likelihood.mean() - came.mean()) < 0.15


def test_likelihood_in_a_session_that_observed_metrics(spark, small_dir):
    rows = Observation("rows")
    spark.range(5).observe(rows, F.count("*").alias("n")).collect()
    assert rows.get == {"n": 5}
    got = jobs.purchase_likelihood(spark, small_dir).collect()
    assert got and all(0 <= r.likelihood <= 1 for r in got)


def test_recommendations_find_later_purchases(spark, middle_dir):
    raw = read_retail(spark, middle_dir)
    got = jobs.product_recommendations(spark, middle_dir).toPandas()
    assert (got.groupby("customer_id")["rank"].apply(list).map(lambda r: r == list(range(1, 11)))).all()
    assert (got.sort_values(["customer_id", "rank"]).groupby("customer_id").score.diff().dropna() <= 0).all()
    landed = raw.order_items.where(f"loaded_at < '{jobs.LEARNING_DATE}'").join(raw.products.select("product_id"), "product_id")
    bought = (prediction.known_orders(raw.shop_orders, jobs.LEARNING_DATE).join(landed, "order_id")
              .select("customer_id", "product_id").distinct().toPandas())
    pairs = lambda frame: set(zip(frame.customer_id, frame.product_id))
    own = pairs(bought)
    assert not own & pairs(got)
    later = later_orders(raw).join(raw.order_items, "order_id").join(raw.products.select("product_id"), "product_id")
    wanted = {p for p in pairs(later.select("customer_id", "product_id").toPandas()) - own if p[0] in set(bought.customer_id)}
    popular = bought.product_id.value_counts().index.tolist()
    usual = {(c, p) for c, mine in bought.groupby("customer_id").product_id.apply(set).items()
             for p in [p for p in popular if p not in mine][:10]}
    found, baseline = len(wanted & pairs(got)), len(wanted & usual)
    assert found >= baseline / 2, (found, baseline, len(wanted))


def test_no_history(spark, small_dir):
    raw = read_retail(spark, small_dir)
    none = raw.shop_orders.limit(0)
    day = jobs.LEARNING_DATE
    assert prediction.purchase_likelihood(none, raw.order_items, raw.shoppers, day).count() == 0
    assert prediction.product_recommendations(none, raw.order_items, raw.products, day).count() == 0
