"""Runnable jobs: one function per named query, each taking a Spark session
and the folder holding the raw tables, and returning a DataFrame.

These are the entry points a scheduler or notebook calls.  Each reads the
four raw retail tables with their declared schemas and composes operators;
nothing is collected to the driver except a few bounded statistics (range
counts for exact ranks, catalogue size checks).
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators import (analytics, approx, bundles, clustering, cohorts, enrich, generate, identity,
                                  monthly, prediction, products, profiles, quality, reports, restatement,
                                  rfm, survival, versions)
from tallyspark import schemas
from tallyspark.operators.versions import current_orders, distinct_lines
from tallyspark.plans import analyse, dashboard, incremental, ingest, propagate, refresh, run_all, stages
from tallyspark.sources import csv, shared, tables
from tallyspark.sources.raw import RetailTables, read_retail
from tallyspark.session import checkpoint_root, new_work_dir
from tallyspark.streaming import orders as orders_stream
from tallyspark.streaming.awaiting import orders_without_timely_lines
from tallyspark.streaming.sessions import session_stream

# Reporting date used when a job is run without one: the cohort filters and
# lifetime-value horizon are measured back from it.
DEFAULT_AS_OF = date(2026, 1, 1)
# Date up to which models learn when none is given; the orders of the 90 days after it
# show how good they are.
LEARNING_DATE = date(2025, 10, 1)
# Category flagged in the top-products chart when none is given.
DEFAULT_HIGHLIGHT = "Audio"


class Derived:
    """Lazily built derived tables over one set of raw tables, so composite
    jobs reuse each plan instead of rebuilding it."""

    def __init__(self, raw: RetailTables, as_of: date = DEFAULT_AS_OF):
        self.raw = raw
        self.as_of = as_of
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def keep(self, *names: str) -> None:
        """Store derived tables once, for jobs that read them many times."""
        checkpoint_root(self.raw.shop_orders.sparkSession)
        for name in names:
            self._cache[name] = getattr(self, name).checkpoint()

    @property
    def items_enriched(self) -> DataFrame:
        r = self.raw
        return self._get("items_enriched",
                         lambda: enrich.items_enriched(r.order_items, r.products))

    @property
    def order_totals(self) -> DataFrame:
        return self._get("order_totals", lambda: enrich.order_totals(self.items_enriched))

    @property
    def orders_enriched(self) -> DataFrame:
        r = self.raw
        return self._get("orders_enriched", lambda: enrich.orders_enriched(
            r.shop_orders, r.shoppers, self.order_totals))

    @property
    def orders_with_totals(self) -> DataFrame:
        """Current orders without their buyers, for reports that use none of them."""
        return self._get("orders_with_totals", lambda: enrich.orders_with_totals(
            self.raw.shop_orders, self.order_totals))

    @property
    def monthly_revenue(self) -> DataFrame:
        return self._get("monthly_revenue",
                         lambda: monthly.monthly_revenue(self.orders_with_totals))

    @property
    def rfm_base(self) -> DataFrame:
        r = self.raw
        return self._get("rfm_base", lambda: rfm.rfm_base(r.shop_orders, r.order_items,
                                                          r.products))

    @property
    def rfm_segments(self) -> DataFrame:
        return self._get("rfm_segments", lambda: rfm.with_segments(
            rfm.with_rfm_scores(self.rfm_base)))

    @property
    def customer_metrics(self) -> DataFrame:
        return self._get("customer_metrics", lambda: rfm.with_shopper_attributes(
            self.rfm_segments, self.raw.shoppers))

    @property
    def product_performance(self) -> DataFrame:
        r = self.raw
        return self._get("product_performance", lambda: products.product_performance(
            self.items_enriched, r.shop_orders, r.products))

    # Analytics results.
    @property
    def top_products_by_revenue(self) -> DataFrame:
        r = self.raw
        return self._get("top_products_by_revenue", lambda: analytics.top_products_by_revenue(
            r.shop_orders, r.order_items, r.products))

    @property
    def revenue_by_category(self) -> DataFrame:
        r = self.raw
        return self._get("revenue_by_category", lambda: analytics.revenue_by_category(
            r.shop_orders, r.order_items, r.products))

    @property
    def revenue_by_region(self) -> DataFrame:
        r = self.raw
        return self._get("revenue_by_region", lambda: analytics.revenue_by_region(
            r.shop_orders, r.order_items, r.shoppers))

    @property
    def customer_segment_distribution(self) -> DataFrame:
        return self._get("customer_segment_distribution",
                         lambda: analytics.segment_distribution(self.customer_metrics))

    @property
    def acquisition_channel_performance(self) -> DataFrame:
        r = self.raw
        return self._get("acquisition_channel_performance",
                         lambda: analytics.acquisition_channel_performance(
                             r.shoppers, r.shop_orders, r.order_items))

    @property
    def payment_method_share(self) -> DataFrame:
        r = self.raw
        return self._get("payment_method_share", lambda: analytics.payment_method_share(
            r.shop_orders, r.order_items))

    @property
    def monthly_cohort_retention(self) -> DataFrame:
        r = self.raw
        return self._get("monthly_cohort_retention",
                         lambda: analytics.monthly_cohort_retention(
                             r.shoppers, r.shop_orders, self.as_of))

    @property
    def order_status_breakdown(self) -> DataFrame:
        r = self.raw
        return self._get("order_status_breakdown", lambda: analytics.order_status_breakdown(
            r.shop_orders, r.order_items))

    @property
    def kpi_summary(self) -> DataFrame:
        return self._get("kpi_summary", lambda: reports.kpi_summary(
            self.monthly_revenue, self.rfm_base))


def derived(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> Derived:
    return Derived(read_retail(spark, data_dir), as_of)


def settled(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> Derived:
    """Like ``derived``, over current orders and distinct lines that are stored
    once, for jobs that read them many times."""
    raw, root = read_retail(spark, data_dir), new_work_dir(spark, "settled")
    versions.settled(current_orders(raw.shop_orders), "order_id").write.parquet(f"{root}/shop_orders")
    versions.settled(distinct_lines(raw.order_items), "item_id").write.parquet(f"{root}/order_items")
    return Derived(RetailTables(raw.shoppers, raw.products, spark.read.parquet(f"{root}/shop_orders"),
                                spark.read.parquet(f"{root}/order_items")), as_of)


def _stored_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention, a row per pair of months, computed once for several reads."""
    checkpoint_root(spark)
    return derived(spark, data_dir).monthly_cohort_retention.checkpoint()


# ---- Derived tables -------------------------------------------------------

def items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct order lines with product name, category, cost and margin."""
    return derived(spark, data_dir).items_enriched


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: revenue, cost, profit, units and line count of its lines."""
    return derived(spark, data_dir).order_totals


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current order with totals, buyer attributes and calendar fields."""
    return derived(spark, data_dir).orders_enriched


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders by month with value, margin and month-over-month change."""
    return derived(spark, data_dir).monthly_revenue


def revenue_mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of completed revenue."""
    return monthly.revenue_mom_change(derived(spark, data_dir).monthly_revenue)


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: last order, order count, spend and recency."""
    return derived(spark, data_dir).rfm_base


def frequency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers ranked 1..n by order count, ties by customer id."""
    return rfm.frequency_rank(derived(spark, data_dir).rfm_base)


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend quintile scores per buyer."""
    return rfm.rfm_quintile_scores(derived(spark, data_dir).rfm_base)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM score total and named segment per buyer."""
    return rfm.rfm_segments(derived(spark, data_dir).rfm_base)


def segment_migration(spark: SparkSession, data_dir: str, from_date: date = date(2025, 7, 1),
                      to_date: date = DEFAULT_AS_OF) -> DataFrame:
    """Buyers by their RFM segment at two dates; new buyers come from no segment."""
    raw = settled(spark, data_dir).raw

    def segments(day: date) -> DataFrame:
        orders = raw.shop_orders.where(F.col("order_date") < F.lit(day))
        return rfm.rfm_segments(rfm.rfm_base(orders, raw.order_items, raw.products))

    before = segments(from_date).select("customer_id", F.col("segment").alias("from_segment"))
    after = segments(to_date).select("customer_id", F.col("segment").alias("to_segment"))
    return (after.join(before, "customer_id", "left").groupBy("from_segment", "to_segment")
            .agg(F.count(F.lit(1)).alias("customers")))


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM measures, scores, segment and shopper attributes per buyer."""
    return derived(spark, data_dir).customer_metrics


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue product: completed units, revenue, profit and orders."""
    return derived(spark, data_dir).product_performance


# ---- Analytics --------------------------------------------------------------

def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen products with the most completed revenue."""
    return derived(spark, data_dir).top_products_by_revenue


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue, profit, units and orders by product category."""
    return derived(spark, data_dir).revenue_by_category


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue, orders and buyers by buyer region."""
    return derived(spark, data_dir).revenue_by_region


def customer_segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and mean spend, orders and recency per RFM segment."""
    return derived(spark, data_dir).customer_segment_distribution


def acquisition_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers, completed orders and revenue per acquisition channel."""
    return derived(spark, data_dir).acquisition_channel_performance


def payment_method_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed lines and revenue per payment method."""
    return derived(spark, data_dir).payment_method_share


def payment_method_share_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed distinct orders and revenue per payment method."""
    r = read_retail(spark, data_dir)
    return analytics.payment_method_share(r.shop_orders, r.order_items, count="orders")


def monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers by signup month and completed-order month."""
    return derived(spark, data_dir).monthly_cohort_retention


def order_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and value per order status as stored."""
    return derived(spark, data_dir).order_status_breakdown


def order_status_breakdown_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and value per order status as stored."""
    r = read_retail(spark, data_dir)
    return analytics.order_status_breakdown(r.shop_orders, r.order_items, count="orders")


# ---- Dashboard tables ---------------------------------------------------------

def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and profit of the last 24 months present."""
    return reports.revenue_trend(derived(spark, data_dir).monthly_revenue)


def aov_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average order value of the last 24 months present."""
    return reports.aov_trend(derived(spark, data_dir).monthly_revenue)


def top_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products, flagging the highlighted category."""
    r = read_retail(spark, data_dir)
    # Exactly the ten rows shown, so that ties at the last place go by product_id.
    top = analytics.top_products_by_revenue(r.shop_orders, r.order_items, r.products, k=10)
    return reports.top_products_report(top, DEFAULT_HIGHLIGHT)


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category revenue and profit with margin to one decimal."""
    return reports.category_margin(derived(spark, data_dir).revenue_by_category)


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each RFM segment's share of buyers and mean spend."""
    return reports.segment_share(derived(spark, data_dir).customer_segment_distribution)


def region_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue by region for the regional chart."""
    return reports.region_report(derived(spark, data_dir).revenue_by_region)


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers and revenue by acquisition channel for the channel chart."""
    return reports.channel_report(derived(spark, data_dir).acquisition_channel_performance)


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts by order status for the status chart."""
    return reports.status_report(derived(spark, data_dir).order_status_breakdown)


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort buyers pivoted to one column per order month."""
    return cohorts.cohort_matrix(_stored_retention(spark, data_dir))


def cohort_retention_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort buyers as a percentage of the first calendar month shown."""
    return cohorts.cohort_retention_pct(_stored_retention(spark, data_dir))


def cohort_retention_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort buyers by months since signup as a percentage of month 0."""
    return cohorts.cohort_retention_by_age(_stored_retention(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures with a mean-of-monthly-means order value."""
    return derived(spark, data_dir).kpi_summary


def kpi_summary_weighted_aov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures with order value weighted by orders."""
    d = derived(spark, data_dir)
    return reports.kpi_summary(d.monthly_revenue, d.rfm_base, aov="weighted")


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six headline figures as display text."""
    return reports.kpi_cards(derived(spark, data_dir).kpi_summary)


# ---- Further reports ---------------------------------------------------------

def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per shopper with orders, spend and segment."""
    d = derived(spark, data_dir)
    r = d.raw
    return profiles.customer_360(r.shoppers, r.shop_orders, r.order_items, d.rfm_segments)


def revenue_by_region_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed sales by month, buyer region and product category."""
    r = read_retail(spark, data_dir)
    return profiles.revenue_by_region_category_month(r.shoppers, r.products,
                                                     r.shop_orders, r.order_items)


def return_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, completed and returned units and the return rate."""
    r = read_retail(spark, data_dir)
    return products.return_rate_by_product(r.shop_orders, r.order_items, r.products)


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders, revenue, profit and margin by discount level."""
    return profiles.discount_impact(derived(spark, data_dir).orders_with_totals)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue per signed-up shopper by cohort and months since signup."""
    r = read_retail(spark, data_dir)
    return cohorts.cohort_lifetime_value(r.shoppers, r.shop_orders, r.order_items,
                                         DEFAULT_AS_OF)


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred buyers with the highest completed spend."""
    return profiles.top_customers_by_revenue(derived(spark, data_dir).customer_metrics)


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer, completed orders and the gaps in days between them."""
    return profiles.repeat_purchase_interval(read_retail(spark, data_dir).shop_orders)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders by number of lines, with share, units and value."""
    r = read_retail(spark, data_dir)
    return profiles.basket_size_distribution(r.shop_orders, r.order_items)


def basket_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pairs held together by completed orders, with lift over chance."""
    r = read_retail(spark, data_dir)
    return profiles.basket_affinity(r.shop_orders, r.order_items, r.products)


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of products, of any size, that completed orders often hold together."""
    r = read_retail(spark, data_dir)
    return bundles.product_bundles(r.shop_orders, r.order_items, r.products)


def late_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines by whole hours between their order's landing and their own."""
    r = read_retail(spark, data_dir)
    return profiles.late_line_profile(r.shop_orders, r.order_items)


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders and those without lines, by month."""
    r = read_retail(spark, data_dir)
    return profiles.orders_without_lines(r.shop_orders, r.order_items)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly completed revenue as it was known at every later month start."""
    r = read_retail(spark, data_dir)
    return restatement.revenue_restatement(r.shop_orders, r.order_items)


def repurchase_curve(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Share of buyers not back by each day after their first order, per channel."""
    r = read_retail(spark, data_dir)
    return survival.repurchase_curve(r.shop_orders, r.shoppers, as_of)


def unify_shoppers(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store which person each shopper record belongs to and the orders by person;
    return each person's completed orders and spend."""
    r, root = read_retail(spark, data_dir), work_dir or new_work_dir(spark, "persons")
    identity.person_of_customer(r.shoppers).write.parquet(f"{root}/persons")
    persons = spark.read.parquet(f"{root}/persons")
    identity.orders_by_person(r.shop_orders, persons).write.parquet(f"{root}/orders")
    return identity.person_totals(r.shoppers, persons, spark.read.parquet(f"{root}/orders"), r.order_items)


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line re-priced from the catalogue."""
    r = read_retail(spark, data_dir)
    return products.price_lines(r.order_items, r.products)


def reconcile_completed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue totals across derived tables, analytics and KPIs."""
    d = settled(spark, data_dir)
    d.keep("monthly_revenue", "rfm_base")
    return profiles.reconcile_completed_revenue({
        "monthly_revenue": d.monthly_revenue.select("revenue"),
        "customer_metrics": d.customer_metrics.select("monetary"),
        "product_performance": d.product_performance.select("revenue"),
        "revenue_by_category": d.revenue_by_category.select("revenue"),
        "revenue_by_region": d.revenue_by_region.select("revenue"),
        "acquisition_channel_performance":
            d.acquisition_channel_performance.select("revenue"),
        "payment_method_share": d.payment_method_share.select("revenue"),
        "kpi_summary": d.kpi_summary.select("total_revenue"),
    })


# ---- Data quality -----------------------------------------------------------

def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each raw table's first column is from a primary key."""
    return quality.primary_key_report(read_retail(spark, data_dir).as_dict())


def check_unique_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper emails held by more than one row, as exact text."""
    return quality.unique_email_report(read_retail(spark, data_dir).shoppers)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts in the fourteen required columns."""
    return quality.not_null_report(read_retail(spark, data_dir).as_dict())


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows naming no parent, per declared reference."""
    return quality.foreign_key_report(read_retail(spark, data_dir).as_dict())


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct rows per raw table."""
    return quality.row_count_report(read_retail(spark, data_dir).as_dict())


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats and conflicting key versions per raw table."""
    return quality.duplicate_profile(read_retail(spark, data_dir).as_dict()).select(
        "table_name", "repeated_rows", "repeated_groups", "conflicting_keys")


def email_normalized_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers whose emails match ignoring case and surrounding spaces."""
    return quality.normalized_email_duplicates(read_retail(spark, data_dir).shoppers)


def line_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose stored total is missing or mispriced."""
    return quality.line_total_audit(read_retail(spark, data_dir).order_items)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows by days between order date and landing."""
    return quality.late_arrival_profile(read_retail(spark, data_dir).shop_orders)


def status_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders per exact status text, flagging canonical spellings."""
    return quality.status_value_audit(read_retail(spark, data_dir).shop_orders)


# ---- Stand-ins from the shared star-schema tables ---------------------------

def _shared(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def map_driver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in retail customers from customer, nation, region and orders."""
    return shared.map_customers(_shared(spark, data_dir, "customer"),
                                _shared(spark, data_dir, "nation"),
                                _shared(spark, data_dir, "region"),
                                _shared(spark, data_dir, "orders"))


def map_driver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in retail products from part."""
    return shared.map_products(_shared(spark, data_dir, "part"))


def map_driver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in retail orders from orders."""
    return shared.map_orders(_shared(spark, data_dir, "orders"))


def map_driver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in retail order lines from lineitem and part."""
    return shared.map_order_items(_shared(spark, data_dir, "lineitem"),
                                  _shared(spark, data_dir, "part"))


# ---- Sources and sinks --------------------------------------------------------

def csv_round_trip(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write shoppers as CSV with a header and read them back typed."""
    target = f"{work_dir or new_work_dir(spark, 'csv')}/shoppers_csv"
    csv.write_csv(read_retail(spark, data_dir).shoppers, target)
    return csv.read_csv(spark, target, schemas.SHOPPERS)


def create_base_tables(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       database: str = "retail") -> DataFrame:
    """Create the four typed base tables when absent and describe their columns.

    ``data_dir`` is not read: creation depends only on whether each table
    exists.
    """
    location = f"{work_dir or new_work_dir(spark, 'base')}/tables"
    return tables.create_base_tables(spark, database, location)


def clustered_layout(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     buckets: int = 8) -> DataFrame:
    """Store current orders by month (sorted by customer) and lines bucketed
    by order (sorted by product); report stored orders per month."""
    raw = read_retail(spark, data_dir)
    root = work_dir or new_work_dir(spark, "layout")
    tables.store_clustered_orders(current_orders(raw.shop_orders), f"{root}/orders")
    tables.store_clustered_lines(distinct_lines(raw.order_items),
                                 f"clustered_lines_{root.rsplit('-', 1)[-1]}",
                                 f"{root}/lines", buckets)
    return tables.month_counts(spark.read.parquet(f"{root}/orders"))


def sql_over_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw tables for SQL and report each one's row count."""
    names = tables.register_views(read_retail(spark, data_dir).as_dict())
    return tables.row_count_probe(spark, names)


# ---- Multi-stage jobs ---------------------------------------------------------

def ingest_raw_tables(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Check the raw tables and replace each base table that passes."""
    root = work_dir or new_work_dir(spark, "ingest")
    return ingest.ingest_raw_tables(spark, read_retail(spark, data_dir), f"{root}/base")


def quarantine_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load clean rows, quarantine the rest, and count rows per outcome."""
    root = work_dir or new_work_dir(spark, "quarantine")
    return ingest.quarantine_ingest(spark, read_retail(spark, data_dir), f"{root}/base")


def incremental_order_load(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_batches: int | None = None) -> DataFrame:
    """Merge the landed daily batches into stored current orders and lines."""
    root = work_dir or new_work_dir(spark, "incremental")
    raw = read_retail(spark, data_dir)
    return incremental.merge_batches(spark, raw.shop_orders, raw.order_items,
                                     f"{root}/store", max_batches=max_batches)


def incremental_derived_refresh(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                every: str = "year") -> DataFrame:
    """Merge landed rows period by period into stored derived tables; return
    product performance as stored after the last one."""
    raw = read_retail(spark, data_dir)
    kept = propagate.DerivedTables(spark, f"{work_dir or new_work_dir(spark, 'kept')}/derived", raw.shoppers, raw.products)
    propagate.merge_landed(kept, raw, every)
    return kept.product_performance()


def refresh_derived_tables(spark: SparkSession, data_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Build and store the five derived tables; report their row counts."""
    root = work_dir or new_work_dir(spark, "derived")
    return refresh.refresh_derived_tables(spark, read_retail(spark, data_dir), root)


def run_analytics_queries(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                          work_dir: str | None = None) -> DataFrame:
    """Run the eight analytics queries, keep each by name, count their rows."""
    d = derived(spark, data_dir, as_of)
    results = analyse.keep_results(
        spark, analyse.analytics_results(d.raw, d.customer_metrics, as_of), work_dir)
    return analyse.result_counts(results)


def build_dashboard_tables(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                           work_dir: str | None = None) -> DataFrame:
    """Build and store the twelve dashboard tables; count their rows."""
    d = settled(spark, data_dir, as_of)
    d.keep("monthly_revenue", "rfm_base")
    root = work_dir or new_work_dir(spark, "reports")
    # Small results that several reports share are stored first.
    results = analyse.keep_results(spark, analyse.analytics_results(d.raw, d.customer_metrics, as_of),
                                   new_work_dir(spark, "analytics"))
    tables_ = dashboard.dashboard_tables(d.monthly_revenue, d.rfm_base, results,
                                         DEFAULT_HIGHLIGHT)
    kept = analyse.keep_results(spark, tables_, root)
    return analyse.result_counts(kept, label="report_name")


def run_stages(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
               work_dir: str | None = None) -> DataFrame:
    """Run ingest, transform, analyse and visualise one by one; count what each stored."""
    work = work_dir or new_work_dir(spark, "stages")
    counts = [stages.run_stage(spark, stage, data_dir, work, as_of, DEFAULT_HIGHLIGHT) for stage in stages.TABLES]
    return reduce(DataFrame.unionByName, counts)


def transform_loaded_tables(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                            work_dir: str | None = None) -> DataFrame:
    """Derive all tables from the rows that passed the load; return monthly revenue."""
    work = work_dir or new_work_dir(spark, "loaded")
    for stage in ("ingest", "transform"):
        stages.run_stage(spark, stage, data_dir, work, as_of, DEFAULT_HIGHLIGHT)
    return stages.stored(spark, work, "transform")["monthly_revenue"].orderBy("year_month")


def end_to_end_run(spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF,
                   work_dir: str | None = None, stage: str | None = None) -> DataFrame:
    """Validate, derive, analyse and report; return the KPI cards.

    ``stage`` runs one of ingest, refresh, analytics and dashboard alone, from
    what the stages before it stored in ``work_dir``.
    """
    return run_all.end_to_end(spark, read_retail(spark, data_dir),
                              work_dir or new_work_dir(spark, "run"), as_of,
                              DEFAULT_HIGHLIGHT, stage)


# ---- Approximate and learned ----------------------------------------------------

def approx_monthly_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct completed buyers per month."""
    return approx.approx_monthly_unique_customers(read_retail(spark, data_dir).shop_orders)


def approx_product_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct completed orders per product."""
    r = read_retail(spark, data_dir)
    return approx.approx_product_distinct_orders(r.shop_orders, r.order_items, r.products)


def approx_rfm_quintile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quintile cut points of buyer recency and spend."""
    return approx.approx_quintile_edges(derived(spark, data_dir).rfm_base)


def rfm_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers clustered by scaled recency, frequency and spend."""
    return clustering.rfm_kmeans_segments(derived(spark, data_dir).rfm_base)


def purchase_likelihood(spark: SparkSession, data_dir: str, as_of: date = LEARNING_DATE) -> DataFrame:
    """How likely each buyer is to order again within 90 days."""
    r = read_retail(spark, data_dir)
    return prediction.purchase_likelihood(r.shop_orders, r.order_items, r.shoppers, as_of)


def product_recommendations(spark: SparkSession, data_dir: str, as_of: date = LEARNING_DATE) -> DataFrame:
    """Ten products for each buyer that they have not bought yet."""
    r = read_retail(spark, data_dir)
    return prediction.product_recommendations(r.shop_orders, r.order_items, r.products, as_of)


# ---- Synthetic data ---------------------------------------------------------------

# Seed used by the generation jobs when none is given.
DEFAULT_SEED = 42


def gen_customers(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                  as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """A stand-in customer for each shopper id."""
    return generate.gen_customers(read_retail(spark, data_dir).shoppers, seed, as_of)


def gen_products(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A stand-in catalogue entry for each product id."""
    return generate.gen_products(read_retail(spark, data_dir).products, seed)


def gen_orders(spark: SparkSession, data_dir: str, n: int = 15_000, seed: int = DEFAULT_SEED,
               as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """``n`` orders for existing shoppers."""
    return generate.gen_orders(read_retail(spark, data_dir).shoppers, n, seed, as_of)


def gen_order_items(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One to five product lines for each landed order."""
    raw = read_retail(spark, data_dir)
    return generate.gen_order_items(raw.shop_orders, raw.products, seed)


def weighted_customer_sample(spark: SparkSession, data_dir: str,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """One power-law weighted customer draw per landed order id."""
    raw = read_retail(spark, data_dir)
    draws = raw.shop_orders.select(F.col("order_id").alias("draw_id")).distinct()
    return generate.weighted_sample(raw.shoppers.select("customer_id").distinct(), draws, seed)


def generate_dataset(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     seed: int = DEFAULT_SEED, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Generate and save the four tables at the size of the given data."""
    raw = read_retail(spark, data_dir)
    root = work_dir or new_work_dir(spark, "generated")
    n = raw.shop_orders.select("order_id").distinct().count()
    customers = generate.gen_customers(raw.shoppers, seed, as_of)
    csv.write_csv(customers, f"{root}/customers")
    customers = csv.read_csv(spark, f"{root}/customers", schemas.SHOPPERS)
    catalogue = generate.gen_products(raw.products, seed)
    csv.write_csv(catalogue, f"{root}/products")
    catalogue = csv.read_csv(spark, f"{root}/products", schemas.PRODUCTS)
    orders = generate.gen_orders(customers, n, seed, as_of)
    csv.write_csv(orders, f"{root}/orders")
    order_schema = T.StructType(schemas.SHOP_ORDERS.fields[:-1])
    orders = csv.read_csv(spark, f"{root}/orders", order_schema)
    items = generate.gen_order_items(orders.withColumn("loaded_at", F.lit(None)
                                                       .cast("timestamp_ntz")),
                                     catalogue, seed)
    csv.write_csv(items, f"{root}/order_items")
    items = csv.read_csv(spark, f"{root}/order_items", T.StructType(schemas.ORDER_ITEMS.fields[:-1]))
    return analyse.result_counts({"customers": customers, "products": catalogue,
                                  "orders": orders, "order_items": items}, label="table_name")


# ---- Streaming -------------------------------------------------------------------

def streaming_order_ingest(spark: SparkSession, data_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Stream order rows into a current-orders store with a quarantine."""
    root = work_dir or new_work_dir(spark, "stream-orders")
    return orders_stream.ingest_order_stream(
        spark, orders_stream.read_order_stream(spark, data_dir), root)


def streaming_order_status_breakdown(spark: SparkSession, data_dir: str,
                                     work_dir: str | None = None) -> DataFrame:
    """Stream order rows and keep current orders per status."""
    root = work_dir or new_work_dir(spark, "stream-status")
    return orders_stream.status_counts_stream(
        spark, orders_stream.read_order_stream(spark, data_dir), root)


def streaming_monthly_revenue(spark: SparkSession, data_dir: str,
                              work_dir: str | None = None) -> DataFrame:
    """Stream orders and lines and keep monthly completed revenue."""
    root = work_dir or new_work_dir(spark, "stream-monthly")
    return orders_stream.monthly_revenue_stream(
        spark, orders_stream.read_order_stream(spark, data_dir, "shop_orders"),
        orders_stream.read_order_stream(spark, data_dir, "order_items"),
        read_retail(spark, data_dir).products, root)


def event_sessions(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream site events and keep each user's sessions, with their purchases."""
    root = work_dir or new_work_dir(spark, "stream-sessions")
    return session_stream(spark, orders_stream.read_order_stream(spark, data_dir, "events"), root)


def orders_awaiting_lines(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream orders and lines and raise orders whose lines have not landed in three days."""
    root = work_dir or new_work_dir(spark, "stream-awaiting")
    return orders_without_timely_lines(
        spark, orders_stream.read_order_stream(spark, data_dir, "shop_orders"),
        orders_stream.read_order_stream(spark, data_dir, "order_items"), root)
