"""Warehouse jobs as functions of (spark, landing_dir, **parameters).

Each function reads the landing tables it needs from ``landing_dir`` (one
parquet file per table) and returns the job's result as a DataFrame, without
collecting anything. They are thin: the logic lives in ``tiffin.plans`` and
``tiffin.operators``, which work on DataFrames and can be fed a load batch
or a stream's micro-batch just as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin import config
from tiffin.functions import money
from tiffin.operators import cursors
from tiffin.plans import history, marts, quality, reports, staging
from tiffin.plans.model import DetailModel
from tiffin.plans.warehouse import Warehouse
from tiffin.session import checkpoint_dir
from tiffin.sources.landing import Landing


def _model(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE, as_written=False) -> DetailModel:
    return DetailModel(Landing.from_dir(spark, landing_dir), since=since, as_written=as_written)


def _landing(spark: SparkSession, landing_dir: str) -> Landing:
    return Landing.from_dir(spark, landing_dir)


# ------------------------------------------------------------------ staging
def stage_order_users(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current user document per key."""
    return staging.stage_documents(_landing(spark, landing_dir)[config.ORDER_USERS])


def stage_restaurants(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current restaurant document (with its menu) per key."""
    return staging.stage_documents(_landing(spark, landing_dir)[config.RESTAURANTS])


def stage_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current order document per key."""
    return staging.stage_documents(_landing(spark, landing_dir)[config.ORDERS])


def stage_couriers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current courier document per key."""
    return staging.stage_documents(_landing(spark, landing_dir)[config.COURIERS])


def stage_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current delivery document per key."""
    return staging.stage_documents(_landing(spark, landing_dir)[config.DELIVERIES])


def stage_bonus_users(spark: SparkSession, landing_dir: str, cursor: int = -1) -> DataFrame:
    """Bonus-system users with id above the cursor."""
    return staging.stage_by_id(_landing(spark, landing_dir)[config.BONUS_USERS], cursor)


def stage_bonus_ranks(spark: SparkSession, landing_dir: str, cursor: int = -1) -> DataFrame:
    """Loyalty ranks with id above the cursor that pass the checks."""
    return staging.stage_bonus_ranks(_landing(spark, landing_dir)[config.BONUS_RANKS], cursor)


def stage_bonus_events(spark: SparkSession, landing_dir: str, cursor: int = -1) -> DataFrame:
    """Outbox events with id above the cursor, each id once."""
    return staging.stage_by_id(_landing(spark, landing_dir)[config.BONUS_EVENTS], cursor)


# --------------------------------------------------------------- dimensions
def dim_users(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Insert-only user dimension."""
    return _model(spark, landing_dir, since).dim_users


def dim_couriers(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Overwriting courier dimension with the name split in two."""
    return _model(spark, landing_dir, since).dim_couriers


def dim_addresses(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Distinct parsed delivery addresses."""
    return _model(spark, landing_dir, since).dim_addresses


def dim_timestamps(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Calendar dimension of order times."""
    return _model(spark, landing_dir, since).dim_timestamps


def dim_restaurants(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Restaurant versions by name."""
    return _model(spark, landing_dir, since).dim_restaurants


def dim_products(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Menu-product versions tied to restaurant versions."""
    return _model(spark, landing_dir, since).dim_products


def dim_orders(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Orders with resolved user, time and restaurant version."""
    return _model(spark, landing_dir, since).dim_orders


def dim_deliveries(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Deliveries with resolved courier and address."""
    return _model(spark, landing_dir, since).dim_deliveries


# -------------------------------------------------------------------- facts
def fact_order_deliveries(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Rating, tip and order sum per delivery."""
    return _model(spark, landing_dir, since).fact_order_deliveries


def fact_product_sales(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Sales per product of each closed order, with bonuses."""
    return _model(spark, landing_dir, since).fact_product_sales


def bonus_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bonus paid and granted per order and product."""
    amounts = {c: F.col(c).cast(money.AMOUNT) for c in ("bonus_payment", "bonus_grant")}
    return _model(spark, landing_dir).bonus_lines.withColumns(amounts)


# -------------------------------------------------------------------- marts
def settlement_report(
    spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE, as_written: bool = False
) -> DataFrame:
    """Daily restaurant settlement report."""
    m = _model(spark, landing_dir, since, as_written)
    return marts.settlement_from_sales(m.sales, m.dim_restaurants)


def settlement_report_as_written(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Settlement report with paid and granted bonuses swapped, as historically published."""
    return settlement_report(spark, landing_dir, since, as_written=True)


def courier_ledger(
    spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE, as_written: bool = False
) -> DataFrame:
    """Monthly courier ledger."""
    m = _model(spark, landing_dir, since)
    return marts.ledger_from_rows(m.ledger_rows, m.dim_couriers, as_written)


def courier_ledger_as_written(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Courier ledger with the historical tier rule."""
    return courier_ledger(spark, landing_dir, since, as_written=True)


def delivery_pay(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Per-delivery courier pay by the monthly average rating."""
    return marts.delivery_pay(_model(spark, landing_dir, since).ledger_rows)


def courier_tier_distribution(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Couriers, deliveries and pay per month and tier."""
    m = _model(spark, landing_dir, since)
    ledger = marts.ledger_from_rows(m.ledger_rows, m.dim_couriers, with_tier=True)
    return marts.courier_tier_distribution(ledger)


# ---------------------------------------------------- documents and history
def normalize_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order documents rewritten from extended JSON to plain JSON."""
    return history.normalize_documents(_landing(spark, landing_dir)[config.ORDERS])


def document_fingerprints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows, distinct contents and content changes per document."""
    landing = _landing(spark, landing_dir)
    return history.document_fingerprints({t: landing[t] for t in config.DOCUMENT_TABLES})


def surrogate_keys(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stable 63-bit ids for every document key."""
    landing = _landing(spark, landing_dir)
    return history.surrogate_keys({t: landing[t] for t in config.DOCUMENT_TABLES})


def order_status_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Status changes of every order over its landed versions."""
    return history.order_status_history(_landing(spark, landing_dir)[config.ORDERS])


def menu_price_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Price changes of every menu product."""
    return history.menu_price_history(_landing(spark, landing_dir)[config.RESTAURANTS])


def explode_order_items(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Staged orders flattened to one row per order line."""
    return staging.order_lines(staging.stage_documents(_landing(spark, landing_dir)[config.ORDERS]))


def point_in_time_lookup(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Closed-order lines matched to the product version valid at the order time."""
    return quality.point_in_time_lookup(_model(spark, landing_dir, since))


# ------------------------------------------------------------------ quality
def check_rows(spark: SparkSession, landing_dir: str, strict: bool = False) -> DataFrame:
    """Rejected landed rows with all their reasons."""
    return quality.check_rows(_landing(spark, landing_dir), strict)


def check_unique(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Keys that occur more than once where one row per key is required."""
    return quality.check_unique(_model(spark, landing_dir, since))


def check_references(spark: SparkSession, landing_dir: str) -> DataFrame:
    """References that point to nothing."""
    return quality.check_references(_landing(spark, landing_dir))


def pending_rows(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Candidates that cannot load yet, with every lookup they fail."""
    return _model(spark, landing_dir, since).pending


def rejected_rows(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Rows kept out of the detail tables, with the rules they break."""
    return quality.rejected_rows(_model(spark, landing_dir, since))


def row_accounting(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Outcome of every landed row, counted per table."""
    landing = _landing(spark, landing_dir)
    return quality.row_accounting(landing, DetailModel(landing, since=since))


def scd2_interval_check(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Whether each versioned key's intervals tile time."""
    return quality.scd2_interval_check(_model(spark, landing_dir, since))


def order_total_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Deliveries whose sum differs from their order's line total."""
    return quality.order_total_reconciliation(_landing(spark, landing_dir))


def bonus_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Bonus lines that disagree with the orders they refer to."""
    return quality.bonus_reconciliation(_landing(spark, landing_dir))


def order_line_price_mismatch(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Closed-order lines priced differently from the menu."""
    return quality.order_line_price_mismatch(_model(spark, landing_dir, since))


def cursor_read(spark: SparkSession, landing_dir: str, requests=None) -> DataFrame:
    """Stored cursors of the warehouse's workflows, with defaults."""
    settings = _landing(spark, landing_dir)[config.SETTINGS]
    reqs = cursors.requests_frame(spark, requests if requests is not None else config.CURSOR_REQUESTS)
    return cursors.cursor_read(settings, reqs)


# ------------------------------------------------------------------ reports
def payout_adjustments(spark: SparkSession, landing_dir: str, as_of: str = "2023-07-01 00:00:00", since=config.DEFAULT_SINCE) -> DataFrame:
    """What restaurants and couriers are still owed, or were overpaid, for periods settled by ``as_of``."""
    landing = _landing(spark, landing_dir)

    def payouts(rows: Landing) -> DataFrame:
        m = DetailModel(rows, since=since)
        return reports.payouts(marts.settlement_from_sales(m.sales, m.dim_restaurants), marts.ledger_from_rows(m.ledger_rows, m.dim_couriers))

    arrived = landing.where_arrival(lambda c: c < F.lit(as_of).cast("timestamp_ntz"))
    return reports.payout_adjustments(payouts(arrived), payouts(landing), as_of)


def customer_retention(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Monthly customer cohorts by first closed order: returns and spending in each later month."""
    return reports.customer_retention(_model(spark, landing_dir, since))


def sales_cube(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """Sales subtotals for dashboards over month, restaurant and hour of day, up to the grand total."""
    return reports.sales_cube(_model(spark, landing_dir, since))


def delivery_times(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE) -> DataFrame:
    """How long customers wait for their orders, per restaurant and month."""
    return reports.delivery_times(_model(spark, landing_dir, since))


def bonus_account_statement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly loyalty statement per bonus account, with its running net and rank."""
    return reports.bonus_account_statement(_landing(spark, landing_dir))


# ---------------------------------------------------------- stored warehouse
def warehouse_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one warehouse under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _first_load(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE, root: str | None = None) -> Warehouse:
    wh = Warehouse(spark, root or warehouse_root(spark, "warehouse"), since=since)
    wh.load(Landing.from_dir(spark, landing_dir))
    return wh


def _staged(spark: SparkSession, landing_dir: str, since, root: str | None) -> Warehouse:
    """A warehouse whose staging layer holds every landed row."""
    wh = Warehouse(spark, root or warehouse_root(spark, "warehouse"), since=since)
    wh.load(Landing.from_dir(spark, landing_dir), layers=("stage",))
    return wh


def warehouse_first_load(
    spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE, root: str | None = None
) -> DataFrame:
    """Load every landed row into empty staging, detail and mart tables; the settlement report."""
    wh = _first_load(spark, landing_dir, since, root)
    return wh.table("settlement_report").select(*marts.SETTLEMENT_COLUMNS)


def warehouse_increment(
    spark: SparkSession, landing_dir: str, batch_from: str = "2023-12-01 00:00:00", since=config.DEFAULT_SINCE, root: str | None = None
) -> DataFrame:
    """Store the warehouse as of ``batch_from``, load what arrived since, and report every row that this changed."""
    wh = Warehouse(spark, root or warehouse_root(spark, "increment"), since=since)
    landing, start = _landing(spark, landing_dir), F.lit(batch_from).cast("timestamp_ntz")
    wh.load(landing.where_arrival(lambda c: c < start))
    wh.load(landing.where_arrival(lambda c: c >= start))
    return wh.changed_keys()


def detail_rejects(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE, root: str | None = None) -> DataFrame:
    """Every row that the stored detail layer and the rank staging refuse, with its reasons."""
    return _first_load(spark, landing_dir, since, root).table("detail_rejects").select("table_name", "source_key", "reason").distinct()


def layer_cursors(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE, root: str | None = None) -> DataFrame:
    """The cursor that each bonus, detail and mart workflow has stored after a first load."""
    return _first_load(spark, landing_dir, since, root).layer_cursors()


def write_layer(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE, root: str | None = None) -> DataFrame:
    """Load every layer into partitioned tables; the refreshed row counts per table and partition."""
    return _first_load(spark, landing_dir, since, root).statistics()


def detail_layer_run(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE, root: str | None = None) -> DataFrame:
    """Run the detail layer from its cursors over stored staging tables; row count per detail table."""
    wh = _staged(spark, landing_dir, since, root)
    wh.run("detail")
    return wh.detail_counts()


def mart_layer_run(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE, root: str | None = None) -> DataFrame:
    """Run the marts from their cursors over stored detail tables; row count per mart."""
    wh = _staged(spark, landing_dir, since, root)
    wh.run("detail")
    wh.run("marts")
    return wh.mart_counts()


def warehouse_incremental_batches(
    spark: SparkSession,
    landing_dir: str,
    grain: str = "day",
    since=config.DEFAULT_SINCE,
    root: str | None = None,
) -> DataFrame:
    """Backfill batch by batch, one arrival period (``grain``) at a time; the final settlement report.

    Each batch runs staging, detail and marts from the cursors the previous
    batch committed; pending rows are retried, touched periods restated.
    ``grain`` is "day", "week", "month", "quarter" or "year". Every run has
    a fixed cost of a few hundred small Spark jobs, so a backfill of years
    of history uses coarse batches; the end state does not depend on the
    grain, which is what the backfill checks.
    """
    wh = Warehouse(spark, root or warehouse_root(spark, "backfill"), since=since)
    landing = Landing.from_dir(spark, landing_dir)
    for batch, batch_to in arrival_batches(landing, grain):
        wh.load(batch, arrival_to=batch_to)
    return wh.table("settlement_report").select(*marts.SETTLEMENT_COLUMNS)


def warehouse_yearly_backfill(spark: SparkSession, landing_dir: str, since=config.DEFAULT_SINCE, root: str | None = None) -> DataFrame:
    """Backfill year by year, which suits long histories; the final settlement report."""
    return warehouse_incremental_batches(spark, landing_dir, "year", since, root)


def arrival_batches(landing: Landing, grain: str = "day"):
    """(batch, batch_end) per arrival period holding rows, in ascending order.

    The periods are found with one small aggregate (a row per period); the
    bonus-system tables without an arrival time ride with the first batch.
    """
    import datetime as dt

    from pyspark.sql import functions as F

    from tiffin.sources.landing import ARRIVAL

    periods = None
    for name, col in ARRIVAL.items():
        p = landing[name].select(F.date_trunc(grain, F.col(col).cast("timestamp")).cast("timestamp_ntz").alias("p"))
        periods = p if periods is None else periods.union(p)
    starts = sorted(r[0] for r in periods.distinct().collect() if r[0] is not None)
    for i, start in enumerate(starts):
        end = starts[i + 1] if i + 1 < len(starts) else _next_period(start, grain)
        window = landing.where_arrival(lambda c, s=start, e=end: (c >= F.lit(s)) & (c < F.lit(e)))
        tables = {n: (lambda n=n: window[n]) for n in ARRIVAL}
        if i == 0:
            for n in (config.BONUS_USERS, config.BONUS_RANKS):
                tables[n] = (lambda n=n: landing[n])
        yield Landing(tables), end
    del dt


def _next_period(start, grain: str):
    import datetime as dt

    if grain == "day":
        return start + dt.timedelta(days=1)
    if grain == "week":
        return start + dt.timedelta(days=7)
    if grain == "month":
        return (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    if grain == "quarter":
        month = start.month + 3
        return start.replace(year=start.year + (month - 1) // 12, month=(month - 1) % 12 + 1)
    if grain == "year":
        return start.replace(year=start.year + 1)
    raise ValueError(f"unknown grain {grain}")
