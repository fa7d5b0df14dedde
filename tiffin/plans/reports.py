"""Reports for finance, marketing and operations: payouts still owed, loyalty statements, customer cohorts, sales subtotals and delivery times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin import config
from tiffin.functions import documents as J
from tiffin.functions import money
from tiffin.plans import documents as D
from tiffin.plans.model import DetailModel
from tiffin.sources.landing import Landing

EXACT = "decimal(38,8)"


def payouts(settlement_report: DataFrame, courier_ledger: DataFrame) -> DataFrame:
    """What both marts pay: ``payee_type, payee_id, period_start, period_end, amount``, versions of a restaurant apart."""
    month = F.make_date(F.col("settlement_year").cast("int"), F.col("settlement_month").cast("int"), F.lit(1))
    restaurants = settlement_report.select(
        F.lit("restaurant").alias("payee_type"), F.col("restaurant_id").alias("payee_id"), F.col("settlement_date").alias("period_start"),
        F.date_add("settlement_date", 1).alias("period_end"), F.col("restaurant_reward_sum").alias("amount"),
    )
    return restaurants.unionByName(courier_ledger.select(
        F.lit("courier").alias("payee_type"), F.col("courier_id").alias("payee_id"), month.alias("period_start"),
        F.add_months(month, 1).alias("period_end"), F.col("courier_reward_sum").alias("amount"),
    ))


def payout_adjustments(paid: DataFrame, due: DataFrame, as_of) -> DataFrame:
    """Periods that had ended by ``as_of`` whose payouts have changed since; negative if too much was paid.

    Both sides are ``payouts``. They are added up together, so no join is needed
    and a period that only one of them has counts as 0 on the other.
    """
    side = lambda rows, p, d: rows.select("payee_type", "payee_id", "period_start", "period_end", p.alias("paid"), d.alias("due"))
    none = F.lit(0).cast(money.MONEY)
    both = side(paid, F.col("amount"), none).unionByName(side(due, none, F.col("amount")))
    ended = both.where(F.col("period_end").cast("timestamp_ntz") <= F.lit(as_of).cast("timestamp_ntz"))
    sums = ended.groupBy("payee_type", "payee_id", "period_start").agg(*[F.sum(c).cast(money.MONEY).alias(c) for c in ("paid", "due")])
    return sums.where(F.col("paid") != F.col("due")).withColumn("adjustment", (F.col("due") - F.col("paid")).cast(money.MONEY))


def customer_retention(model: DetailModel) -> DataFrame:
    """Per month of a customer's first closed order and month since: who came back, how often, and for how much."""
    sales = model.fact_product_sales.groupBy(F.col("order_key").alias("_ok")).agg(F.sum("total_sum").alias("total"))
    closed = model.dim_orders.where(F.col("order_status") == "CLOSED")
    month = F.trunc(F.to_date("order_ts"), "month").alias("month")
    # One row per customer and month before anything is compared, so a busy customer stays small.
    active = closed.join(D.growing(sales), closed.order_key == sales._ok, "left").groupBy("user_id", month).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("total"), money.dec(0)).alias("total")
    )
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    number = (F.months_between("month", "cohort_month")).cast("int").alias("month_number")
    cohorts = active.groupBy("cohort_month", number).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("total").cast("decimal(19,2)").alias("sales_total")
    )
    size = F.max(F.when(F.col("month_number") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "month_number", "cohort_size", "customers", "orders", "sales_total",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def sales_cube(model: DetailModel) -> DataFrame:
    """Sales of every combination of month, restaurant and hour of day that occurs; null in one of the three stands for all.

    Each subset of the three is summed per customer first. A second sum then
    counts customers as rows, so no subset, the grand total included, has to
    keep its customers together in one task.
    """
    by, sums = ["month_start", "restaurant_id", "order_hour"], ["total_sum", "bonus_payment", "bonus_grant"]
    per_order = model.fact_product_sales.groupBy(F.col("order_key").alias("_ok")).agg(F.sum("product_count").alias("items"), *[F.sum(c).alias(c) for c in sums])
    placed = model.dim_orders.select(
        "order_key", "user_id", "restaurant_id", F.trunc(F.to_date("order_ts"), "month").alias("month_start"), F.hour("order_ts").alias("order_hour")
    )
    sold = placed.join(D.growing(per_order), placed.order_key == per_order._ok)
    subsets = [[c for i, c in enumerate(by) if n >> i & 1] + ["user_id"] for n in range(8)]
    per_customer = sold.groupingSets([[F.col(c) for c in s] for s in subsets], *by, "user_id").agg(
        F.grouping_id(*by, "user_id").alias("subset"), F.count(F.lit(1)).alias("orders"), *[F.sum(c).alias(c) for c in ("items", *sums)]
    )
    total = lambda c, kind, name: F.sum(c).cast(kind).alias(name)
    return per_customer.groupBy("subset", *by).agg(
        total("orders", "bigint", "orders"), F.count(F.lit(1)).alias("customers"), total("items", "bigint", "items"),
        total("total_sum", "decimal(19,2)", "sales_total"), *[total(c, "decimal(19,2)", c) for c in sums[1:]],
    ).drop("subset")


def delivery_times(model: DetailModel) -> DataFrame:
    """Seconds from order to delivery per restaurant and month of delivery: median, 90th percentile and longest.

    Deliveries dated before their order are only counted, as ``impossible``.
    """
    orders = model.dim_orders.select(F.col("order_key").alias("_ok"), "restaurant_id", F.date_trunc("second", "order_ts").cast("timestamp_ntz").alias("ordered"))
    facts = model.fact_order_deliveries.where(F.col("delivery_date").isNotNull())
    waits = facts.join(D.growing(orders), facts.order_key == orders._ok).select(
        "restaurant_id", F.trunc(F.to_date("delivery_date"), "month").alias("month_start"),
        (F.col("delivery_date") - F.col("ordered")).cast("interval second").cast("bigint").alias("wait"),
    )
    real = waits.withColumn("real", F.when(F.col("wait") >= 0, F.col("wait")))
    share = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY real)").cast("bigint")
    return real.groupBy("restaurant_id", "month_start").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("wait") < 0).alias("impossible"),
        share(0.5).alias("median_seconds"), share(0.9).alias("p90_seconds"), F.max("real").alias("max_seconds"),
    )


def _total(payments: str, field: str) -> Column:
    """The sum of a field over an event's payments; missing amounts are 0."""
    zero = F.lit(0).cast(EXACT)
    amounts = F.transform(payments, lambda x: F.coalesce(x[field].cast(EXACT), zero))
    return F.coalesce(F.aggregate(amounts, zero, lambda total, x: (total + x).cast(EXACT)), zero)


def bonus_account_statement(landing: Landing) -> DataFrame:
    """Per bonus account and month with transactions: bonuses granted and spent, the running net, and the rank held at its end."""
    month = lambda ts: F.trunc(F.to_date(ts), "month").alias("month_start")
    transactions = D.bonus_transactions(landing[config.BONUS_EVENTS]).where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    spent = transactions.groupBy("user_id", month("order_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(_total("payments", "bonus_grant")).alias("granted"), F.sum(_total("payments", "bonus_payment")).alias("spent"),
    )
    body = F.try_parse_json("event_value")
    ranks = D.distinct_events(landing[config.BONUS_EVENTS]).where(F.col("event_type") == "user_rank").select(
        J.get(body, "$.user_id", "bigint").alias("user_id"), month("event_ts"),
        F.struct("event_ts", "id", J.get(body, "$.rank_id", "bigint").alias("rank_id")).alias("rank"),
    ).where(F.col("user_id").isNotNull())
    # The rank events of a month count as one row, so an account's window holds two rows a month at most.
    last = ranks.groupBy("user_id", "month_start").agg(F.max("rank").alias("rank"))
    rows = spent.unionByName(last, allowMissingColumns=True)
    to_date = Window.partitionBy("user_id").orderBy("month_start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.sum(F.coalesce(F.col("granted") - F.col("spent"), money.dec(0))).over(to_date)
    months = rows.withColumn("net", net).withColumn("held", F.max("rank").over(to_date)).where(F.col("transactions").isNotNull())
    users = landing[config.BONUS_USERS].select(F.col("id").alias("_user"), F.col("order_user_id").alias("customer_id"))
    names = landing[config.BONUS_RANKS].select(F.col("id").alias("_rank"), F.col("name").alias("rank_name"), "bonus_percent")
    found = months.join(users, F.col("user_id") == F.col("_user"), "left").join(names, F.col("held.rank_id") == F.col("_rank"), "left")
    amount = lambda c, name: F.col(c).cast("decimal(19,5)").alias(name)
    return found.select(
        F.col("user_id").alias("bonus_user_id"), "month_start", "customer_id", "rank_name", amount("bonus_percent", "bonus_percent"),
        "transactions", amount("granted", "bonus_granted"), amount("spent", "bonus_spent"), amount("net", "net_to_date"),
    )
