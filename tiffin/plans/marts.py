"""Marts: the daily restaurant settlement report and the monthly courier ledger.

Both are single grouped aggregations over the detail layer, so Spark runs a
partial aggregate before the shuffle and a busy restaurant or courier never
ends up whole in one task. The courier tiers need the month's average rating
before each delivery's pay can be chosen; instead of a window, the
aggregation computes the month's pay under every tier at once and picks one
afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin import config
from tiffin.functions import money
from tiffin.functions.money import dec

SETTLEMENT_COLUMNS = [
    "restaurant_id",
    "restaurant_active_from",
    "restaurant_name",
    "settlement_date",
    "orders_count",
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
]

SETTLEMENT_KEYS = ["restaurant_id", "restaurant_active_from", "settlement_date"]
LEDGER_KEYS = ["courier_id", "settlement_year", "settlement_month"]
SUM = "decimal(28,6)"  # exact for sums of cents and of whole percents of them

LEDGER_COLUMNS = [
    "courier_id",
    "courier_name",
    "settlement_year",
    "settlement_month",
    "orders_count",
    "orders_total_sum",
    "rate_avg",
    "order_processing_fee",
    "courier_order_sum",
    "courier_tips_sum",
    "courier_reward_sum",
]


def settlement_report(
    dim_orders: DataFrame,
    fact_product_sales: DataFrame,
    dim_restaurants: DataFrame,
    as_written: bool = False,
) -> DataFrame:
    """Per restaurant version and day: closed-order sales, bonuses, fee and payout.

    Built from stored detail tables: closed orders left-joined to their sales.
    ``as_written`` swaps the paid and granted bonus sums, reproducing the
    historical report whose sales fact stored the two the other way round.
    """
    closed = dim_orders.where(F.col("order_status") == F.lit("CLOSED")).select(
        "order_key", "restaurant_id", "restaurant_active_from", F.to_date("order_ts").alias("settlement_date")
    )
    facts = fact_product_sales.select(
        F.col("order_key").alias("_sk"), "total_sum", "bonus_payment", "bonus_grant"
    )
    joined = closed.join(facts, closed.order_key == facts._sk, "left")
    sales = joined.select(
        "order_key",
        "restaurant_id",
        "restaurant_active_from",
        "settlement_date",
        F.when(F.col("_sk").isNotNull(), 1).otherwise(0).alias("lines"),
        "total_sum",
        "bonus_payment",
        "bonus_grant",
    )
    return settlement_from_sales(sales, dim_restaurants, as_written)


def settlement_from_sales(sales: DataFrame, dim_restaurants: DataFrame, as_written: bool = False) -> DataFrame:
    """The settlement report from per-order sales rows.

    ``sales`` holds order_key, restaurant_id, restaurant_active_from,
    settlement_date, lines (0 for an order without a sales row), total_sum,
    bonus_payment and bonus_grant.
    """
    zero, has = dec(0), F.col("lines") > 0
    agg = sales.groupBy("restaurant_id", "restaurant_active_from", "settlement_date").agg(
        F.count_distinct(F.when(has, F.col("order_key"))).alias("orders_count"),
        F.coalesce(F.sum(F.when(has, F.col("total_sum"))), zero).alias("total"),
        F.coalesce(F.sum(F.when(has, F.col("bonus_payment"))), zero).alias("paid"),
        F.coalesce(F.sum(F.when(has, F.col("bonus_grant"))), zero).alias("granted"),
    )
    return settlement_from_sums(agg, dim_restaurants, as_written)


def settlement_sums(dim_orders: DataFrame, fact_product_sales: DataFrame) -> DataFrame:
    """What closed orders add to each restaurant version and day, as sums that can be added to and subtracted from.

    ``closed`` counts the closed orders and ``orders_count`` those with sales.
    """
    facts = fact_product_sales.groupBy(F.col("order_key").alias("_sk")).agg(
        F.sum("total_sum").alias("total"), F.sum("bonus_payment").alias("paid"), F.sum("bonus_grant").alias("granted")
    )
    closed = dim_orders.where(F.col("order_status") == F.lit("CLOSED"))
    joined = closed.join(facts, closed.order_key == facts._sk, "left").withColumn("settlement_date", F.to_date("order_ts"))
    return joined.groupBy(*SETTLEMENT_KEYS).agg(
        F.count(F.lit(1)).alias("closed"),
        F.count("_sk").alias("orders_count"),
        *[F.coalesce(F.sum(c), dec(0)).cast(SUM).alias(c) for c in ("total", "paid", "granted")],
    )


def settlement_from_sums(agg: DataFrame, dim_restaurants: DataFrame, as_written: bool = False) -> DataFrame:
    """The settlement report from ``orders_count, total, paid, granted`` per restaurant version and day."""
    fee = dec(config.PLATFORM_FEE)
    zero, keep = dec(0), dec(1) - fee
    if as_written:
        agg = agg.withColumnRenamed("paid", "_g").withColumnRenamed("granted", "paid").withColumnRenamed("_g", "granted")
    names = dim_restaurants.select(
        F.col("restaurant_id").alias("_rid"), F.col("active_from").alias("_raf"), "restaurant_name"
    )
    agg = agg.join(
        names, (agg.restaurant_id == names._rid) & (agg.restaurant_active_from == names._raf), "left"
    )
    return agg.select(
        "restaurant_id",
        "restaurant_active_from",
        "restaurant_name",
        "settlement_date",
        F.col("orders_count").cast("int").alias("orders_count"),
        money.cents(F.col("total")).alias("orders_total_sum"),
        money.cents(F.col("paid")).alias("orders_bonus_payment_sum"),
        money.cents(F.col("granted")).alias("orders_bonus_granted_sum"),
        money.cents(fee * F.col("total")).alias("order_processing_fee"),
        money.cents(F.greatest(keep * F.col("total") - F.col("paid"), zero)).alias("restaurant_reward_sum"),
    )


def _tier_pay(percent: int, floor: int) -> Column:
    return F.greatest(dec(percent) / dec(100) * F.col("order_total_sum"), dec(floor))


def tier_index(rate_sum: Column, n: Column) -> Column:
    """Tier (0-3) for the average rate sum/n, compared exactly in integers."""
    return (
        F.when(rate_sum * 10 < n * 40, 0)
        .when(rate_sum * 10 < n * 45, 1)
        .when(rate_sum * 10 < n * 49, 2)
        .otherwise(3)
    )


def ledger_groups(fact_order_deliveries: DataFrame, dim_deliveries: DataFrame) -> DataFrame:
    """Delivery facts with their courier, year and month."""
    couriers = dim_deliveries.select(F.col("delivery_id").alias("_did"), "courier_id")
    f = fact_order_deliveries.join(couriers, fact_order_deliveries.delivery_id == couriers._did)
    return f.select(
        "delivery_id",
        "courier_id",
        F.year("delivery_date").cast("smallint").alias("settlement_year"),
        F.month("delivery_date").cast("smallint").alias("settlement_month"),
        "rate",
        "order_total_sum",
        "tip_sum",
    )


def courier_ledger(
    fact_order_deliveries: DataFrame,
    dim_deliveries: DataFrame,
    dim_couriers: DataFrame,
    as_written: bool = False,
    with_tier: bool = False,
) -> DataFrame:
    """Per courier and month: deliveries, rating, tiered pay, tips and reward.

    ``as_written`` applies the historical tier rule: below an average of 4 the
    lowest tier, otherwise 7% for deliveries rated at most 4 and 10% for the
    rest (the 8% tier is never reached). ``with_tier`` adds ``tier_percent``,
    the tier the exact monthly average selects.
    """
    rows = ledger_groups(fact_order_deliveries, dim_deliveries)
    return ledger_from_rows(rows, dim_couriers, as_written, with_tier)


def ledger_from_rows(
    rows: DataFrame, dim_couriers: DataFrame, as_written: bool = False, with_tier: bool = False
) -> DataFrame:
    """The courier ledger from delivery rows with courier, year and month."""
    return ledger_from_sums(ledger_sums(rows), dim_couriers, as_written, with_tier)


def ledger_sums(rows: DataFrame) -> DataFrame:
    """What deliveries add to each courier's month, as sums that can be added to and subtracted from."""
    tiers = config.COURIER_TIERS
    low = F.col("rate") <= 4
    return rows.groupBy(*LEDGER_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("rate").cast("bigint")).alias("rate_sum"),
        F.sum("order_total_sum").cast(SUM).alias("total"),
        F.sum("tip_sum").cast(SUM).alias("tips"),
        *[F.sum(_tier_pay(p, f)).cast(SUM).alias(f"pay{i}") for i, (p, f) in enumerate(tiers)],
        F.sum(F.when(low, _tier_pay(*tiers[1])).otherwise(dec(0))).cast(SUM).alias("pay_low"),
        F.sum(F.when(~low, _tier_pay(*tiers[3])).otherwise(dec(0))).cast(SUM).alias("pay_high"),
    )


def ledger_from_sums(
    agg: DataFrame, dim_couriers: DataFrame, as_written: bool = False, with_tier: bool = False
) -> DataFrame:
    """The courier ledger from each courier month's sums."""
    keys = LEDGER_KEYS
    tier = tier_index(F.col("rate_sum"), F.col("n"))
    if as_written:
        order_sum = F.when(tier == 0, F.col("pay0")).otherwise(F.col("pay_low") + F.col("pay_high"))
    else:
        order_sum = (
            F.when(tier == 0, F.col("pay0"))
            .when(tier == 1, F.col("pay1"))
            .when(tier == 2, F.col("pay2"))
            .otherwise(F.col("pay3"))
        )
    agg = agg.withColumn("order_sum", order_sum).withColumn("tier_percent", tier_percent(tier))
    names = dim_couriers.select(
        F.col("courier_id").alias("_cid"),
        F.concat(F.col("courier_surname"), F.lit(" "), F.col("courier_name")).alias("courier_name"),
    )
    agg = agg.join(names, agg.courier_id == names._cid, "left")
    avg = F.col("rate_sum").cast("decimal(20,0)") / F.col("n").cast("decimal(20,0)")
    out = agg.select(
        *keys[:1],
        "courier_name",
        *keys[1:],
        F.col("n").cast("int").alias("orders_count"),
        money.cents(F.col("total")).alias("orders_total_sum"),
        avg.cast("decimal(4,2)").alias("rate_avg"),
        money.cents(dec(config.PLATFORM_FEE) * F.col("total")).alias("order_processing_fee"),
        money.cents(F.col("order_sum")).alias("courier_order_sum"),
        money.cents(F.col("tips")).alias("courier_tips_sum"),
        money.cents(F.col("order_sum") + dec(config.COURIER_TIP_SHARE) * F.col("tips")).alias("courier_reward_sum"),
        "tier_percent",
    )
    return out if with_tier else out.select(*LEDGER_COLUMNS)


def tier_percent(tier: Column) -> Column:
    """Pay percent of a tier index."""
    out = F.lit(None).cast("int")
    for i, (p, _) in reversed(list(enumerate(config.COURIER_TIERS))):
        out = F.when(tier == i, F.lit(p)).otherwise(out)
    return out


def delivery_pay(rows: DataFrame) -> DataFrame:
    """Per delivery: the tier its courier's monthly average selects, and the pay.

    ``rows`` are delivery rows with courier, year and month (ledger_groups).
    """
    keys = ["courier_id", "settlement_year", "settlement_month"]
    groups = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rate").cast("bigint")).alias("rate_sum")
    )
    groups = groups.select(
        *[F.col(k).alias("_" + k) for k in keys], tier_index(F.col("rate_sum"), F.col("n")).alias("tier")
    )
    cond = [rows[k] == groups["_" + k] for k in keys]
    j = rows.join(groups, cond)
    percent, floor = F.lit(None).cast("int"), F.lit(None).cast("int")
    for i, (p, f) in reversed(list(enumerate(config.COURIER_TIERS))):
        percent = F.when(F.col("tier") == i, F.lit(p)).otherwise(percent)
        floor = F.when(F.col("tier") == i, F.lit(f)).otherwise(floor)
    pay = F.greatest(
        percent.cast("decimal(10,0)") / dec(100) * F.col("order_total_sum"), floor.cast("decimal(10,0)")
    )
    return j.select(
        "delivery_id",
        "courier_id",
        "settlement_year",
        "settlement_month",
        "rate",
        "order_total_sum",
        percent.alias("tier_percent"),
        money.cents(pay).alias("pay"),
    )


def courier_tier_distribution(ledger: DataFrame) -> DataFrame:
    """Couriers, deliveries and pay per month and pay tier."""
    # ``ledger`` comes from courier_ledger(..., with_tier=True).
    return ledger.groupBy("settlement_year", "settlement_month", "tier_percent").agg(
        F.count(F.lit(1)).alias("couriers"),
        F.sum("orders_count").cast("bigint").alias("deliveries"),
        F.sum("courier_order_sum").cast(money.MONEY).alias("courier_order_sum"),
    )
