"""Constants shared by the warehouse jobs.

Every one of them is also a parameter of the job that uses it; these are the
defaults.
"""

import datetime as dt

# Default lower bound of every detail and mart cursor: documents whose time is
# earlier are never loaded.
DEFAULT_SINCE = dt.datetime(2022, 1, 1)

# First version of a versioned dimension is backdated to this instant, and the
# open version ends at OPEN_END.
FIRST_FROM = dt.datetime(2022, 1, 1)
OPEN_END = dt.datetime(2099, 12, 31)

# Calendar range allowed for order times.
MIN_YEAR = 2022
MAX_YEAR = 2499

# The five document tables landed from the order system and the delivery
# service, and the bonus-system tables.
ORDER_USERS = "ordersystem_users"
RESTAURANTS = "ordersystem_restaurants"
ORDERS = "ordersystem_orders"
COURIERS = "deliverysystem_couriers"
DELIVERIES = "deliverysystem_deliveries"
BONUS_USERS = "bonussystem_users"
BONUS_RANKS = "bonussystem_ranks"
BONUS_EVENTS = "bonussystem_events"
SETTINGS = "srv_wf_settings"

DOCUMENT_TABLES = (ORDER_USERS, RESTAURANTS, ORDERS, COURIERS, DELIVERIES)

# Platform fee taken from every sale and every delivered order.
PLATFORM_FEE = "0.25"

# Courier pay tiers: (percent, floor in roubles). The tier is chosen by the
# courier's monthly average rating: below 4, from 4 to below 4.5, from 4.5 to
# below 4.9, and 4.9 or more.
COURIER_TIERS = ((5, 100), (7, 150), (8, 175), (10, 200))

# Share of tips passed on to the courier.
COURIER_TIP_SHARE = "0.95"

# Longest allowed key and name texts in the detail layer.
MAX_KEY_LEN = 24
MAX_NAME_LEN = 255

# Cursors the warehouse reads, as (workflow_key, JSON field, default): the
# loaders' keyset, time and offset cursors, the detail tables' update-time
# cursors and the marts' period cursors.
CURSOR_REQUESTS = (
    ("ordersystem_users_load", "last_update_ts", "2022-01-01 00:00:00"),
    ("ordersystem_restaurants_load", "last_update_ts", "2022-01-01 00:00:00"),
    ("ordersystem_orders_load", "last_update_ts", "2022-01-01 00:00:00"),
    ("deliverysystem_couriers_load", "last_offset", "0"),
    ("deliverysystem_deliveries_load", "last_delivery_ts", "2022-01-01 00:00:00"),
    ("bonussystem_events_load", "last_id", "-1"),
    ("bonussystem_ranks_load", "last_id", "-1"),
    ("bonussystem_users_load", "last_id", "-1"),
    ("dm_users", "last_update_ts", "2022-01-01 00:00:00"),
    ("dm_couriers", "last_update_ts", "2022-01-01 00:00:00"),
    ("dm_addresses", "last_update_ts", "2022-01-01 00:00:00"),
    ("dm_timestamps", "last_update_ts", "2022-01-01 00:00:00"),
    ("dm_restaurants", "last_update_ts", "2022-01-01 00:00:00"),
    ("dm_products", "last_update_ts", "2022-01-01 00:00:00"),
    ("dm_orders", "last_update_ts", "2022-01-01 00:00:00"),
    ("dm_deliveries", "last_update_ts", "2022-01-01 00:00:00"),
    ("fct_order_deliveries", "last_update_ts", "2022-01-01 00:00:00"),
    ("fct_product_sales", "last_update_ts", "2022-01-01 00:00:00"),
    ("dm_settlement_report", "last_ts", "2022-01-01"),
    ("dm_courier_ledger", "last_ts", "2022-01-01"),
)
