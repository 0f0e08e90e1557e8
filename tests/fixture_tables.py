"""A small hand-built shop: five users, seven order rows, nine events.

Rows are made up for the tests and cover what bulk data rarely pins down:
exact threshold values, same-day ties, null user, amount and segment
values, purchases without views, a second version of an order and a
re-delivered event.
"""

import datetime as dt
from decimal import Decimal

from shoplens.sources.schemas import APP_USERS, SHOP_ORDERS, USER_EVENTS

D = dt.date
UTC = dt.timezone.utc


def ts(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


USERS = [
    (1, D(2024, 1, 1), "US", "mobile"),
    (2, D(2024, 1, 1), "US", "desktop"),
    (3, D(2024, 1, 2), "DE", "mobile"),
    (4, D(2024, 1, 8), None, None),
    (5, D(2024, 1, 8), "us", "tablet"),
]

ORDERS = [
    (101, 1, D(2024, 1, 1), Decimal("50.00"), "completed", ts(1, 10)),
    (102, 1, D(2024, 1, 1), Decimal("70.00"), "completed", ts(1, 11)),
    (103, 1, D(2024, 1, 10), Decimal("80.00"), "completed", ts(10, 9)),
    (104, 2, D(2024, 1, 2), Decimal("100.00"), "cancelled", ts(2, 9)),
    (105, 3, D(2024, 1, 2), Decimal("250.00"), "completed", ts(2, 10)),
    (106, 9, D(2024, 1, 3), Decimal("250.00"), "completed", ts(3, 10)),
    (107, 4, D(2024, 1, 10), None, "completed", ts(10, 10)),
]

EVENTS = [
    (1, 1, ts(1, 9), D(2024, 1, 1), "view_product", "organic", None, ts(1, 9, 1)),
    (2, 1, ts(1, 9, 10), D(2024, 1, 1), "click", "organic", None, ts(1, 9, 11)),
    (3, 1, ts(1, 9, 20), D(2024, 1, 1), "purchase", "organic", None, ts(1, 9, 21)),
    (4, 2, ts(1, 10), D(2024, 1, 1), "view_product", "paid", None, ts(1, 10, 1)),
    (5, 3, ts(2, 8), D(2024, 1, 2), "purchase", "paid", None, ts(2, 8, 1)),
    (6, 1, ts(2, 9), D(2024, 1, 2), "purchase", "paid", None, ts(2, 9, 1)),
    (7, 2, ts(2, 12), D(2024, 1, 2), "view_product", "paid", None, ts(2, 12, 1)),
    (8, 4, ts(9, 7), D(2024, 1, 9), "purchase", None, None, ts(9, 7, 1)),
    (9, None, ts(9, 8), D(2024, 1, 9), "click", None, None, ts(9, 8, 1)),
]


def frames(spark):
    users = spark.createDataFrame(USERS, APP_USERS)
    orders = spark.createDataFrame(ORDERS, SHOP_ORDERS)
    events = spark.createDataFrame(EVENTS, USER_EVENTS)
    return users, orders, events
