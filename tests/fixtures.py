"""Small hand-built inputs with known results.

The golden sample is four messages and two orders with the two summary rows
the summary must produce for them. The edge cases each exercise one rule of
the summary: reassignment, a customer-only chat, ties, unknown orders, third
parties, unparseable times, NULL order ids and orders with two cities. Their
ids and times are made up for the tests; the golden sample is the published
sample of the feed's format.
"""

from __future__ import annotations

from datetime import datetime

from parley import schemas


def golden_messages(spark):
    rows = [
        ("Android Customer", 17071099, 17071099, 16293039, False, 59528555, None, True, 16293039, "2019-08-19T08:01:47Z"),
        ("Web Agent", 17071099, 16293039, 17071099, False, 59528555, None, False, 16293039, "2019-08-19T8:01:047Z"),
        ("Android Customer", 17071099, 17071099, 16293039, False, 59528555, True, False, 16293039, "2019-08-19T8:00:047Z"),
        ("Web Agent", 12874122, 18325287, 12874122, True, 59528038, False, False, 18325287, "2019-08-19T7:59:337Z"),
    ]
    return spark.createDataFrame(rows, schemas.RAW_MESSAGES)


def golden_orders(spark):
    return spark.createDataFrame([(59528555, "LOS"), (59528038, "LGT")], schemas.ORDERS)


def t(hms: str) -> datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return datetime(2019, 8, 19, h, m, s)


GOLDEN_SUMMARY = [
    (59528555, "LOS", t("08:01:04"), t("08:00:04"), 1, 2, "customer", t("08:00:04"), 60, t("08:01:47"), "1", True),
    (59528038, "LGT", t("07:59:33"), None, 1, 0, "agent", t("07:59:33"), 0, t("07:59:33"), "0", False),
]

# (orderId, customerId, agentId, fromId, priority, resolution, time)
EDGE_MESSAGES = [
    (101, 1, 10, 1, None, False, "10:00:00"),
    (101, 1, 10, 10, False, False, "10:00:30"),
    (101, 1, 11, 1, True, False, "10:05:00"),
    (101, 1, 11, 11, False, True, "10:05:10"),
    (102, 2, 10, 2, False, None, "11:00:00"),
    (103, 3, 10, 3, False, False, "12:00:00"),
    (103, 3, 10, 10, False, False, "12:00:00"),
    (104, 4, 10, 4, True, False, "13:00:00"),
    (104, 4, 10, 10, False, False, "13:00:05"),
    (105, 5, 10, 99, False, False, "14:00:00"),
    (105, 5, 10, 5, False, False, "14:00:10"),
    (105, 5, 10, 10, False, False, "14:00:40"),
    (106, 6, 10, 6, False, False, "15:00:00"),
    (106, 6, 10, 10, False, False, "oops"),
    (None, 7, 10, 7, False, False, "16:00:00"),
    (None, 7, 10, 10, False, False, "16:00:20"),
    (108, 8, 10, 10, False, False, "17:00:00"),
]

EDGE_ORDERS = [
    (101, "AAA"), (102, "AAA"), (103, "BBB"), (103, "BBB"), (105, "BBB"),
    (106, "CCC"), (107, "CCC"), (108, "AAA"), (108, "BBB"),
]


def edge_messages(spark):
    rows = [
        (None, c, f, None, None, o, p, r, a, "oops" if tm == "oops" else f"2024-03-01T{tm}Z")
        for (o, c, a, f, p, r, tm) in EDGE_MESSAGES
    ]
    return spark.createDataFrame(rows, schemas.RAW_MESSAGES)


def edge_orders(spark):
    return spark.createDataFrame(EDGE_ORDERS, schemas.ORDERS)


def e(hms: str | None) -> datetime | None:
    if hms is None:
        return None
    h, m, s = (int(x) for x in hms.split(":"))
    return datetime(2024, 3, 1, h, m, s)


def _row(order, city, fa, fc, na, nc, by, start, delay, last, stage, resolved):
    return (order, city, e(fa), e(fc), na, nc, by, e(start), delay, e(last), stage, resolved)


EDGE_SUMMARY = [
    _row(101, "AAA", "10:00:30", "10:00:00", 1, 1, "customer", "10:00:00", 10, "10:00:30", "1", False),
    _row(101, "AAA", "10:00:30", "10:00:00", 1, 1, "customer", "10:00:00", 30, "10:00:30", "1", False),
    _row(101, "AAA", "10:05:10", "10:05:00", 1, 1, "customer", "10:05:00", 10, "10:05:10", "1", True),
    _row(101, "AAA", "10:05:10", "10:05:00", 1, 1, "customer", "10:05:00", 30, "10:05:10", "1", True),
    _row(102, "AAA", None, "11:00:00", 0, 1, "agent", "11:00:00", None, "11:00:00", "0", False),
    _row(103, "BBB", "12:00:00", "12:00:00", 1, 1, "agent", "12:00:00", 0, "12:00:00", "0", False),
    _row(104, None, "13:00:05", "13:00:00", 1, 1, "customer", "13:00:00", 5, "13:00:05", None, False),
    _row(105, "BBB", "14:00:40", "14:00:10", 1, 1, "customer", "14:00:00", 40, "14:00:40", "0", False),
    _row(106, "CCC", None, "15:00:00", 1, 1, "agent", "15:00:00", None, "15:00:00", "0", False),
    _row(108, "AAA", "17:00:00", None, 1, 0, "agent", "17:00:00", 0, "17:00:00", "0", False),
    _row(108, "BBB", "17:00:00", None, 1, 0, "agent", "17:00:00", 0, "17:00:00", "0", False),
    _row(None, None, "16:00:20", "16:00:00", 1, 1, "customer", "16:00:00", None, "16:00:20", None, False),
]

# Per-order summary over the edge cases, once (108, BBB) is removed from the orders.
EDGE_SUMMARY_PER_ORDER = [
    _row(101, "AAA", "10:00:30", "10:00:00", 2, 2, "customer", "10:00:00", 30, "10:05:10", "1", True),
    _row(102, "AAA", None, "11:00:00", 0, 1, "agent", "11:00:00", None, "11:00:00", "0", False),
    _row(103, "BBB", "12:00:00", "12:00:00", 1, 1, "agent", "12:00:00", 0, "12:00:00", "0", False),
    _row(104, None, "13:00:05", "13:00:00", 1, 1, "customer", "13:00:00", 5, "13:00:05", None, False),
    _row(105, "BBB", "14:00:40", "14:00:10", 1, 1, "customer", "14:00:00", 40, "14:00:40", "0", False),
    _row(106, "CCC", None, "15:00:00", 1, 1, "agent", "15:00:00", None, "15:00:00", "0", False),
    _row(108, "AAA", "17:00:00", None, 1, 0, "agent", "17:00:00", 0, "17:00:00", "0", False),
    _row(None, None, "16:00:20", "16:00:00", 1, 1, "customer", "16:00:00", 20, "16:00:20", None, False),
]
