"""Small hand-built inputs with known answers (invented rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplytics.sources import schemas


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


def items_g1(spark):
    rows = [
        (1, 1, 1, 10, "Complete", "2023-10-01 00:00:00", 100.00),
        (2, 2, 2, 10, "Complete", "2023-10-01 00:00:01", 100.50),
        (3, 3, 3, 11, "Complete", "2023-01-31 12:00:00", 300.00),
        (4, 4, 3, 11, "Shipped", "2023-02-01 00:00:00", 700.00),
        (5, 5, 3, 12, "Complete", "2023-12-31 00:00:01", 1200.00),
        (6, 6, 4, 10, "Complete", "2022-12-15 00:00:00", 50.00),
        (7, 7, 4, 13, "Complete", "2023-12-31 00:00:00", 20.00),
        (8, 8, 5, 10, "Returned", "2023-06-01 00:00:00", 10.00),
        (9, 9, 6, 10, None, "2023-06-01 00:00:00", 10.00),
        (10, 10, 1, 99, "Cancelled", "2022-05-01 00:00:00", None),
    ]
    data = [(i, o, u, p, 0, s, ts(c), None, None, None, money(pr)) for i, o, u, p, s, c, pr in rows]
    return spark.createDataFrame(data, schemas.ORDER_ITEM)


def users_g1(spark):
    rows = [(1, "F", 15, "A", "Search"), (2, "F", 24, "A", "Search"), (3, None, None, "B", "Search"),
            (4, "M", 64, "B", "Email"), (5, "M", 65, "B", "Email"), (6, "M", 16, "A", "Email")]
    data = [(i, "first", "last", None, a, g, None, None, None, None, c, None, None, t,
             ts("2020-01-01 00:00:00")) for i, g, a, c, t in rows]
    return spark.createDataFrame(data, schemas.USERS)


def products_g1(spark):
    rows = [(10, "Tops", "tee", "b1"), (11, "Coats", "parka", "b2"),
            (12, "Coats", "anorak", None), (13, "Socks", "sock", "b1")]
    data = [(i, money(1), c, n, b, money(2), "Women", "0" * 32, 1) for i, c, n, b in rows]
    return spark.createDataFrame(data, schemas.PRODUCTS)
