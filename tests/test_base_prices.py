"""Overlapping base price intervals against a brute-force lookup."""

import datetime as dt
import random

from pricelink.operators import base_prices as bp


def test_price_in_force_each_month(spark):
    rng = random.Random(3)
    first, rows = dt.date(2015, 1, 1), []
    for item in ("one", "two"):
        for _ in range(300):
            start = first + dt.timedelta(rng.randrange(2500))
            end = start + dt.timedelta(rng.choice([0, 10, 40, 400, 4000]))
            rows.append((item, start, end, rng.choice([None, 1.0, 2.0, 3.0]), rng.choice([None, "kg", "t"]), True))
    rows += [("open", bp.OPEN_START, bp.OPEN_END, 9.0, "kg", True),
             ("far", dt.date(1, 1, 2), dt.date(9999, 12, 31), 8.0, "t", True)]
    months = [(item, dt.date(2014 + m // 12, m % 12 + 1, 1)) for item in ("one", "two", "open", "far", "none")
              for m in range(120)]
    clean = spark.createDataFrame(rows, "item string, effective date, expires date, base_price double, "
                                        "base_price_uom string, is_index boolean")
    got = bp.index_base_price_by_month(spark.createDataFrame(months, "mnemonic string, month date"), clean)

    def in_force(item, month):
        held = [r for r in rows if r[0] == item and r[1] <= month < r[2]]
        best = min(held, default=None, key=lambda r: (
            -r[1].toordinal(), r[3] is None, -(r[3] or 0), r[4] is None, r[4] or ""))
        return best[3:5] if best else (None, None)

    found = {(r.mnemonic, r.month): (r.base_price, r.base_price_uom) for r in got.collect()}
    assert found == {key: in_force(*key) for key in months}


def test_many_intervals_of_one_item_do_not_multiply(spark):
    first = dt.date(1990, 1, 1)
    rows = spark.range(200_000).selectExpr(
        "'busy' as item", f"date_add(date'{first}', cast(id % 9000 as int)) as effective",
        "date'2030-01-01' as expires", "double(id) as base_price", "'kg' as base_price_uom")
    found = bp.segments(rows, ["item"])
    assert found.count() == found.select("start").distinct().count() < 400
