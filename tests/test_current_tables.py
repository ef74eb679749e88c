import datetime as dt
import os
from decimal import Decimal

from ledgerline.plans import silver
from ledgerline.sources.current import CurrentTable, merge_into

UTC = dt.timezone.utc
SCHEMA = ("order_id long, customer_id long, order_date date, status string, order_amount decimal(12,2), "
          "created_at timestamp, updated_at timestamp, ingest_date date")


def order(order_id, status, hour, night):
    t = dt.datetime(2026, 3, 1, hour, tzinfo=UTC)
    return (order_id, 1, dt.date(2026, 3, 1), status, Decimal("10.00"), t, t, night)


def files(folder):
    return {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet")}


def test_merge_rewrites_only_touched_ranges(spark, tmp_path):
    table = CurrentTable(str(tmp_path / "orders"), "order_id", range_width=100)
    first = spark.createDataFrame([order(5, "Placed", 1, dt.date(2026, 3, 2)), order(150, "Placed", 1, dt.date(2026, 3, 2)),
                                   order(250, "Placed", 1, dt.date(2026, 3, 2))], SCHEMA)
    assert merge_into(spark, table, first, silver.apply_order_batch) == 3
    untouched = {r: files(str(tmp_path / "orders" / f"key_range={r}")) for r in (0, 2)}

    second = spark.createDataFrame([order(150, "Shipped", 2, dt.date(2026, 3, 3)), order(160, "Placed", 2, dt.date(2026, 3, 3))],
                                   SCHEMA)
    assert merge_into(spark, table, second, silver.apply_order_batch) == 1
    assert merge_into(spark, table, second.limit(0), silver.apply_order_batch) == 0
    for r, before in untouched.items():
        assert files(str(tmp_path / "orders" / f"key_range={r}")) == before

    got = {r.order_id: r.status for r in table.read(spark).collect()}
    assert got == {5: "Placed", 150: "Shipped", 160: "Placed", 250: "Placed"}
    assert merge_into(spark, table, second, silver.apply_order_batch) == 1
    assert {r.order_id: r.status for r in table.read(spark).collect()} == got
