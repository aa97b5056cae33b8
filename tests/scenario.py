"""A small marketplace history: 24 snapshot rows, then 14 changes and a tombstone.

All ids, names, SKUs and emails are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tests.helpers import envelope, message

T0 = 1704067200000  # 2024-01-01T00:00:00Z
KEYS = {
    "customers": "customer_id", "sellers": "seller_id", "products": "product_id", "inventory": "inventory_id",
    "orders": "order_id", "order_items": "order_item_id", "stock_movements": "movement_id",
    "payments": "payment_id", "shipments": "shipment_id", "refunds": "refund_id",
}


def iso(ms):
    return dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"


class Log:
    def __init__(self):
        self.rows = []
        self.offsets = defaultdict(int)
        self.images = {}

    def emit(self, table, op, row, ts_ms, snapshot="false"):
        key = (table, row[KEYS[table]]) if row else None
        before = self.images.get(key) if op in ("u", "d") else None
        after = None if op == "d" else row
        env = envelope(table, op, before=before, after=after, source_ts=ts_ms, snapshot=snapshot)
        off = self.offsets[table]
        self.offsets[table] += 1
        broker = dt.datetime.fromtimestamp(ts_ms / 1000, dt.timezone.utc) + dt.timedelta(milliseconds=50)
        self.rows.append(message(table, off, env, timestamp=broker))
        if op == "d":
            self.images.pop(key, None)
        else:
            self.images[key] = row

    def tombstone(self, table, ts_ms):
        off = self.offsets[table]
        self.offsets[table] += 1
        broker = dt.datetime.fromtimestamp(ts_ms / 1000, dt.timezone.utc) + dt.timedelta(milliseconds=60)
        self.rows.append(message(table, off, None, timestamp=broker))

    def update(self, table, key, ts_ms, **changes):
        row = dict(self.images[(table, key)])
        row.update(changes)
        row_ts = iso(ts_ms)
        if "updated_at" in row:
            row["updated_at"] = row_ts
        self.emit(table, "u", row, ts_ms)


def seed(log: Log, ts=T0):
    t = iso(ts)

    def r(table, **row):
        log.emit(table, "r", row, ts, snapshot="true")

    for c in ("101", "102", "103", "104"):
        r("customers", customer_id=c, email=f"user{c}@example.test", full_name=f"User {c}", status="ACTIVE",
          created_at=t, updated_at=t, deleted_at=None)
    for s in ("201", "202", "203"):
        r("sellers", seller_id=s, seller_name=f"Seller {s}", status="ACTIVE", created_at=t, updated_at=t, deleted_at=None)
    for p, s, price in (("301", "201", "79.00"), ("302", "201", "129.00"), ("303", "202", "48.50"), ("304", "203", "219.00")):
        r("products", product_id=p, seller_id=s, sku=f"SKU-{p}", product_name=f"Product {p}", category="Gear",
          price=price, status="ACTIVE", created_at=t, updated_at=t, deleted_at=None)
    for i, p, on_hand, low in (("401", "301", 40, 8), ("402", "302", 22, 6), ("403", "303", 55, 12), ("404", "304", 14, 4)):
        r("inventory", inventory_id=i, product_id=p, quantity_on_hand=on_hand, reserved_quantity=0,
          low_stock_threshold=low, updated_at=t)
    r("orders", order_id="501", customer_id="101", seller_id="201", order_status="PAID", order_total="79.00",
      currency="USD", created_at=t, updated_at=t, cancelled_at=None, deleted_at=None)
    r("orders", order_id="502", customer_id="102", seller_id="202", order_status="CREATED", order_total="97.00",
      currency="USD", created_at=t, updated_at=t, cancelled_at=None, deleted_at=None)
    r("order_items", order_item_id="601", order_id="501", product_id="301", quantity=1, unit_price="79.00",
      line_total="79.00", created_at=t)
    r("order_items", order_item_id="602", order_id="502", product_id="303", quantity=2, unit_price="48.50",
      line_total="97.00", created_at=t)
    r("stock_movements", movement_id="701", product_id="301", movement_type="SALE", quantity_delta=-1,
      reason="order 501", order_id="501", created_at=t)
    r("stock_movements", movement_id="702", product_id="303", movement_type="SALE", quantity_delta=-2,
      reason="order 502", order_id="502", created_at=t)
    r("payments", payment_id="801", order_id="501", payment_status="SUCCESS", payment_method="CARD", amount="79.00",
      paid_at=t, failed_at=None, created_at=t, updated_at=t)
    r("payments", payment_id="802", order_id="502", payment_status="PENDING", payment_method="WALLET", amount="97.00",
      paid_at=None, failed_at=None, created_at=t, updated_at=t)
    r("shipments", shipment_id="901", order_id="501", shipment_status="SHIPPED", carrier="ACME",
      tracking_number="TRK901", shipped_at=t, delivered_at=None, updated_at=t)


def changes(log: Log, start=T0 + 3600000):
    step = [start]

    def tick():
        step[0] += 1000
        return step[0]

    # sale
    ts = tick()
    t = iso(ts)
    log.emit("orders", "c", dict(order_id="503", customer_id="103", seller_id="201", order_status="CREATED",
                                 order_total="79.00", currency="USD", created_at=t, updated_at=t,
                                 cancelled_at=None, deleted_at=None), ts)
    log.emit("order_items", "c", dict(order_item_id="603", order_id="503", product_id="301", quantity=1,
                                      unit_price="79.00", line_total="79.00", created_at=t), ts)
    log.update("inventory", "401", ts, quantity_on_hand=39)
    log.emit("stock_movements", "c", dict(movement_id="703", product_id="301", movement_type="SALE",
                                          quantity_delta=-1, reason="order 503", order_id="503", created_at=t), ts)
    log.emit("payments", "c", dict(payment_id="803", order_id="503", payment_status="PENDING",
                                   payment_method="CARD", amount="79.00", paid_at=None, failed_at=None,
                                   created_at=t, updated_at=t), ts)
    # payment
    ts = tick()
    log.update("payments", "802", ts, payment_status="SUCCESS", paid_at=iso(ts))
    log.update("orders", "502", ts, order_status="PAID")
    # stock adjustment
    ts = tick()
    log.update("inventory", "403", ts, quantity_on_hand=11)
    log.emit("stock_movements", "c", dict(movement_id="704", product_id="303", movement_type="ADJUSTMENT",
                                          quantity_delta=-44, reason="recount", order_id=None, created_at=iso(ts)), ts)
    # refund of a cancelled order
    ts = tick()
    log.update("orders", "502", ts, order_status="CANCELLED", cancelled_at=iso(ts))
    log.update("payments", "802", ts, payment_status="REFUNDED")
    log.emit("refunds", "c", dict(refund_id="1001", payment_id="802", order_id="502", refund_status="COMPLETED",
                                  refund_amount="97.00", reason="cancelled", refunded_at=iso(ts), created_at=iso(ts),
                                  updated_at=iso(ts)), ts)
    # create and physically delete a shipment in the same millisecond
    ts = tick()
    log.emit("shipments", "c", dict(shipment_id="902", order_id="503", shipment_status="PENDING", carrier=None,
                                    tracking_number=None, shipped_at=None, delivered_at=None, updated_at=iso(ts)), ts)
    log.emit("shipments", "d", dict(shipment_id="902"), ts)
    log.tombstone("shipments", ts)


def seed_rows():
    log = Log()
    seed(log)
    return log.rows


def full_rows():
    log = Log()
    seed(log)
    changes(log)
    return log.rows
