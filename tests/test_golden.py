"""The golden scenario: seed, then a sale, a payment, a stock adjustment, a refund and a delete."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.helpers import messages_df
from tests.scenario import full_rows, seed_rows
from tidemark.operators.state import current_table
from tidemark.plans import marts, reports, views
from tidemark.plans.quality import CRITICAL_CHECKS, check_result

TABLES = ["customers", "sellers", "products", "inventory", "orders", "order_items",
          "stock_movements", "payments", "shipments", "refunds"]


@pytest.fixture(scope="module")
def seeded(spark):
    m = messages_df(spark, seed_rows())
    return m, {t: current_table(m, t) for t in TABLES}


@pytest.fixture(scope="module")
def changed(spark):
    m = messages_df(spark, full_rows())
    return m, {t: current_table(m, t) for t in TABLES}


def test_executive_overview(seeded, changed):
    for (m, s), want in ((seeded, (2, 0, 1, Decimal("79.00"), Decimal("0.00"), 3)),
                         (changed, (3, 1, 1, Decimal("79.00"), Decimal("97.00"), 3))):
        r = marts.mart_executive_overview(s["orders"], s["payments"], s["refunds"], s["sellers"]).first()
        assert tuple(r) == want


def test_seller_performance(seeded, changed):
    def run(s, literal=False):
        f = marts.mart_seller_performance_literal if literal else marts.mart_seller_performance
        rows = f(s["sellers"], s["orders"], s["payments"], s["refunds"]).collect()
        return {r.seller_id: (r.total_orders, r.cancelled_orders, r.gross_revenue, r.refund_amount, r.net_revenue)
                for r in rows}

    z = Decimal("0.00")
    seed = run(seeded[1])
    assert seed["201"] == (1, 0, Decimal("79.00"), z, Decimal("79.00"))
    assert seed["202"] == (1, 0, z, z, z)
    assert seed["203"] == (0, 0, z, z, z)
    after = run(changed[1])
    assert after["201"] == (2, 0, Decimal("79.00"), z, Decimal("79.00"))
    # a refunded cancellation is deducted although it never entered gross
    assert after["202"] == (0, 1, z, Decimal("97.00"), Decimal("-97.00"))
    assert after["203"] == (0, 0, z, z, z)
    # the legacy form counts one phantom order for a seller without orders
    assert run(changed[1], literal=True)["203"] == (1, 0, z, z, z)


def test_payment_monitoring(seeded, changed):
    def run(s):
        return {r.payment_status: (r.payment_count, r.payment_amount)
                for r in marts.mart_payment_monitoring(s["payments"]).collect()}

    assert run(seeded[1]) == {"PENDING": (1, Decimal("97.00")), "SUCCESS": (1, Decimal("79.00"))}
    assert run(changed[1]) == {
        "PENDING": (1, Decimal("79.00")), "REFUNDED": (1, Decimal("97.00")), "SUCCESS": (1, Decimal("79.00"))
    }


def test_stock_alerts(seeded, changed):
    for (m, s), want in ((seeded, (0, 0)), (changed, (1, 0))):
        inv = marts.mart_realtime_inventory(s["inventory"], s["products"], s["sellers"])
        assert tuple(reports.stock_alert_counts(inv).first()) == want
    inv = marts.mart_realtime_inventory(changed[1]["inventory"], changed[1]["products"], changed[1]["sellers"])
    low = [r.product_id for r in inv.where("is_low_stock").collect()]
    assert low == ["303"]


def test_top_products_tie(changed):
    s = changed[1]
    rows = reports.top_products(
        s["order_items"], views.dim_products(s["products"]), views.dim_sellers(s["sellers"])
    ).collect()
    assert [(r.product_name, r.units_sold, r.ordered_amount) for r in rows] == [
        ("Product 301", 2, Decimal("158.00")),
        ("Product 303", 2, Decimal("97.00")),
    ]


def test_shipment_delete_decided_by_offset(changed):
    ship = changed[1]["shipments"]
    assert ship.count() == 2
    assert ship.where("is_deleted = 0").count() == 1
    assert ship.where("shipment_id = '902'").first().is_deleted == 1


def test_quality_checks_pass(changed):
    for c in CRITICAL_CHECKS:
        r = check_result(c, changed[1]).first()
        assert (r.failed_count, r.status) == (0, "PASS"), c.name
