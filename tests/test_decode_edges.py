"""One record per decoding rule.  All records are made up for the tests."""

from __future__ import annotations

import json

from tests.helpers import envelope, message, messages_df
from tidemark.operators.state import current_table

PAY = {"payment_id": "p1", "order_id": "o1", "payment_status": "PENDING", "payment_method": "CARD", "amount": "79.00",
       "paid_at": None, "failed_at": None, "created_at": "2024-01-01T00:00:00.000000Z",
       "updated_at": "2024-01-01T00:00:00.000000Z"}


def test_delete_then_late_update_stays_deleted(spark):
    v1 = envelope("payments", "c", after=PAY, source_ts=100)
    v_del = envelope("payments", "d", before=dict(PAY, payment_status="FAILED"), source_ts=300)
    late = envelope("payments", "u", before=PAY, after=dict(PAY, payment_status="SUCCESS"), source_ts=200)
    m = messages_df(spark, [message("payments", 0, v1), message("payments", 1, v_del), message("payments", 2, late)])
    r = current_table(m, "payments").first()
    assert (r.is_deleted, r.payment_status) == (1, "FAILED")
    again = envelope("payments", "c", after=dict(PAY, payment_status="PENDING"), source_ts=400)
    m2 = m.unionByName(messages_df(spark, [message("payments", 3, again)]))
    assert current_table(m2, "payments").first().is_deleted == 0
