"""Latest-state resolution is invariant to duplicates, order, batching and compaction."""

from __future__ import annotations

import random

from tests.helpers import normalize
from tests.helpers import messages_df
from tests.scenario import full_rows
from tidemark.operators.state import current_table


def test_duplicates_and_shuffles_change_nothing(spark):
    rows = full_rows()
    base = {t: normalize(current_table(messages_df(spark, rows), t).collect()) for t in ("payments", "inventory", "orders")}
    rng = random.Random(7)
    noisy = rows + rng.sample(rows, 15)
    rng.shuffle(noisy)
    m = messages_df(spark, noisy).repartition(5)
    for t, want in base.items():
        assert normalize(current_table(m, t).collect()) == want
