"""Customer analysis, product associations, the totals cube and discounts."""

from __future__ import annotations

import datetime as dt

import pytest
from vitrine.operators import metrics
from vitrine.plans.sales import dashboard_rows


SALES = "cliente string, loja string, produto string, data_venda timestamp_ntz, preco_unitario double, quantidade long"


def test_usual_price_is_the_higher_of_equally_frequent_ones(spark):
    # Made-up prices, one without a quantity.
    rows = [("a", "L", "p", None, price, q) for price, q in [(5.0, 1), (5.0, 2), (7.0, 1), (7.0, 1), (4.0, None), (9.0, 1), (None, 1)]]
    got = metrics.product_discounts(spark.createDataFrame([*rows, ("a", "L", "z", None, None, 1)], SALES)).orderBy("produto").collect()
    assert [tuple(r) for r in got] == [("p", 7.0, 6, 3, 1, 6.0), ("z", None, 0, 0, 0, 0.0)]
