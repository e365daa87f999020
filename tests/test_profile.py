"""Load diagnosis: approximate quartiles within their rank bound, and the column profile."""

from __future__ import annotations

import bisect

import numpy as np
import pytest

from tests.conftest import data_dir
from vitrine.operators import profile
from vitrine.plans.sales import treated_sales
from vitrine.schema import DESCRIBED_MEASURES
from vitrine.sources.tables import read_raw_sales


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quartiles_are_values_within_one_percent_of_rank(spark, data_root, folder):
    treated = treated_sales(spark, data_dir(data_root, folder))
    got = {r["medida"]: r for r in profile.describe_approx(treated).collect()}
    exact = {r["medida"]: r for r in profile.describe_exact(treated).collect()}
    for measure in DESCRIBED_MEASURES:
        values = np.sort(np.array([r[0] for r in treated.select(measure).collect() if r[0] is not None]))
        n = len(values)
        assert got[measure]["count"] == n
        assert (got[measure]["min"], got[measure]["max"]) == (values[0], values[-1])
        assert got[measure]["mean"] == pytest.approx(exact[measure]["mean"], rel=1e-9)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            q = got[measure][name]
            low, high = bisect.bisect_left(values, q), bisect.bisect_right(values, q)
            assert q in values
            assert low - 0.01 * n <= p * n <= high + 0.01 * n


def test_column_profile_counts_nan_as_a_value(spark, data_root):
    raw = read_raw_sales(spark, data_dir(data_root, "sf0.01"))
    rows = {r["coluna"]: r for r in profile.column_profile(raw).collect()}
    assert [rows[c]["posicao"] for c in raw.columns] == list(range(1, 15))
    assert rows["carregado_em"]["tipo"] == "timestamp_ntz" and rows["venda_id"]["tipo"] == "bigint"
    nan_or_value = raw.where("preco_unitario IS NOT NULL").count()
    assert rows["preco_unitario"]["nao_nulos"] == nan_or_value
