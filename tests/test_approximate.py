"""Approximate queries stay within their stated error of the exact answers (exact ones from DuckDB)."""

from __future__ import annotations

import pytest

from support import data_dir, duck
from spendlens import jobs


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_store_reach_within_five_percent(spark, tables):
    folder = data_dir(tables)
    exact = {(m, ym): (n, t) for m, ym, n, t in duck(folder).execute(
        "SELECT merchant_id, CAST(par_dt // 100 AS INTEGER), count(DISTINCT customer_id), sum(number_of_transactions) "
        "FROM card_txns GROUP BY 1, 2").fetchall()}
    got = {(r.merchant_id, r.par_ym): (r.reach, r.transactions) for r in jobs.approx_store_reach(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, (n, t) in exact.items():
        reach, trans = got[k]
        assert trans == t
        assert abs(reach - n) <= max(2, 0.05 * n), (k, reach, n)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_tenant_reach_within_two_percent(spark, tables):
    folder = data_dir(tables)
    exact = {(t, ym): (n, a) for t, ym, n, a in duck(folder).execute(
        "SELECT s.merchant_user_id, CAST(f.par_dt // 100 AS INTEGER), count(DISTINCT f.customer_id), sum(f.amount) "
        "FROM card_txns f JOIN merchant_stores s ON f.merchant_id = s.merchantid AND s.is_merchant_user "
        "AND s.country = 'GRC' WHERE f.country = 'GRC' GROUP BY 1, 2").fetchall()}
    got = {(r.merchant_user_id, r.par_ym): (r.reach, r.amount) for r in jobs.approx_tenant_reach(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, (n, a) in exact.items():
        reach, amount = got[k]
        assert amount == a
        assert abs(reach - n) <= max(2, 0.02 * n), (k, reach, n)


def test_spend_quantiles_rank_within_one_percent(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    con.execute("""CREATE TEMP TABLE vals AS
        WITH store_pairs AS (SELECT DISTINCT s.merchantid, c.category, c.hyper_category
                             FROM merchant_stores s LEFT JOIN mcc_categories c ON s.mcc = c.mcc),
        v AS (SELECT f.customer_id, CAST(f.par_dt // 100 AS INTEGER) AS par_ym, p.hyper_category,
                     CAST(sum(f.amount) AS DECIMAL(15,2)) AS monthly_amount
              FROM card_txns f LEFT JOIN store_pairs p ON f.merchant_id = p.merchantid
              GROUP BY f.customer_id, f.par_dt // 100, p.category, p.hyper_category,
                       coalesce(f.country = 'GRC', false), f.ecommerce_ind)
        SELECT par_ym, hyper_category, customer_id, sum(monthly_amount) AS value FROM v GROUP BY ALL""")
    groups = {}
    for ym, hc, value in con.execute("SELECT par_ym, hyper_category, value FROM vals").fetchall():
        groups.setdefault((ym, hc), []).append(value)
    for r in jobs.approx_spend_quantiles(spark, folder).collect():
        values = sorted(v for v in groups[(r.par_ym, r.hyper_category)] if v is not None)
        n = len(groups[(r.par_ym, r.hyper_category)])
        assert r.customers == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            target = q * len(values)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, q)
