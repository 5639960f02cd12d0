"""Market-basket rules, on the given tables and with a buyer of everything."""

import os

import pytest

from tablelab.plans.purchases import PURCHASE_PRODUCT_RULES_SQL, purchase_product_rules

from .conftest import data_root
from .oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_match_sql(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(purchase_product_rules(spark, data_dir), duck(data_dir), PURCHASE_PRODUCT_RULES_SQL)


def test_a_buyer_of_everything_pairs_no_rare_products(spark, tmp_path):
    """Made-up purchases: one user buys 5,000 products, most of which nobody else buys."""
    lines = [f"all,p{i},1" for i in range(5000)] * 2
    lines += [f"u{i},p{p},1" for i in range(399) for p in (i % 4, i % 2 + 2)]
    spark.createDataFrame([("f", line) for line in lines], "file_name string, line string").write.parquet(
        str(tmp_path / "purchase_log.parquet")
    )
    got = purchase_product_rules(spark, str(tmp_path))
    rules = {(r.product, r.other_product): r for r in got.collect()}
    bought = {}
    for line in lines:
        user, product, _ = line.split(",")
        bought.setdefault(product, set()).add(user)
    common = [p for p in bought if len(bought[p]) >= 4]
    want = {(a, b): len(bought[a] & bought[b]) for a in common for b in common if a != b}
    want = {pair: both for pair, both in want.items() if both * 100 >= 400}
    assert {pair: r.users_both for pair, r in rules.items()} == want
    for (a, b), r in rules.items():
        assert r.support == pytest.approx(r.users_both / 400)
        assert r.confidence == pytest.approx(r.users_both / len(bought[a]))
        assert r.lift == pytest.approx(r.confidence * 400 / len(bought[b]))
        assert rules[b, a].lift == pytest.approx(r.lift)
