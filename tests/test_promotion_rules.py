"""Breaches of promotion rules, by hand and against a plain search."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from larder.operators.promotion_rules import promocode_rule_breaches, read_rules
from larder.plans import reports
from larder.sources.tables import read_table


@pytest.mark.parametrize("text,want", [
    ('{"minTotal": 1000, "minTotal": 1500.5}', {"minTotal": Decimal("1500.5")}),
    ('{"minTotal": "1000", "perCustomer": true, "firstOrderOnly": 1, "hours": {"from": 1}, "cities": 5}', {}),
    ('{"firstOrderOnly": true, "meals": [1, 2.0, 2.5, "3", true], "hours": {"from": 9, "to": 12}}',
     {"firstOrderOnly": True, "meals": [1, 2], "from": 9, "to": 12}),
    ('{"minTotal": 1e400, "cities": []}', {"minTotal": Decimal(10) ** 17, "cities": []}),
    ("{'minTotal': 5}", {}), ("[1]", {}), ("null", {}), (None, {})])
def test_rules_of_a_text(text, want):
    got = read_rules(text)
    assert {k: v for k, v in got.items() if v not in (None, False)} == want


def _plain_search(spark, base) -> Counter:
    rows = {t: read_table(spark, base, t).collect() for t in ("applied_promocode", "food_order", "promocode", "address", "basket")}
    orders = {o.id: o for o in rows["food_order"]}
    city = {a.id: a.cityid for a in rows["address"]}
    meals, of_customer, of_promotion = defaultdict(set), defaultdict(list), defaultdict(list)
    for line in rows["basket"]:
        meals[line.orderid].add(line.mealid)
    for o in orders.values():
        of_customer[o.customerid].append((o.createdat, o.id))
    rules = {}
    for p in rows["promocode"]:
        try:
            rules[p.id] = json.loads(p.rules or "{}") or {}
        except ValueError:
            rules[p.id] = {}
    pairs = {(a.orderid, a.promocodeid) for a in rows["applied_promocode"] if a.orderid in orders and a.promocodeid in rules}
    for order, promotion in pairs:
        of_promotion[orders[order].customerid, promotion].append((orders[order].createdat, order))
    out = Counter()
    for order, promotion in pairs:
        o, r = orders[order], rules[promotion]
        now, hours = (o.createdat, o.id), r.get("hours")
        broken = {
            "minTotal": "minTotal" in r and o.totalprice is not None and o.totalprice < r["minTotal"],
            "firstOrderOnly": r.get("firstOrderOnly") is True and min(of_customer[o.customerid]) < now,
            "perCustomer": "perCustomer" in r and sum(x < now for x in of_promotion[o.customerid, promotion]) >= r["perCustomer"],
            "cities": "cities" in r and o.addressid in city and city[o.addressid] not in r["cities"],
            "meals": "meals" in r and not meals[order] & set(r["meals"]),
            "weekdays": "weekdays" in r and o.createdat.isoweekday() not in r["weekdays"],
            "hours": hours is not None and not hours["from"] <= o.createdat.hour < hours["to"]}
        out.update((order, promotion, rule) for rule, is_broken in broken.items() if is_broken)
    return out


def test_breaches_match_a_plain_search(spark, odd_dir):
    got = Counter(map(tuple, reports.promocode_rule_breaches(spark, odd_dir).collect()))
    assert got == _plain_search(spark, odd_dir) and len({rule for _, _, rule in got}) >= 6


def test_a_promotion_for_one_order_per_customer(spark):
    frame = spark.createDataFrame
    order = frame([(i, 1, None, dt.datetime(2023, 1, 9 - i), None) for i in (1, 2, 3, 4)] + [(5, 2, None, dt.datetime(2023, 1, 1), None)],
                  "id bigint, customerid bigint, addressid bigint, createdat timestamp_ntz, totalprice decimal(18,2)")
    applied = frame([(1, 7), (1, 7), (3, 7), (4, 8), (5, 7), (2, 99), (77, 7)], "orderid bigint, promocodeid bigint")
    promocode = frame([(7, '{"perCustomer": 1, "minTotal": 5, "cities": [1]}'), (8, '{"perCustomer": 1}')], "id bigint, rules string")
    address, basket = frame([], "id bigint, cityid bigint"), frame([], "orderid bigint, mealid bigint")
    # Order 3 came before order 1, and order 4, the earliest, had another promotion.
    assert [tuple(r) for r in promocode_rule_breaches(applied, order, promocode, address, basket).collect()] == [(1, 7, "perCustomer")]
