"""Linking and erasing customers, and sharing waiting orders among couriers."""

from __future__ import annotations

import random
from collections import Counter

from larder.operators import dispatch
from larder.operators.customers import linked_customers
from larder.plans import customers, planning
from larder.sources.tables import read_table, table_path


def test_a_long_chain_is_one_group(spark):
    # Made-up numbers: neighbours in the chain share a phone or an address in turn.
    ids = list(range(60))
    random.Random(4).shuffle(ids)
    chain = [(i, f"+7 {100 + k // 2}", 500 + (k + 1) // 2) for k, i in enumerate(ids)]
    rows = [*chain, (100, "none", None), (101, "", None), (102, "8 9", 900), (103, "8-9", None)]
    got = {r.id: (r.groupid, r.members) for r in linked_customers(spark.createDataFrame(rows, "id bigint, phone string, addressid bigint")).collect()}
    assert got == {i: (0, 60) for i in ids} | {100: (100, 1), 101: (101, 1), 102: (102, 2), 103: (102, 2)}


def test_erasing_twice_changes_nothing(spark, odd_dir, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    report = customers.erase_inactive_customers(spark, odd_dir, out_dir=first).collect()
    customers.erase_inactive_customers(spark, first, out_dir=second)
    assert all(0 < r.erased < r.rows for r in report)
    for r in report:
        a, b = read_table(spark, first, r.table), read_table(spark, second, r.table)
        assert a.count() == r.rows and a.exceptAll(b).count() == b.exceptAll(a).count() == 0
        assert read_table(spark, odd_dir, r.table).exceptAll(a).count() <= r.erased
    assert read_table(spark, first, "buyer").where("firstname = 'x' AND phone <> concat('x', id)").count() == 0


def _check_evenness(queue, staff, assigned) -> None:
    """Every order has a courier of its city if there is one, and no one who got an order is over one above the others."""
    loads = Counter(c for _, status, c in queue if status in (1, 2)) + Counter(r.courierid for r in assigned if r.courierid is not None)
    for r in assigned:
        of_city = [c for c, city in staff if city == r.cityid]
        assert r.courierid in of_city if of_city else r.courierid is None
        assert not of_city or loads[r.courierid] <= min(loads[c] for c in of_city) + 1


def test_work_is_shared_evenly(spark):
    rng = random.Random(8)
    staff = [(c, c % 4) for c in range(18)]
    queue = [(o, rng.choice([1, 1, 2, 3]), rng.choice([None, None, *[c for c, _ in staff[:9]]])) for o in range(600)]
    cities = {o: rng.choice([0, 0, 0, 1, 2, 3, 7]) for o in range(590)}  # city 7 has no courier; the last orders no address
    frame = spark.createDataFrame
    assigned = dispatch.dispatch(frame(queue, "orderid bigint, orderstatus int, courierid bigint"),
                                 frame([(o, o) for o in range(600)], "id bigint, addressid bigint"),
                                 frame(list(cities.items()), "id bigint, cityid bigint"),
                                 frame(staff, "id bigint, cityid bigint")).collect()
    assert {r.orderid: r.cityid for r in assigned} == {o: cities.get(o) for o, s, c in queue if s == 1 and c is None}
    _check_evenness(queue, staff, assigned)


def test_second_dispatch_assigns_nothing(spark, odd_dir, tmp_path):
    out = str(tmp_path / "out")
    first = planning.dispatch_waiting_orders(spark, odd_dir, out).collect()
    before, after = read_table(spark, odd_dir, "order_queue"), spark.read.parquet(table_path(out, "order_queue"))
    changed = sum(r.courierid is not None for r in first)
    assert changed > 0 and after.count() == before.count() and before.exceptAll(after).count() == changed
    queue = [(r.orderid, r.orderstatus, r.courierid) for r in before.collect()]
    _check_evenness(queue, [(r.id, r.cityid) for r in read_table(spark, odd_dir, "courier").collect()], first)
    again = dispatch.dispatch(after, *[read_table(spark, odd_dir, t).dropDuplicates(["id"]) for t in ("food_order", "address", "courier")])
    assert again.where("courierid IS NOT NULL").count() == 0
