"""Stays, delays and peaks from handmade status logs, and exact ranks against sorted lists."""

from __future__ import annotations

import datetime as dt
import random

from larder.operators import status_history as op
from larder.operators.ranks import values_at_ranks
from larder.streaming import statuses


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def log_frame(spark, rows):
    return spark.createDataFrame([(o, s, at(t)) for o, s, t in rows], statuses.STATUS_LOG_SCHEMA)


def test_repeated_status_does_not_end_a_stay(spark):
    log = log_frame(spark, [
        (1, 2, "2023-03-26 03:10:00"), (1, 1, "2023-03-26 02:00:00"), (1, 1, "2023-03-26 02:00:00"),
        (1, 1, "2023-03-26 02:30:00"), (1, 1, "2023-03-26 04:10:00"), (1, 3, "2023-03-26 04:10:30"),
        (2, 1, "2023-03-31 23:59:00"), (2, 4, "2023-04-01 00:01:00")])
    got = {(r.status, r.month): (r.label, r.stays, r.mean_minutes, r.median_minutes) for r in op.status_durations(log).collect()}
    # Order 1 prepares for 70 minutes, is on the road for 60, prepares again for half a minute; order 2 prepares for 2.
    march = dt.date(2023, 3, 1)
    assert got == {(1, march): ("preparing", 3, 72.5 / 3, 2.0), (2, march): ("delivering", 1, 60.0, 60.0)}


def test_ranks_match_a_sorted_list(spark):
    rng = random.Random(5)
    groups = {"wide": [rng.randrange(-10**12, 10**12) for _ in range(999)], "one": [7],
              "ties": [rng.choice([1, 2, 2**40]) for _ in range(500)], "near": [rng.randrange(100) for _ in range(700)]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v bigint")
    ranks = {"first": lambda n: n * 0 + 1, "p90": lambda n: (n * 9 + 9) / 10, "last": lambda n: n}
    got = {r.g: (r.first, r.p90, r.last) for r in values_at_ranks(df, ["g"], "v", ranks).collect()}
    assert got == {g: (min(v), sorted(v)[(len(v) * 9 + 9) // 10 - 1], max(v)) for g, v in groups.items()}


def test_punctuality_of_ten_orders(spark):
    log = log_frame(spark, [(i, 3, f"2023-05-01 12:{i:02}:00") for i in range(10)] + [(0, 3, "2023-05-01 18:00:00")])
    queue = spark.createDataFrame([(i, at("2023-05-01 12:04:00")) for i in range(11)], "orderid bigint, estimatedtime timestamp_ntz")
    order = spark.createDataFrame([(i, 1) for i in range(11)], "id bigint, addressid bigint")
    address = spark.createDataFrame([(1, 77)], "id bigint, cityid bigint")
    rows = op.delivery_punctuality(op.delivery_delays(log, queue, order, address)).collect()
    # Delays run from -4 to 5 minutes; nine of ten orders come within 4.
    assert [tuple(r) for r in rows] == [(77, dt.date(2023, 5, 1), 10, 5, 0.5, 4.0)]


def test_peak_of_a_day_and_across_midnight(spark):
    log = log_frame(spark, [
        (1, 2, "2023-05-01 12:00:00"), (1, 3, "2023-05-01 13:00:00"),
        (2, 2, "2023-05-01 13:00:00"), (2, 3, "2023-05-01 14:00:00"),  # leaves when order 1 arrives
        (3, 2, "2023-05-01 23:30:00"), (3, 3, "2023-05-02 00:30:00"),
        (4, 2, "2023-05-01 23:40:00"), (4, 3, "2023-05-02 00:00:00"),  # arrives at midnight: not on the road that day
        (5, 2, "2023-05-03 10:00:00")])  # still on the road: no ended stay
    order = spark.createDataFrame([(i, 1) for i in range(6)], "id bigint, addressid bigint")
    address = spark.createDataFrame([(1, 77)], "id bigint, cityid bigint")
    got = {r.day: (r.peak, r.peak_at) for r in op.peak_deliveries(log, order, address).collect()}
    assert got == {dt.date(2023, 5, 1): (2, at("2023-05-01 23:40:00")), dt.date(2023, 5, 2): (1, at("2023-05-02 00:00:00"))}


def test_status_stream_in_any_order_with_a_restart(spark, tmp_path):
    rows = [(o, (o + k) % 5, f"2023-01-0{k + 1} 10:00:00") for o in range(40) for k in range(6)]
    rows += [(1, 9, "2023-01-06 10:00:00"), *rows[:50]]  # an equal time with a greater status, and repeated rows
    random.Random(3).shuffle(rows)
    want = {}
    for o, s, t in rows:
        want[o] = max(want.get(o, (dt.datetime.min, 0)), (at(t), s))
    source, target, checkpoint = (str(tmp_path / d) for d in ("log", "target", "checkpoint"))

    def arrive(part):
        log_frame(spark, part).coalesce(2).write.mode("append").parquet(source)
        statuses.run_to_end(statuses.start_status_updates(spark, source, target, checkpoint, max_files_per_trigger=1))
        return {r.orderid: (r.changedat, r.status) for r in statuses.current_statuses(spark, target).collect()}

    arrive(rows[:100])
    assert arrive(rows[100:]) == want  # the second call starts the stream again where the first stopped
    late = arrive([(2, 3, "2020-01-01 00:00:00"), (3, 4, "2024-01-01 00:00:00")])
    assert late == want | {3: (at("2024-01-01 00:00:00"), 4)}
