"""Streams of deliveries and counter slips, stopped and restarted; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from millrate.streaming import deliveries, takings

UTC = dt.timezone.utc


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_only_the_latest_complete_delivery_counts(spark, scratch):
    landing, register, target, checkpoint = (f"{scratch}/{n}" for n in ("landing", "register", "target", "checkpoint"))
    day = lambda n: dt.datetime(2016, 1, n, tzinfo=UTC)
    rows = [
        (1, "a.csv", day(1), 3), (2, "b.csv", day(2), 1), (3, "a.csv", day(3), 2), (4, "a.csv", day(4), 5),
        (5, "b.csv", day(5), 0), (6, "c.csv", day(6), 1), (7, "a.csv", day(7), 2),
    ]
    spark.createDataFrame(rows, "delivery_id long, file_name string, delivered_at timestamp, line_count long").write.parquet(register)
    line = lambda folio, amount: f"p,L,{folio},c,z,k,n,1,2014,{amount}"

    def land(lines):
        spark.createDataFrame([(d, i, x) for i, (d, x) in enumerate(lines)], deliveries.DELIVERY_LINES).coalesce(1).write.mode("append").parquet(landing)
        _finish(deliveries.start_supplement_totals(spark, landing, register, target, checkpoint))
        return {r[0]: tuple(r)[1:] for r in deliveries.supplement_totals(spark, target).collect()}

    first = [(1, line("x", 0.1)), (1, line("y", 0.2))]
    assert land(first) == {}  # cut short so far
    assert land([(1, "\r"), (2, line("z", 9))]) == {"x": (0.1, 1), "y": (0.2, 1)}  # b.csv is withdrawn later
    assert land([(3, line("x", 0.3)), (3, line("", "abc")), (4, line("x", 7))]) == {"x": (0.3, 1), None: (None, 1)}
    assert land([(7, line("x", 0.3)), (7, line("", "abc")), (6, line("x", 1)), (99, line("q", 1))]) == {"x": (1.3, 2), None: (None, 1)}
    assert land([]) == {"x": (1.3, 2), None: (None, 1)}
    report = {tuple(r) for r in deliveries.incomplete_deliveries(spark, register, target).collect()}
    assert report == {(4, "a.csv", 5, 1), (99, None, None, 1)}


def test_hours_close_once_and_late_slips_are_set_aside(spark, scratch):
    landing, target, checkpoint = (f"{scratch}/{n}" for n in ("landing", "target", "checkpoint"))
    at = lambda day, hour, minute=0, second=0: dt.datetime(2016, 7, day, hour, minute, second, tzinfo=UTC)

    def land(rows):
        spark.createDataFrame(rows, takings.SLIPS).coalesce(1).write.mode("append").parquet(landing)
        _finish(takings.start_counter_takings(spark, landing, target, checkpoint))
        return sorted((r[0] or "", r[1].astimezone(UTC).hour, *tuple(r)[2:]) for r in takings.closed_takings(spark, target).collect())

    assert land([(1, "A", 1.1, at(1, 9, 5), at(1, 10)), (2, "A", 2.2, at(1, 9, 59, 59), at(1, 10)), (3, None, None, at(1, 9), at(2, 1))]) == []
    # The last moment of the nine o'clock hour: still in time, and others may follow.
    assert land([(4, "A", None, at(1, 9), at(3, 10)), (5, "A", 5.0, at(1, 8), at(3, 10))]) == []
    assert land([(6, "A", 4.0, at(1, 9), at(3, 10)), (7, "A", 8.0, at(1, 9), at(3, 10, 0, 1)), (8, "B", 1.0, at(3, 9), at(3, 11))]) == [
        ("", 9, 1, None), ("A", 9, 4, 7.3)
    ]
    takings.close_remaining_hours(spark, target)
    closed = [("", 9, 1, None), ("A", 9, 4, 7.3), ("B", 9, 1, 1.0)]
    got = sorted((r[0] or "", r[1].hour, *tuple(r)[2:]) for r in takings.closed_takings(spark, target).collect())
    assert [g[2:] for g in got] == [c[2:] for c in closed]
    assert sorted(r["slip_id"] for r in takings.late_slips(spark, target).collect()) == [5, 7]
