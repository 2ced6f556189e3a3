"""Streams over a landing folder, stopped and restarted between deliveries."""

from __future__ import annotations

import datetime as dt

from millrate.streaming import jobs as streams

# Delivered files made up for the test.
LINES = {
    "2014.csv": ["p,L,7,c,z,k,n,1,2014,1.5", "p,L,7,c,z,k,n,1,2013,2", "", ",L,8,c,z,k,n,1,2014,"],
    "2015.csv": ["p,L,7,c,z,k,n,1,2015,400000", "p,L,,c,z,k,n,1,2015,3", "PID,LEGAL_TYPE,FOLIO,a,b,c,d,e,f,TAX_PAID"],
    "notes.csv": ["p,L,9,c,z,k,n,1,2001,1"],
}


def _land(spark, landing, names):
    rows = []
    for name in names:
        at = dt.datetime(2016, 1, 1)
        rows += [(name, i * 50, line, at) for i, line in enumerate(LINES[name])]
    df = spark.createDataFrame(rows, "file_name string, byte_offset long, line string, received_at timestamp")
    df.coalesce(1).write.mode("append").parquet(landing)


def _run_twice(spark, scratch, start):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/target", f"{scratch}/ckpt"
    for names in (["2014.csv"], ["2015.csv", "notes.csv"]):
        _land(spark, landing, names)
        q = start(landing, target, ckpt)
        q.awaitTermination()
        assert q.exception() is None
    return landing, target, ckpt


def test_ingest_each_line_once_across_restarts_and_redelivery(spark, scratch):
    def start(landing, target, ckpt):
        return streams.start_ingest(spark, landing, target, ckpt, files_per_batch=1)

    landing, target, ckpt = _run_twice(spark, scratch, start)
    _land(spark, landing, ["2014.csv"])
    start(landing, target, ckpt).awaitTermination()
    rows = streams.ingested(spark, target).collect()
    keys = sorted((r.file_name, r.byte_offset) for r in rows)
    assert keys == [("2014.csv", 0), ("2014.csv", 50), ("2014.csv", 150), ("2015.csv", 0), ("2015.csv", 50), ("2015.csv", 100), ("notes.csv", 0)]


def test_running_totals_and_counts(spark, scratch):
    _, target, _ = _run_twice(spark, f"{scratch}/t", lambda l, t, c: streams.start_total_by_folio(spark, l, t, c, files_per_batch=1))
    totals = {r.folio: r.total_tax_paid for r in streams.current_totals(spark, target).collect()}
    assert totals == {"7": 400003.5, "8": None, None: 3.0, "FOLIO": None, "9": 1.0}
    _, target, _ = _run_twice(spark, f"{scratch}/c", lambda l, t, c: streams.start_file_counts(spark, l, t, c))
    counts = {r.file_name: (r.pid_count, r.row_count) for r in streams.current_file_counts(spark, target).collect()}
    assert counts == {"2014.csv": (2, 3), "2015.csv": (3, 3), "notes.csv": (1, 1)}


def test_statement_stream(spark, scratch):
    address = spark.createDataFrame([("7", "ELM", "V1"), ("7", "ELM", "V1"), ("8", "OAK", None), ("5", "NONE", "V9"), (None, "X", "V0")], "folio string, street_name string, postal_code string")
    buckets = streams.bucket_addresses(address, f"{scratch}/addresses", rows_per_bucket=2)
    assert buckets == 2
    _, target, _ = _run_twice(
        spark, f"{scratch}/s", lambda l, t, c: streams.start_statement(spark, l, f"{scratch}/addresses", t, c, files_per_batch=1, buckets=buckets)
    )
    rows = sorted((tuple(r) for r in streams.current_statement(spark, target).collect()), key=str)
    assert rows == sorted([("7", "ELM", "V1", 400003.5), ("7", "ELM", "V1", 400003.5), ("8", "OAK", None, None)], key=str)


def test_alerts_and_late_flags_once(spark, scratch):
    _, target, _ = _run_twice(spark, f"{scratch}/a", lambda l, t, c: streams.start_high_tax_alerts(spark, l, t, c))
    alerts = [(r.file_name, r.byte_offset, r.tax_paid) for r in streams.appended(spark, target).collect()]
    assert alerts == [("2015.csv", 0, 400000.0)]
    _, target, _ = _run_twice(spark, f"{scratch}/l", lambda l, t, c: streams.start_late_rows(spark, l, t, c))
    late = [(r.file_name, r.byte_offset, r.tax_assessment_year, r.file_year) for r in streams.appended(spark, target).collect()]
    assert late == [("2014.csv", 50, 2013, 2014)]


def test_compaction_keeps_the_current_state(spark, scratch):
    def start(landing, target, ckpt):
        return streams.start_total_by_folio(spark, landing, target, ckpt, files_per_batch=1)

    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/target", f"{scratch}/ckpt"
    _land(spark, landing, ["2014.csv"])
    start(landing, target, ckpt).awaitTermination()
    before = {r.folio: r.total_tax_paid for r in streams.current_totals(spark, target).collect()}
    upto = streams.compact_totals(spark, target)
    assert {r.folio: r.total_tax_paid for r in streams.current_totals(spark, target).collect()} == before
    _land(spark, landing, ["2015.csv", "notes.csv"])
    start(landing, target, ckpt).awaitTermination()
    after = {r.folio: r.total_tax_paid for r in streams.current_totals(spark, target).collect()}
    assert after == {"7": 400003.5, "8": None, None: 3.0, "FOLIO": None, "9": 1.0}
    assert upto >= 0


def test_ingest_keeps_numeric_looking_file_names_as_text(spark, scratch):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/target", f"{scratch}/ckpt"
    rows = [("2014", 0, "p,L,7,c,z,k,n,1,2014,1.5", dt.datetime(2016, 1, 1))]
    spark.createDataFrame(rows, "file_name string, byte_offset long, line string, received_at timestamp").write.parquet(landing)
    streams.start_ingest(spark, landing, target, ckpt).awaitTermination()
    spark.createDataFrame(rows, "file_name string, byte_offset long, line string, received_at timestamp").write.mode("append").parquet(landing)
    streams.start_ingest(spark, landing, target, ckpt).awaitTermination()
    got = streams.ingested(spark, target)
    assert dict(got.dtypes)["file_name"] == "string"
    assert [(r.file_name, r.byte_offset) for r in got.collect()] == [("2014", 0)]


def test_running_job_on_a_processing_time_trigger(spark, scratch):
    landing, target, ckpt = f"{scratch}/landing", f"{scratch}/target", f"{scratch}/ckpt"
    _land(spark, landing, ["2014.csv"])
    q = streams.start_file_counts(spark, landing, target, ckpt, available_now=False, interval="1 second")
    try:
        q.processAllAvailable()
        _land(spark, landing, ["2015.csv"])
        q.processAllAvailable()
    finally:
        q.stop()
    counts = {r.file_name: (r.pid_count, r.row_count) for r in streams.current_file_counts(spark, target).collect()}
    assert counts == {"2014.csv": (2, 3), "2015.csv": (3, 3)}
