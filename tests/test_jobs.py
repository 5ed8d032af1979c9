"""Jobs and operators without expected-result SQL: checked against brute-force
models, exact round trips and the stated error bounds."""

import datetime as dt
import io
import math
import os
import zipfile
from decimal import Decimal
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import graph, ledger, tables
from tessera.plans import airline, warehouse
from tessera.sources import writers
from tessera.sources.excel import read_excel
from tessera.streaming import landing


def ledger_order():
    return [F.asc_nulls_last("ts"), F.asc("event_id")]


def _replay(rows):
    """Sequential model of the guarded ledger (amounts in cents)."""
    out, balance = {}, {}
    for acc, eid, kind, cents in sorted(rows, key=lambda r: (r[0], r[1])):
        b = balance.get(acc, 0)
        ok = True
        if cents is not None and kind == "deposit":
            b += cents
        elif cents is not None and kind == "withdraw":
            if b >= cents:
                b -= cents
            else:
                ok = False
        balance[acc] = b
        out[eid] = (ok, b)
    return out


def _ledger_frame(spark, rows):
    data = [(acc, eid, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=eid), kind,
             None if c is None else Decimal(c) / 100) for acc, eid, kind, c in rows]
    return spark.createDataFrame(data, "account long, event_id long, ts timestamp_ntz, "
                                       "txn_type string, amount decimal(12,2)")


def test_ledger_worked_example(spark):
    rows = [(1, 1, "deposit", 50000), (1, 2, "withdraw", 30000), (1, 3, "withdraw", 30000),
            (1, 4, "withdraw", 20000), (1, 5, "fee", 500), (2, 6, "withdraw", 1)]
    got = {r.event_id: (r.accepted, r.balance) for r in
           ledger.guarded_ledger(_ledger_frame(spark, rows), ledger_order()).collect()}
    assert got == {1: (True, Decimal("500.00")), 2: (True, Decimal("200.00")),
                   3: (False, Decimal("200.00")), 4: (True, Decimal("0.00")),
                   5: (True, Decimal("0.00")), 6: (False, Decimal("0.00"))}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["deposit", "withdraw", "view"]),
                          st.one_of(st.none(), st.integers(-500, 5000))), max_size=60))
def test_ledger_matches_sequential_model(spark, txns):
    rows = [(acc, i, kind, c) for i, (acc, kind, c) in enumerate(txns)]
    expected = _replay(rows)
    if not rows:
        return
    got = {r.event_id: (r.accepted, int(r.balance * 100)) for r in
           ledger.guarded_ledger(_ledger_frame(spark, rows), ledger_order(), num_partitions=3)
           .collect()}
    assert got == expected


def test_client_totals_and_statement(spark):
    rows = [(3, 1, "deposit", 1000), (4, 2, "deposit", 500), (4, 3, "withdraw", 800),
            (7, 4, "deposit", 100)]
    txns = _ledger_frame(spark, rows)
    led = ledger.guarded_ledger(txns, ledger_order())
    client = F.floor(F.col("account") / 3).cast("long")
    totals = {r.client_id: (r.accounts, r.total_balance)
              for r in ledger.client_total_balance(led, client).collect()}
    assert totals == {1: (2, Decimal("15.00")), 2: (1, Decimal("1.00"))}
    first = ledger.first_client_with_accepted(txns, client)
    stmt = [(r.account, r.txn_type) for r in
            ledger.client_statement(txns, ledger_order(), client, first).collect()]
    assert stmt == [(3, "deposit"), (4, "deposit")]


def test_client_without_accepted_rows_is_passed_over(spark):
    rows = [(0, 1, "withdraw", 100), (1, 2, "withdraw", 5), (6, 3, "withdraw", 700), (7, 4, "withdraw", None),
            (9, 5, "deposit", 100)]
    txns, client = _ledger_frame(spark, rows), F.floor(F.col("account") / 3).cast("long")
    led = ledger.guarded_ledger(txns, ledger_order())
    replayed = led.where("accepted").agg(F.min(client)).first()[0]
    assert ledger.first_client_with_accepted(txns, client).first()[0] == replayed == 2


def _xlsx(rows, shared=False):
    """Workbook built by hand: shared or inline strings, numbers, a gap."""
    m = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    r = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    strings = []
    body = []
    for i, row in enumerate(rows):
        cells = []
        for j, v in enumerate(row):
            ref = f"{chr(65 + j)}{i + 1}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif shared:
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
        body.append(f'<row r="{i + 1}">{"".join(cells)}</row>')
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{m}" xmlns:r="{r}"><bookViews><workbookView activeTab="1"/></bookViews><sheets><sheet name="x" sheetId="1" r:id="rId1"/><sheet name="y" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="w"/><Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="w"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{m}"><sheetData><row r="1"><c r="A1"><v>1</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{m}"><sheetData>{"".join(body)}</sheetData></worksheet>',
    }
    if shared:
        sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
        parts["xl/sharedStrings.xml"] = f'<sst xmlns="{m}">{sst}</sst>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for k, v in parts.items():
            z.writestr(k, v)
    return buf.getvalue()


def test_excel_reads_active_sheet_by_position(spark, tmp_out):
    # made-up workbook rows for the test, Cyrillic and a leading-zero card
    rows = [["name", "surname", "city", "age", "card"],
            ["Анна", "Иванова", "Москва", 31, "0012345678901234"],
            ["Bob", None, "Oslo", 40, "5"]]
    for i, shared in enumerate((False, True)):
        with open(os.path.join(tmp_out, f"users_{i}.xlsx"), "wb") as fh:
            fh.write(_xlsx(rows, shared))
    df = read_excel(spark, os.path.join(tmp_out, "users_*.xlsx"), warehouse.WORKBOOK_USERS)
    got = sorted((r.name, r.surname, r.city, r.age, r.card_number) for r in df.collect())
    assert got == [("Bob", None, "Oslo", 40, "5")] * 2 + \
        [("Анна", "Иванова", "Москва", 31, "0012345678901234")] * 2


def test_excel_serial_dates(spark, tmp_out):
    rows = [["delivery"] + ["x"] * 11, ["d1", 7, "[]", "co", 10.5, "c", "p", 45658.5, 45659,
                                        "city", "w", "addr"]]
    with open(os.path.join(tmp_out, "deliveries_1.xlsx"), "wb") as fh:
        fh.write(_xlsx(rows))
    r = read_excel(spark, os.path.join(tmp_out, "deliveries_1.xlsx"),
                   warehouse.WORKBOOK_DELIVERIES).first()
    assert r.start_date == dt.datetime(2025, 1, 1, 12, 0) and r.end_date == dt.datetime(2025, 1, 2)
    assert r.delivery_price == Decimal("10.50")


def test_landing_folder_moves_files_and_restarts_cleanly(spark, tmp_out):
    schema = "user_id string, name string, age int"
    src = spark.createDataFrame([(f"u{i}", f"n{i}", i) for i in range(30)], schema)
    writers.write_csv(src.repartition(3), f"{tmp_out}/in/users")
    args = (spark, f"{tmp_out}/in/users", schema, f"{tmp_out}/raw/users",
            f"{tmp_out}/archive", f"{tmp_out}/ckpt")
    landing.ingest_folder(*args)
    loaded = [*Path(f"{tmp_out}/archive").rglob("*.csv")]
    assert len(loaded) == 3 and not [*Path(f"{tmp_out}/in/users").glob("*.csv")]
    landing.ingest_folder(*args)
    raw = spark.read.parquet(f"{tmp_out}/raw/users")
    assert raw.count() == 30 and raw.select("user_id").distinct().count() == 30
    report = landing.load_report({"users": raw})
    assert report.agg(F.sum("rows")).first()[0] == 30 and report.count() == 3


def test_object_ledger_loads_each_key_once(spark, tmp_out):
    schema = "order_id string, total int"
    writers.write_csv(spark.createDataFrame([("o1", 1), ("o2", 2)], schema).coalesce(1),
                      f"{tmp_out}/bucket/a")
    landing.ingest_new_objects(spark, f"{tmp_out}/bucket", schema, f"{tmp_out}/rows",
                               f"{tmp_out}/ledger")
    writers.write_csv(spark.createDataFrame([("o3", 3)], schema).coalesce(1), f"{tmp_out}/bucket/b")
    second = landing.ingest_new_objects(spark, f"{tmp_out}/bucket", schema, f"{tmp_out}/rows",
                                        f"{tmp_out}/ledger")
    assert second.count() == 1
    third = landing.ingest_new_objects(spark, f"{tmp_out}/bucket", schema, f"{tmp_out}/rows",
                                       f"{tmp_out}/ledger")
    assert third.count() == 0
    got = sorted(r.order_id for r in landing.loaded_rows(spark, f"{tmp_out}/rows",
                                                         f"{tmp_out}/ledger").collect())
    assert got == ["o1", "o2", "o3"]


def test_graph_build_then_flatten_round_trip(spark):
    # made-up bank transaction records for the test
    recs = [("t1", "acc1", "Ann", "debit", Decimal("10.00"), "EUR", "b1", "Bank A", "ok", 1),
            ("t2", "acc1", "Ann B.", "credit", Decimal("5.00"), "EUR", "b1", "Bank A2", "ok", 2),
            ("t3", "acc2", "Cy", "debit", Decimal("7.50"), "USD", "b2", "Bank B", "ok", 3),
            ("t3", "acc2", "Cy", "debit", Decimal("7.50"), "USD", "b2", "Bank B", "ok", 3)]
    df = spark.createDataFrame(recs, "transaction_id string, account_number string, "
                                     "customer_name string, transaction_type string, "
                                     "amount decimal(12,2), currency string, branch_code string, "
                                     "bank_name string, status string, created_at int") \
        .withColumn("transaction_date", F.lit(None).cast("timestamp_ntz"))
    g = graph.build_transaction_graph(df, "created_at")
    flat = {r.transaction_id: (r.customer_name, r.bank_name)
            for r in graph.flatten_transactions(g).collect()}
    # customers and banks keep the first name seen; replayed records add nothing
    assert flat == {"t1": ("Ann", "Bank A"), "t2": ("Ann", "Bank A"), "t3": ("Cy", "Bank B")}
    again = graph.build_transaction_graph(df, "created_at", existing=g)
    assert graph.flatten_transactions(again).count() == 3


def test_approx_aggregates_within_bounds(spark, sf001):
    from tessera.sources.tables import read_table
    tf = read_table(spark, sf001, "ticket_flights")
    exact = {}
    for r in tf.select("flight_id", "amount").collect():
        exact.setdefault(r.flight_id, []).append(r.amount)
    for r in airline.approx_fare_quantiles(spark, sf001).collect():
        vals = sorted(exact[r.flight_id])
        n = len(vals)
        assert r.legs == n
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1
    t = read_table(spark, sf001, "tickets").select("ticket_no", "passenger_id")
    f = read_table(spark, sf001, "flights").select("flight_id", "departure_airport",
                                                   "arrival_airport")
    truth = {(r.departure_airport, r.arrival_airport): r.n for r in
             tf.join(t, "ticket_no").join(f, "flight_id")
             .groupBy("departure_airport", "arrival_airport")
             .agg(F.count_distinct("passenger_id").alias("n")).collect()}
    for r in airline.approx_route_passengers(spark, sf001).collect():
        n = truth[(r.departure_airport, r.arrival_airport)]
        assert r.approx_passengers >= 1 and abs(r.approx_passengers - n) <= 0.05 * n


def test_status_update_job(spark, sf001, tmp_out):
    from tessera.sources.tables import read_table
    flights = read_table(spark, sf001, "flights")
    updates = spark.createDataFrame([(1, "Cancelled", 1), (1, "Delayed", 2), (999999, "X", 3)],
                                    "flight_id long, new_status string, seq long")
    new, counts = airline.apply_status_updates(spark, flights, updates, f"{tmp_out}/flights")
    assert counts == {"applied": 2, "unknown": 1}
    assert {(r.flight_id, r.seq): r.outcome for r in spark.read.parquet(f"{tmp_out}/flights_updates").collect()} == {
        (1, 1): "superseded", (1, 2): "applied", (999999, 3): "unknown"}
    assert new.where("flight_id = 1").first().status == "Delayed"
    assert new.count() == flights.count()


def test_flight_summary_follows_every_change(spark, sf001, tmp_out):
    from tessera.sources.tables import read_table
    flights = read_table(spark, sf001, "flights")
    store = tables.FlightSummaryStore(spark, tmp_out)
    store.load(flights)
    busiest = store.summary().orderBy(F.desc("flight_count")).first()
    store.delete(F.col("departure_airport") == busiest.departure_airport)
    assert store.summary().where(F.col("departure_airport") == busiest.departure_airport).count() == 0
    store.insert(flights.where(F.col("departure_airport") == busiest.departure_airport).limit(1))
    row = store.summary().where(F.col("departure_airport") == busiest.departure_airport).first()
    assert row.flight_count == 1
    store.update(F.col("flight_id") == F.lit(-5), {"status": "Cancelled"})
    assert store.summary().agg(F.sum("flight_count")).first()[0] == store.flights.read().count()


def test_excel_dates_do_not_depend_on_session_zone(spark, tmp_out):
    rows = [["delivery"] + ["x"] * 11, ["d1", 7, "[]", "co", 10.5, "c", "p", 45658.5, 45659,
                                        "city", "w", "addr"]]
    with open(os.path.join(tmp_out, "deliveries_2.xlsx"), "wb") as fh:
        fh.write(_xlsx(rows))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        r = read_excel(spark, os.path.join(tmp_out, "deliveries_2.xlsx"),
                       warehouse.WORKBOOK_DELIVERIES).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert r.start_date == dt.datetime(2025, 1, 1, 12, 0)
