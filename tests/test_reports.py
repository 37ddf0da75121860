"""Reports that must obey laws, and documents judged row by row. The documents and marks here are made up."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paytide import Payroll, jobs
from paytide.operators import audit
from paytide.operators.analytics import attendance_anomalies, repeated_marks
from paytide.operators.arrears import shift_punctuality
from paytide.operators.days import rejected_rows
from paytide.sources.received import document_receipts, type_catalog_load
from paytide.sources.tables import INTAKE_SCHEMAS, SCHEMAS, read_table
from tests.conftest import data_dir

WHEN = dt.datetime(2024, 1, 5, 12)


@pytest.fixture(scope="module")
def payroll(spark):
    return Payroll.from_path(spark, data_dir("sf0.001"))


def test_deduction_changes_add_up_to_active_ones(payroll):
    changes = payroll.deduction_changes_by_close().collect()
    validity = payroll.deduction_validity().collect()
    assert changes and len({(r.close_date, r.doc, r.deduction_type_id, r.change) for r in changes}) == len(changes)
    for close in [r.close_date for r in payroll.closes.collect()]:
        active = sum(v.assoc_date <= close and (v.dissoc_date is None or v.dissoc_date > close) for v in validity)
        assert active == sum((r.change == "started") - (r.change == "ended") for r in changes if r.close_date <= close)


def test_history_tells_the_whole_story(payroll):
    events = defaultdict(list)
    for r in payroll.employee_history().collect():
        events[r.doc].append(r)
    state, validity = {r.doc: r for r in payroll.employee_state().collect()}, payroll.deduction_validity().collect()
    assert set(events) == set(state)
    for doc, own in events.items():
        own.sort(key=lambda r: r.event_no)
        assert [r.event_no for r in own] == list(range(1, len(own) + 1)) and own[0].event == "hire"
        assert [r.event_date for r in own] == sorted(r.event_date for r in own)
        assert [r.event_date for r in own if r.event == "removal"] == [d for d in [state[doc].removed_on] if d]
        assert sorted(r.event_date for r in own if r.event == "attach") == sorted(v.assoc_date for v in validity if v.doc == doc)
        assert sorted(r.event_date for r in own if r.event == "detach") == sorted(v.dissoc_date for v in validity if v.doc == doc and v.dissoc_date)


def test_ledger_balances(spark, payroll):
    ledger = payroll.movement_ledger(read_table(spark, data_dir("sf0.001"), "movement_types")).collect()
    gross = {(r.doc, r.week_start): r.gross for r in payroll.weekly_payroll().collect()}
    credits, balance = defaultdict(Decimal), defaultdict(Decimal)
    for r in sorted(ledger, key=lambda r: (r.doc, r.week_start, r.line_no)):
        refused = r.action == "D" and r.amount > balance[r.doc]
        balance[r.doc] += 0 if refused else r.amount if r.action == "C" else -r.amount
        assert (r.balance, r.result_code) == (balance[r.doc], 50011 if refused else 0)
        credits[r.doc, r.week_start] += r.amount if r.action == "C" else 0
    assert all(abs(credits[k] - g) <= Decimal("0.01") for k, g in gross.items())


def test_back_pay_completes_what_was_paid(payroll):
    total = lambda df, c: df.agg(F.coalesce(F.sum(c), F.lit(0))).first()[0]
    assert total(payroll.back_pay(), "due_gross") + total(payroll.weekly_payroll(), "gross") == total(payroll.weekly_gross(), "gross")


def test_audit_trail_is_appended_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    first = jobs.audit_trail(spark, folder, str(tmp_path / "log")).count()
    again = jobs.audit_trail(spark, folder, str(tmp_path / "log"))
    assert again.count() == first and again.where("description is null").count() == 0
    searches = read_table(spark, folder, "search_requests").where("trim(filter_text) != ''").count()
    assert again.where("event_type_id = 11").count() == searches > 0


def test_only_days_in_the_log_are_compared_with_it(spark, tmp_path, monkeypatch):
    def events(*rows):
        return spark.createDataFrame(rows, "day int, seq int").selectExpr(
            "date_add(date'2024-01-05', day) op_date", "seq", "cast(null as timestamp) posted_at", "1 event_type_id")

    compared, add = [], audit.add_missing
    monkeypatch.setattr(audit, "add_missing", lambda rows, *a: (compared.append({r.op_date.day for r in rows.collect()}), add(rows, *a)))
    log = str(tmp_path / "log")
    first = audit.append_events(events((0, 1), (0, 1), (1, 2)), log)
    assert first.count() == 3 and not compared
    again = audit.append_events(events((1, 2), (1, 2), (1, 3), (2, 4), (2, 4)), log)
    assert sorted((r.op_date.day, r.seq) for r in again.collect()) == [(5, 1), (5, 1), (6, 2), (6, 2), (6, 3), (7, 4), (7, 4)]
    assert compared == [{6}]


def before_shuffles(df, capsys):
    """The operators through which input goes before it is shuffled or broadcast."""
    df.explain()
    above, found = [], []
    for line in capsys.readouterr().out.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [x for x in above if x[0] < depth] + [(depth, line.strip(" :+-*").split("(")[0].split(" ")[0])]
        if "Scan" in line:
            names = [name for _, name in above]
            found += names[max((i for i, n in enumerate(names) if n.endswith("Exchange")), default=-1) + 1:]
    return found


def test_marks_are_shuffled_before_they_are_sorted_or_grouped(spark, capsys):
    row = (("f", dt.date(2024, 1, 5), 1, "a", WHEN, WHEN, dt.date(2024, 1, 5)),)
    marks = spark.createDataFrame(row, "source_file string, op_date date, seq int, doc string, entry_time timestamp, exit_time timestamp, week_start date")
    assert not any("Sort" in name for name in before_shuffles(attendance_anomalies(marks), capsys))
    shifts = spark.createDataFrame([], "doc string, week_start date")
    assert not any("Aggregate" in name for name in before_shuffles(repeated_marks(marks, shifts), capsys))


def test_punctuality(spark):
    at = lambda day, h, m: dt.datetime(2024, 1, day, h, m, 30)
    marks = [("a", "Noche", at(8, 22, 10), at(9, 5, 0)), ("a", "Noche", at(9, 21, 50), None), ("a", "Noche", at(11, 0, 5), at(11, 6, 5)),
             ("b", "Día", at(8, 18, 0), at(8, 18, 30)), ("b", "Día", at(8, 9, 0), at(8, 8, 0)), ("c", "Rara", at(8, 9, 0), None)]
    rows = spark.createDataFrame([(d, dt.date(2024, 1, 5), s, e, x) for d, s, e, x in marks],
                                 "doc string, week_start date, shift_name string, entry_time timestamp, exit_time timestamp")
    rows = rows.withColumn("minutes", F.timestamp_diff("MINUTE", F.date_trunc("minute", "entry_time"), F.date_trunc("minute", "exit_time")))
    types = spark.createDataFrame([(1, "Noche", "22:00:00", "06:00:00"), (2, "Día", "06:00:00", "14:00:00"), (3, "Día", "07:00:00", "15:00:00"),
                                   (4, "Rara", "25:00:00", "01:00:00")], SCHEMAS["shift_types"])
    got = {r.doc: tuple(r)[3:] for r in shift_punctuality(rows, types).collect()}
    assert got == {"a": (3, 2, 135, 1, 60), "b": (1, 1, 720, 0, 0)}


def test_receipts(spark, tmp_path):
    mark = '<MarcaAsistencia ValorDocumentoIdentidad="1" {}/>'
    day = lambda date, *marks: f'<FechaOperacion Fecha="{date}">{"".join(mark.format(m) for m in marks)}<EliminarEmpleado/></FechaOperacion>'
    good, late = 'HoraEntrada="2024-01-05T06:00:00" HoraSalida="2024-01-05 07:30:59Z"', 'HoraEntrada="2024-01-05 23:00:00"'
    texts = {
        1: ' \n<?xml version="1.0" encoding="utf-16"?><Operaciones>' + day("2024-01-05", good, late, 'HoraSalida="2024-01-05T06:00:00"', good)
           + day("2024-02-30", 'HoraEntrada="2024-01-05T24:00:00"', good.replace("07:30", "7:30")) + "<!--" + day("2024-01-06") + "--></Operaciones> ",
        2: "<Operaciones/>", 3: "<Otra>" + day("2024-01-05") + "</Otra>", 4: "<Operaciones><a></Operaciones>", 5: "", 6: None}
    docs = spark.createDataFrame([*[(i, WHEN, "operations", t) for i, t in texts.items()], (7, WHEN, "catalog", "x")], INTAKE_SCHEMAS["received_documents"])
    got = sorted((tuple(r) for r in document_receipts(docs, str(tmp_path)).collect()), key=lambda r: r[:2])
    none = (None,) * 5
    assert got == [(1, 0, "read", dt.date(2024, 1, 5), 5, 4, 1, 180), (1, 1, "read", None, 3, 2, 2, 0), (2, None, "empty", *none),
                   (3, None, "empty", *none), (4, None, "malformed", *none), (5, None, "malformed", *none), (6, None, "malformed", *none)]
    count = lambda name: spark.read.parquet(f"{tmp_path}/{name}").count()
    assert (count("marks"), count("unreadable_marks"), count("malformed_documents")) == (3, 3, 3)


def test_types_are_loaded_once_and_linked(spark, tmp_path):
    event, movement = '<TiposEvento><TipoEvento Id="{}" Nombre="{}"/></TiposEvento>', '<TiposMovimiento><TipoMovimiento Id="{}" Nombre="{}" Accion="{}"/></TiposMovimiento>'
    deduction = '<TiposDeduccion><TipoDeduccion Id="{}" Nombre="d" TipoMovimiento="{}"/></TiposDeduccion>'
    texts = [deduction.format(1, "M") + movement.format(7, "M", "D") + event.format(1, "first"), movement.format(3, "M", "C") + event.format(1, "later"),
             deduction.format(2, "M") + deduction.format(3, "N"), movement.format(9, "N", "D"), event.format(5, "x") + event.format("05", "y"),
             event.format(6, ""), movement.format(8, "Q", "X"), event.format("x1", "z")]
    docs = spark.createDataFrame([(10 - i, WHEN + dt.timedelta(hours=i), "catalog", f"<Datos>{t}</Datos>") for i, t in enumerate(texts)]
                                 + [(90, WHEN, "catalog", "<Datos>"), (91, WHEN, "catalog", None)], INTAKE_SCHEMAS["received_documents"])
    want = {("event", 1, "first", None, 10), ("movement", 7, "M", None, 10), ("deduction", 1, "d", 7, 10), ("movement", 3, "M", None, 9),
            ("deduction", 2, "d", 3, 8), ("deduction", 3, "d", None, 8), ("movement", 9, "N", None, 7)}
    for _ in range(2):
        got = [tuple(r) for r in type_catalog_load(docs, str(tmp_path)).collect()]
        assert len(got) == len(want) and set(got) == want
        assert sorted(r.document_id for r in spark.read.parquet(f"{tmp_path}/rejected").collect()) == [3, 4, 5, 6, 90, 91]


def test_paid_weeks_hold_what_payroll_and_deduction_lines_need(payroll):
    for result in (payroll.weekly_payroll(), payroll.weekly_deduction_lines(), payroll.weekly_voluntary()):
        assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_admitted_and_rejected_marks_are_all_marks(payroll):
    marks, found = payroll.attendance_admission(), payroll.admitted_attendance()
    found = found.unionByName(rejected_rows(payroll.calendar).select(*marks.columns))
    assert found.exceptAll(marks).count() == 0 and marks.exceptAll(found).count() == 0
