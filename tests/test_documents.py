"""Operation documents as sites write them, stored tables and sign-ins. All documents and accounts here are made up."""

import datetime as dt

from paytide.plans.catalog import catalog_load_to
from paytide.operators.audit import classify_logins
from paytide.sources.tables import CATALOGUES, SCHEMAS, read_table
from tests.conftest import data_dir

DOCUMENT = """<?xml version="1.0"?><Operaciones><FechaOperacion Fecha="2024-01-05">
<MarcaAsistencia ValorDocumentoIdentidad="1" HoraEntrada="2024-01-05T06:00:00" HoraSalida="2024-01-05T14:00:00"/>
<MarcaAsistencia ValorDocumentoIdentidad="2" HoraEntrada="soon" HoraSalida="2024-13-05 14:00:00"/>
<MarcaAsistencia ValorDocumentoIdentidad="3" HoraEntrada="2024-01-05 07:00:00"/>
<MarcaAsistencia ValorDocumentoIdentidad="4" HoraEntrada="2024-01-05T07:00:00Z" HoraSalida="2024-01-05T08:00:00+00:00"/>
<InsertarEmpleado ValorDocumentoIdentidad="5" TipoUsuario="many" FechaContratacion="?"/><EliminarEmpleado ValorDocumentoIdentidad="6"/>
</FechaOperacion></Operaciones>"""


def test_second_catalogue_load_writes_nothing(spark, tmp_path):
    inputs = {n: read_table(spark, data_dir("sf0.001"), n) for n in CATALOGUES}
    first = catalog_load_to(spark, inputs, str(tmp_path)).collect()
    again = catalog_load_to(spark, inputs, str(tmp_path)).collect()
    assert all(r.rows_written == r.rows_read > 0 for r in first) and all(r.rows_written == 0 for r in again)


def test_sign_in_codes(spark):
    when = dt.datetime(2024, 5, 1, 9)
    tries = [(1, "ana", "t"), (2, "ana", "x"), (3, "ana", None), (4, "bare", "t"), (5, "bare", None), (6, "nobody", "t"), (7, None, "t"), (8, "late", "t")]
    attempts = spark.createDataFrame([(i, when, when, "login", u, p, "ip") for i, u, p in tries], SCHEMAS["login_attempts"])
    accounts = spark.createDataFrame([("ana", "t", 1, None), ("bare", None, 2, None), ("late", "t", 2, dt.date(2024, 5, 2))],
                                     "username string, password_token string, user_type int, created_on date")
    codes = spark.createDataFrame([(50001, "unknown"), (50002, "wrong")], SCHEMAS["error_codes"])
    got = {r.attempt_id: r.result_code for r in classify_logins(attempts, accounts, codes).collect()}
    assert got == {1: 0, 2: 50002, 3: 50002, 4: 50002, 5: 50002, 6: 50001, 7: 50001, 8: 50001}
