"""Report rules on hand-built rows: boundaries, nulls, variants and ties."""

from __future__ import annotations

import datetime as dt

from quarry.plans import credit as C
from quarry.plans import rides as R
from quarry.plans import sales as S
from quarry.plans import schools as K
from quarry.plans.app_usage import opens_vs_rides, top_user

UTC = dt.timezone.utc
PORTFOLIO = (
    "ID bigint, NIVEL_EDUCATIVO string, SEXO string, CATEGORIA_EMPLEO string, EXPERIENCIA_LABORAL int, "
    "ESTADO_CIVIL string, EDAD int, UTILIZACION_TARJETAS int, NUMERO_ENTIDADES string, DEFAULT int, PD float, RPD float"
)


def client(i, level="Estudios Universitarios", sex="F", civil="SOLTERO", age=30, uses=5, pd=0.1, default=0):
    # Made-up client rows for the test.
    return (i, level, sex, "X", 3, civil, age, uses, "02", default, pd, pd)


def test_credit_filters_boundaries(spark):
    rows = [client(1, age=35, pd=0.01), client(2, age=36, pd=0.5), client(3, age=36, pd=None),
            client(4, age=34, uses=3, pd=0.02), client(5, age=34, uses=4, pd=0.03),
            client(6, civil="Soltero", age=20, pd=0.001), client(7, age=None, pd=0.0)]
    df = spark.createDataFrame(rows, PORTFOLIO)
    assert [r.ID for r in C.safest_older(df).collect()] == [2, 3]
    assert [r.ID for r in C.safest_young_singles(df).collect()] == [5]


def test_stress_flags(spark):
    rows = [(10000, 30, 0.99), (10000, 30, 1.0), (10000, 30, 1.01), (10000, 30, None), (1000, 30, 0.5), (500, 60, 1.0), (0, None, 0.5)]
    df = spark.createDataFrame(
        [(i, "L", "F", age, pd) for i, age, pd in rows], "ID bigint, NIVEL_EDUCATIVO string, SEXO string, EDAD int, PD float"
    )
    got = [tuple(r) for r in C.flag_variation(C.stress_portfolio(df)).select("EDAD_MODF", "PD_MODF", "VARIACION").collect()]
    assert got[0][:2] == (60.0, 1.98) and got[0][2] == 1
    assert got[1][1] == 2.0 and got[1][2] == 1
    assert got[2][1] == 1.01 and got[2][2] == 0  # above 1: not stressed, not clamped
    assert got[3][1] is None and got[3][2] == 0
    # f = 0.1: the age moves by exactly 3 and PD by exactly 0.05.
    assert got[4] == (33.0, 0.55, 1)
    assert got[5] == (63.0, 1.05, 1)
    assert got[6] == (None, 0.5, 0)
    impact = C.stress_impact(C.flag_variation(C.stress_portfolio(df))).first()
    assert (impact.flagged, impact.total) == (4, 7)
    empty = C.stress_impact(C.flag_variation(C.stress_portfolio(df.limit(0)))).first()
    assert (empty.flagged, empty.total, empty.share) == (0, 0, None)


def test_mean_age_of_last_label(spark):
    rows = [client(1, sex="F", age=20), client(2, sex="M", age=40), client(3, sex="m ", age=None),
            client(4, sex=None, age=99)]
    df = spark.createDataFrame(rows, PORTFOLIO)
    got = C.mean_age_last_group(df).collect()
    assert [tuple(r) for r in got] == [("m ", None)]


def test_segment_reports(spark):
    rows = [client(i, level="Estudios Tecnicos", pd=i / 100) for i in range(1, 8)]
    rows += [client(20, level="Estudios Universitarios", pd=0.3), client(21, level="Estudios Universitarios ", pd=0.9),
             client(22, level="Estudios Universitarios", pd=None), client(20, level="Estudios Universitarios", pd=0.3)]
    df = spark.createDataFrame(rows, PORTFOLIO)
    ext = sorted(tuple(r) for r in C.segment_extremes(df).collect())
    tec = [round(p, 2) for lvl, p in ext if lvl == "Estudios Tecnicos"]
    assert sorted(tec) == [0.01, 0.02, 0.03, 0.03, 0.04, 0.04, 0.05, 0.05, 0.06, 0.07]
    assert len([1 for lvl, _ in ext if lvl == "Estudios Universitarios"]) == 4
    heads = {r.NIVEL_EDUCATIVO: r.CANTIDAD_PERSONAS for r in C.segment_headcount(df).collect()}
    assert heads["Estudios Universitarios"] == 2 and heads["Estudios Universitarios "] == 1
    ranking = [r.ID for r in C.segment_ranking(df).collect()]
    assert ranking == [20, 20, 22]


def test_sales_rules(spark):
    lines = spark.createDataFrame(
        [(1, "P1", "C1", 2.0, 1.5), (1, "P1", "C1", 2.0, 1.5), (2, "P1 ", "C1", -1.0, 3.0),
         (3, None, None, None, 4.0), (4, "P2", "C2", 1.0, None)],
        "CODIGO bigint, PRODUCTO string, CLIENTE string, CANTIDAD float, PRECIO float",
    )
    tax = {(r.CODIGO, r.PRODUCTO): (r.precio_total, r.impuesto) for r in S.line_total_and_tax(lines).collect()}
    assert tax[(1, "P1")] == (3.0, 0.54) and tax[(2, "P1 ")] == (-3.0, -0.54) and tax[(3, None)] == (None, None)
    summary = [tuple(r) for r in S.sales_summary(lines).collect()]
    assert summary == [("P2", "C2", 1.0, None), ("P1 ", "C1", -1.0, 3.0), ("P1", "C1", 4.0, 3.0), (None, None, None, 4.0)]
    top = [tuple(r) for r in S.top_products_by_revenue(lines).collect()]
    assert top == [("P1", 6.0), ("P1 ", -3.0), ("P2", None)]


def test_school_rules(spark):
    rows = [("D1", "001", "L1", "A", 10, 5, 2), ("D1", "002", "L1", "B", None, None, None),
            ("D1", "003", "L2", "C", None, 30, 1), ("D1", "004", "L3", "D", 20, 10, None), ("D2", "005", "L4", "E", 1, 1, 1)]
    df = spark.createDataFrame(rows, "D_DPTO string, COD_MOD string, CODLOCAL string, CEN_EDU string, TALUM_HOM int, TALUM_MUJ int, TDOCENTE int")
    dept = {r.D_DPTO: tuple(r)[1:] for r in K.enrolment_by_department(df).collect()}
    assert dept["D1"] == (4, 3, 30, 45, 3)
    top = [(r.COD_MOD, r.pupils) for r in K.largest_per_department(df).orderBy("D_DPTO", "pupils").collect()]
    assert top == [("001", 15), ("003", 30), ("004", 30), ("005", 2)]


def ride(i, user, start, seconds, price, scooter="Z1"):
    # Made-up ride rows for the test.
    finish = None if seconds is None else start + dt.timedelta(seconds=seconds)
    return (i, user, scooter, start, finish, price)


def test_ride_rules(spark):
    y17 = dt.datetime(2017, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    y18 = dt.datetime(2018, 1, 1, 0, 0, 0, tzinfo=UTC)
    rows = [ride(1, 7, y17, 90, "9,5"), ride(2, 7, y18, 90, "100,0"), ride(3, 8, y18, 30, "1.234,5"),
            ride(4, 8, y18, -90, "n/d"), ride(5, 9, y18, None, None), ride(5, 9, y18, None, None), ride(6, 9, y18, 301, "")]
    df = spark.createDataFrame(rows, R.RIDES_SCHEMA)
    counts = [tuple(r) for r in R.user_ride_counts(df, 2018).collect()]
    assert counts == [(9, 3), (8, 2), (7, 1)]
    share = {r.Usuario: r["Distr%"] for r in R.usage_share(df, 2018).collect()}
    assert share == {9: 50.0, 8: 33.3333, 7: 16.6667}
    top = [r.id for r in R.priciest_rides(df, 3).collect()]
    assert top == [2, 1, 6]
    tiers = {r.tier: r.rides for r in R.tier_profile(df).collect()}
    assert tiers == {"medium": 2, "short": 2, None: 2, "long": 1}
    validated = R.validate_rides(df)
    accepted = sorted(r.id for r in R.accepted_rides(validated).collect())
    rejected = sorted((r.id, r.reason) for r in R.rejected_rides(validated).collect())
    assert accepted == [1, 2, 5, 6]
    assert rejected == [(3, "invalid price"), (4, "invalid price")]
    least = [tuple(r) for r in R.least_active_users(df, 2).collect()]
    assert least == [(2017, 7, 1), (2018, 7, 1), (2018, 8, 2)]


def test_app_usage_rules(spark):
    t = dt.datetime(2018, 6, 1, tzinfo=UTC)
    opens = spark.createDataFrame([(1, t), (1, t), (2, t), (2, t), (None, t), (3, None), (3, dt.datetime(2019, 1, 1, tzinfo=UTC))],
                                  "user_id bigint, open_time timestamp")
    assert [tuple(r) for r in top_user(opens).collect()] == [(1, 2)]
    rides = spark.createDataFrame([ride(1, 4, t, 60, "1")], R.RIDES_SCHEMA)
    got = sorted(tuple(r) for r in opens_vs_rides(opens, rides).collect())
    assert got == [(1, 2, 0), (2, 2, 0), (4, 0, 1)]


def test_calendar_rules(spark):
    jan17 = dt.datetime(2017, 1, 10, 8, 0, tzinfo=UTC)
    jan18 = dt.datetime(2018, 1, 20, 8, 0, tzinfo=UTC)
    rows = [ride(1, 1, jan17, 120, "1"), ride(2, 1, jan18, 240, "1"), ride(3, 1, jan18, None, "1")]
    df = spark.createDataFrame(rows, R.RIDES_SCHEMA)
    assert [tuple(r) for r in R.monthly_duration(df).collect()] == [(1, 3.0)]
    assert [tuple(r) for r in R.monthly_duration(df, 2018).collect()] == [(1, 4.0)]
    cut = dt.datetime(2018, 7, 31, 23, 59, tzinfo=UTC)
    opens = spark.createDataFrame(
        [(1, cut), (1, cut + dt.timedelta(minutes=2)), (1, None)], "user_id bigint, open_time timestamp"
    )
    days = [tuple(r) for r in R.volume(opens, "open_time", "day", "n", after="2018-07-31").collect()]
    minutes = [tuple(r) for r in R.volume(opens, "open_time", "minute", "n", after="2018-07-31").collect()]
    months = [tuple(r) for r in R.volume(opens, "open_time", "month", "n").collect()]
    assert days == [("2018-08-01", 1)]
    assert minutes == [("2018-08-01 00:01", 1), ("2018-07-31 23:59", 1)]
    assert months == [("2018-08", 1), ("2018-07", 1), (None, 1)]
