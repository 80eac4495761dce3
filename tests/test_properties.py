"""Properties checked against brute-force Python on random small series."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings, strategies as st

from monthwise.operators import windows
from tests import fixtures

rates = st.lists(st.one_of(st.none(), st.decimals(min_value=Decimal("-5"), max_value=Decimal("5"), places=2)),
                 min_size=1, max_size=30)


def _half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _frame(spark, values):
    months = fixtures.months(dt.date(2020, 1, 1), len(values))
    rows = [(1, m, v) for m, v in zip(months, values)]
    return spark.createDataFrame(rows, "economy_id long, month date, x decimal(12,4)").repartition(3)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=rates)
def test_percent_change_and_moving_average_match_brute_force(spark, values):
    df = _frame(spark, values)
    out = windows.with_changes(df, ["economy_id"], {"mom": ("x", 1), "yoy": ("x", 12)})
    out = windows.with_moving_averages(out, ["economy_id"], {"ma3": ("x", 3, 2)})
    got = [(r.mom, r.yoy, r.ma3) for r in out.orderBy("month").collect()]
    expected = []
    for i, x in enumerate(values):
        def change(n):
            if i < n or x is None or values[i - n] is None or values[i - n] == 0:
                return None
            b = values[i - n]
            return _half_up((x - b) * 100 / b, 2)
        frame = [v for v in values[max(0, i - 2): i + 1] if v is not None]
        ma = _half_up(sum(frame) / len(frame), 2) if frame else None
        expected.append((change(1), change(12), ma))
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=rates)
def test_compounding_matches_brute_force(spark, values):
    df = _frame(spark, values)
    out = windows.trailing_compounded(df, ["economy_id"], "x", "t12")
    out = windows.forward_compounded(out, ["economy_id"], "x", "f12")
    got = [(r.t12, r.f12) for r in out.orderBy("month").collect()]

    def compound(frame):
        if len(frame) < 12 or any(v is None for v in frame):
            return None
        p = Decimal(1)
        for v in frame:
            p *= 1 + v / 100
        return float(_half_up((p - 1) * 100, 2))

    expected = [(compound(values[max(0, i - 11): i + 1]) if i >= 11 else None, compound(values[i + 1: i + 13]))
                for i in range(len(values))]
    assert got == expected
