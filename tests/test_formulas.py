"""Formula language: validation, Python-exact evaluation and the checks built on it.

The brute-force oracle evaluates the lower-cased text with Python itself, with
no builtins but the five allowed functions, on the same stand-in values.
"""

from __future__ import annotations

import math

import duckdb
import pytest

from pricelink.functions import formula as fx
from pricelink.operators import formulas as fo
from pricelink.plans.index_series import CLEAN_BASE_PRICES_SQL
from pricelink.sources.tables import table_path

ALLOWED = {"min": min, "max": max, "abs": abs, "round": round, "pow": pow}


def _python_price(text, operands):
    if not fx.check(text).valid:
        return None
    try:
        value = eval(text.lower().strip(),
                     {"__builtins__": {}, **ALLOWED}, dict(operands))
        value = float(value)
    except (ZeroDivisionError, OverflowError, ValueError, TypeError):
        return None
    return value if math.isfinite(value) else None


def _stand_ins(constants):
    ops = {f"input{n}": 100.0 + n for n in range(1, 6)}
    ops.update({f"input{n}baseprice": 50.0 + n for n in range(1, 6)})
    ops.update({f"constant{n}": (0.0 if c is None else float(c)) for n, c in enumerate(constants, 1)})
    ops["baseprice"] = 1000.0
    return ops


@pytest.mark.parametrize("text,valid", [
    ("Input1*1.05", True), ("  BasePrice*Input1/Input1BasePrice ", True), ("Input1^2", False),
    ("SUM(Input1)", False), ("", False), ("=A7*1.1", False), ("Input1 × 0.5", False),
    ("open('x')", False), ("Input1 * ", False), ("max(input1)", False), ("round(1, 2, 3)", False),
    ("1 < input1 <= 200 and not input2", True), ("0x10", False), ("1_000", False), ("input6", False),
    ("'a'", False), ("input1 if input2 else constant1", True), ("pow(input1, 2) // 3 % 2", True),
])
def test_validity(text, valid):
    assert fx.check(text).valid is valid


EXPRESSIONS = [
    "input1 ** 2", "-input1 ** 2", "(-input1) ** 2", "input1 / 0", "input1 // 0", "input1 % 0",
    "-7 // 2", "7 // -2", "-7 % 2", "7 % -2", "-7.5 % 2", "round(2.675, 2)", "round(0.125, 2)",
    "round(-2.5)", "round(3.5)", "round(1234.5, -1)", "round(input1 * 1.005, 2)",
    "0 and input1 / 0", "1 or input1 / 0", "input1 / 0 if 0 else 5", "(input1 > 100) + 1",
    "1 < 2 < 0", "3 > 2 > 1", "max(input1, constant1, 2)", "min(input2, input1) * 1.1",
    "abs(input1 - input2) + constant2", "10.0 ** 400", "1 / 10.0 ** 400", "0 ** -1",
    "(-8) ** 0.5", "pow(2, -1)", "not input1", "not 0", "input1 if input1 > constant1 else constant1",
    "round(input1 * constant1, 2)", "round(2.5, 0)", "round(input1, 1.5)", "5 // 0.3", "-5 % 0.3",
    "round(input1 * 1.005, 1+1)", "max(input1, constant2)", "9" * 320, "9" * 320 + "/" + "9" * 319,
    "+".join(["input1"] * 2000), "+".join(["0.5"] * 2000), "round(input1 / 3, 25)", "2 ** 0.5 ** 2",
    "round(7, -3)", "1 < input1 < input2 < 3 < input1 / 0", "input1 / 0 if input1 < 5 else -input2",
    "input1 and input2 / 0 or 3", "(input1 > 3) + (0 or input2)", "max(1, input1 % -7, -input1 // 7)", "abs((-8) ** 0.5)", "2 ** 2000 // 2 ** 1999",
]


def test_expressions_match_python(spark):
    constants = [2.5, math.nan, 0.0, None, -1.0, 7.0]
    rows = [(e, *constants) for e in EXPRESSIONS]
    df = spark.createDataFrame(rows, "formula string, " + ", ".join(
        f"constant{n} double" for n in range(1, 7)))
    got = {r["formula"]: r["price"] for r in
           fo.evaluate(df, fo.formula_programs(df), fo.stand_in_operands()).collect()}
    for e in EXPRESSIONS:
        want = _python_price(e, _stand_ins(constants))
        if want is None:
            assert got[e] is None, e
        else:
            assert got[e] is not None and math.isclose(got[e], want, rel_tol=1e-15, abs_tol=0), \
                (e, got[e], want)


def test_names_outside_the_language_are_invalid():
    for text in ("max", "pow + 1", "input1.real", "(lambda: 1)()", "[1][0]", "max(*input1)",
                 "round(input1, ndigits=1)", "__import__('os')", "input1 if input2", "1j", "true"):
        assert not fx.check(text).valid, text


def test_enormous_powers_end_as_no_price():
    for text in ("9 ** 9 ** 9 ** 9", "pow(9, pow(9, 99))", "round(5, -10 ** 12) / 0"):
        assert fx.check(text).valid and fx.check(text).program == (("constant", 0, None),)


def test_many_distinct_formulas(spark):
    df = spark.range(6000).selectExpr("concat('input1 + ', id) AS formula", "id",
                                      *[f"CAST('NaN' AS double) AS constant{n}" for n in range(1, 7)])
    out = fo.evaluate(df, fo.formula_programs(df), fo.stand_in_operands())
    assert out.filter("valid AND price = 101 + id").count() == 6000


def _formula_rows(root):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{table_path(root, 'formulas')}')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _nan(v):
    return v is None or v == "NaN"


def _window_ok(text, default):
    import re
    if _nan(text):
        value = default
    else:
        t = text.strip()
        if not re.fullmatch(r"[+-]?[0-9]+(\.0)?", t):
            return False
        value = int(t.split(".")[0])
        if abs(value) >= 2 ** 31:
            return False
    return value >= (1 if default == 1 else 0)
