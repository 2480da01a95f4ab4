"""Contract formulas: validation and evaluation with Python's arithmetic.

A formula is text over the operands ``input1..5``, ``input1baseprice..
input5baseprice``, ``constant1..6`` and ``baseprice``. It is read
lower-cased with surrounding white space removed, parsed with Python's
``ast`` and accepted only if every node is on an allow-list: decimal numbers,
operands, parentheses, ``+ - * / // % **``, unary signs, comparisons (chained
as in Python), ``and``/``or``/``not``, ``a if c else b`` and calls of
``min``/``max`` (two or more arguments), ``abs`` (one), ``round`` (one or
two) and ``pow`` (two).

A valid formula becomes a short program for a stack of numbers, plain data that
is stored beside the text and run by ``run_program`` with built-in functions.
Null on the stack means that Python would have raised (division or modulo by
zero, overflow in ``**``, a bad ``round`` argument); short-circuit operators and
``if``/``else`` pass it on only from the branch Python would evaluate. Parts
without operands are computed once, by Python, when the program is made. A text
nested too deeply for Python's own parser is invalid.
"""

from __future__ import annotations

import ast
import math
import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operand names a formula may use, in their lower-case form.
OPERANDS = ([f"input{n}" for n in range(1, 6)] + [f"input{n}baseprice" for n in range(1, 6)]
            + [f"constant{n}" for n in range(1, 7)] + ["baseprice"])
FUNCTIONS = {"min": (2, None), "max": (2, None), "abs": (1, 1), "round": (1, 2), "pow": (2, 2)}
DECIMAL = re.compile(r"([0-9]+(\.[0-9]*)?|\.[0-9]+)")
BINARY = {ast.Add: "+", ast.Sub: "-", ast.Mult: "*", ast.Div: "/", ast.FloorDiv: "//",
          ast.Mod: "%", ast.Pow: "pow"}
UNARY = {ast.UAdd: "plus", ast.USub: "negate", ast.Not: "not"}
COMPARISONS = {ast.Lt: "<", ast.LtE: "<=", ast.Gt: ">", ast.GtE: ">=", ast.Eq: "==", ast.NotEq: "!="}
# Whole-number powers longer than this many bits count as an overflow, since they would
# take minutes and gigabytes. A price has at most 1,024; large powers may be divided.
POWER_BITS = 4_000_000
PROGRAM_TYPE = "array<struct<op:string, takes:int, arg:double>>"


class _Invalid(Exception):
    pass


# --- parts without operands, in Python's own numbers ---------------------------

def _power(base, exponent):
    if isinstance(base, int) and isinstance(exponent, int) \
            and abs(base) > 1 and (abs(base).bit_length() - 1) * exponent > POWER_BITS:
        raise OverflowError("power too large for a price")
    return base ** exponent


def _round(value, digits=None):
    # Python would build 10**-digits first, however large.
    if isinstance(value, int) and isinstance(digits, int) and -digits > value.bit_length():
        return 0
    return round(value, digits)


_STRICT = {"+": operator.add, "-": operator.sub, "*": operator.mul, "/": operator.truediv,
           "//": operator.floordiv, "%": operator.mod, "pow": _power, "plus": operator.pos,
           "negate": operator.neg, "not": operator.not_, "abs": abs, "round": _round,
           "min": min, "max": max}
_COMPARE = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge,
            "==": operator.eq, "!=": operator.ne}


def _constant(op: str, args: list):
    """The value of ``op`` on Python numbers; None where Python would have raised."""
    if op == "if":
        test, body, other = args
        return None if test is None else body if test else other
    if op in ("and", "or"):
        left, right = args
        return None if left is None else right if bool(left) == (op == "and") else left
    if op in _COMPARE and not args[0]:
        return args[0]
    if any(a is None for a in args):
        return None
    try:
        return _COMPARE[op](*args[1:]) if op in _COMPARE else _STRICT[op](*args)
    except (ArithmeticError, ValueError, TypeError, MemoryError):
        return None


def _as_double(value) -> float | None:
    try:
        return float(value)
    except (OverflowError, TypeError):
        return None


# --- from text to program --------------------------------------------------------

class _Program:
    """Steps so far, and for each value on the stack its first step and known value."""

    def __init__(self):
        self.steps: list[tuple[str, int, float | None]] = []
        self.stack: list[tuple[int, bool, object]] = []

    def constant(self, value) -> None:
        self.stack.append((len(self.steps), True, value))
        self.steps.append(("constant", 0, _as_double(value)))

    def operand(self, name: str) -> None:
        self.stack.append((len(self.steps), False, None))
        self.steps.append(("operand", 0, float(OPERANDS.index(name))))

    def apply(self, op: str, takes: int, keep: bool = False) -> None:
        """``op`` on the last ``takes`` values; ``keep`` leaves the last one on the stack too."""
        args = self.stack[-takes:]
        del self.stack[-takes:]
        start = args[0][0]
        if all(known for _, known, _ in args):
            del self.steps[start:]
            self.constant(_constant(op, [v for _, _, v in args]))
            if keep:
                self.constant(args[-1][2])
            return
        arg = 1.0 if keep else None
        if op == "round" and takes == 2:
            _, known, digits = args[1]
            arg = float(max(-400, min(400, digits))) if known and isinstance(digits, int) else None
        self.steps.append((op, takes, arg))
        self.stack += [(start, False, None)] * (1 + keep)


def _parts(node: ast.AST, literals: list[str]) -> list:
    """What to do for ``node``, in order: subtrees to visit and calls on the program."""
    if isinstance(node, ast.Constant):
        text = literals[node.lineno - 1][node.col_offset:node.end_col_offset]
        if type(node.value) in (int, float) and DECIMAL.fullmatch(text):
            return [("constant", node.value)]
    elif isinstance(node, ast.Name) and node.id in OPERANDS:
        return [("operand", node.id)]
    elif isinstance(node, ast.BinOp) and type(node.op) in BINARY:
        return [node.left, node.right, ("apply", BINARY[type(node.op)], 2)]
    elif isinstance(node, ast.UnaryOp) and type(node.op) in UNARY:
        return [node.operand, ("apply", UNARY[type(node.op)], 1)]
    elif isinstance(node, ast.BoolOp):
        step = ("apply", "and" if isinstance(node.op, ast.And) else "or", 2)
        return [node.values[0], *[part for v in node.values[1:] for part in (v, step)]]
    elif isinstance(node, ast.IfExp):
        return [node.test, node.body, node.orelse, ("apply", "if", 3)]
    elif isinstance(node, ast.Compare) and all(type(op) in COMPARISONS for op in node.ops):
        # The outcome so far lies below the two values that are compared next.
        parts = [("constant", True), node.left]
        for i, (op, right) in enumerate(zip(node.ops, node.comparators), 1):
            parts += [right, ("apply", COMPARISONS[type(op)], 3, i < len(node.ops))]
        return parts
    elif isinstance(node, ast.Call) and isinstance(node.func, ast.Name) \
            and node.func.id in FUNCTIONS and not node.keywords:
        name, n = node.func.id, len(node.args)
        least, most = FUNCTIONS[name]
        if n >= least and (most is None or n <= most):
            if name in ("min", "max"):
                return [node.args[0], *[p for a in node.args[1:] for p in (a, ("apply", name, 2))]]
            return [*node.args, ("apply", name, n)]
    raise _Invalid()


@dataclass(frozen=True)
class Checked:
    """A formula's validity, the operands it names, and its program."""
    valid: bool
    operands: tuple[str, ...] = ()
    program: tuple[tuple[str, int, float | None], ...] = ()


def check(text: str | None) -> Checked:
    """Validate one formula text; a valid one comes with its operands and program."""
    src = (text or "").lower().strip()
    if not src or not src.isascii():
        return Checked(False)
    literals = re.split(r"\r\n|\r|\n", src)
    program, operands = _Program(), set()
    try:
        todo = [ast.parse(src, mode="eval").body]
        while todo:
            part = todo.pop()
            if isinstance(part, ast.AST):
                todo += reversed(_parts(part, literals))
            else:
                getattr(program, part[0])(*part[1:])
                if part[0] == "operand":
                    operands.add(part[1])
    except (SyntaxError, ValueError, RecursionError, MemoryError, _Invalid):
        return Checked(False)
    return Checked(True, tuple(sorted(operands)), tuple(program.steps))


# --- running a program -------------------------------------------------------------

def _floor(x: Column) -> Column:
    """``floor`` as a double; doubles of magnitude 2**52 or more are already whole."""
    return F.when(F.abs(x) < F.lit(2.0 ** 52), F.floor(x).cast("double")).otherwise(x)


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) < math.inf)


def _two_product(a: Column, b: Column) -> tuple[Column, Column]:
    """``a * b`` as a double plus its exact rounding error (Dekker)."""
    def halves(x: Column):
        c = F.lit(134217729.0) * x  # 2**27 + 1 splits a double into two exact halves
        high = c - (c - x)
        return high, x - high
    p = a * b
    (ah, al), (bh, bl) = halves(a), halves(b)
    return p, ((ah * bh - p) + ah * bl + al * bh) + al * bl


def _round_half_even(x: Column, digits: Column) -> Column:
    """Python's ``round(x, digits)``: ties to even on the exact binary value.

    Beyond 22 digits, where the power of ten is no exact double, the shortest
    decimal form of ``x`` is rounded instead.
    """
    unit = F.pow(F.lit(10.0), F.abs(digits))

    def nearest(whole: Column, side: Column) -> Column:
        up = (side > 0) | ((side == 0) & (whole % 2 != 0))
        return whole + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))

    p, error = _two_product(x, unit)
    k = _floor(p)
    right = F.when(F.abs(p) >= F.lit(2.0 ** 52), x).otherwise(nearest(k, ((p - k) - 0.5) + error) / unit)
    whole = _floor(x / unit)
    middle, error = _two_product(whole + 0.5, unit)
    left = nearest(whole, (x - middle) - error) * unit
    text = F.call_function("format_string", F.concat(F.lit("%."), digits.cast("int").cast("string"),
                                                     F.lit("f")), x)
    return (F.when(digits.isNull(), F.lit(None).cast("double")).when(~_finite(x), x)
            .when(digits > 22, text.cast("double")).when(digits >= 0, right)
            .when(digits >= -22, left).otherwise(F.lit(0.0) * x))


def _floor_divide(a: Column, b: Column) -> Column:
    quotient = (a - _modulo(a, b)) / b
    whole = _floor(quotient)
    return F.when(quotient - whole > 0.5, whole + 1).otherwise(whole)


def _modulo(a: Column, b: Column) -> Column:
    m = a % b
    return F.when((m != 0) & ((b < 0) != (m < 0)), m + b).otherwise(m)


def _pow(a: Column, b: Column) -> Column:
    value = F.pow(a, b)
    complex_result = F.isnan(value) & ~F.isnan(a) & ~F.isnan(b)
    overflow = _finite(a) & _finite(b) & (F.abs(value) == math.inf)
    return F.when(a == 1, a).when(~complex_result & ~overflow, value)


def _number(condition: Column) -> Column:
    return condition.cast("double")


def _apply(step: Column, stack: Column, operands: Column) -> Column:
    """The value that ``step`` puts on the stack."""
    a, b, c = [F.get(stack, F.size(stack) - n) for n in (3, 2, 1)]
    known = ~F.isnan(b) & ~F.isnan(c)  # NaN compares as unequal, as in Python
    compared = {"<": known & (b < c), "<=": known & (b <= c), ">": known & (b > c),
                ">=": known & (b >= c), "==": known & (b == c), "!=": ~known | (b != c)}
    values = {
        "operand": F.get(operands, step["arg"].cast("int")), "constant": step["arg"],
        "+": b + c, "-": b - c, "*": b * c, "/": F.when(c != 0, b / c),
        "//": F.when(c != 0, _floor_divide(b, c)), "%": F.when(c != 0, _modulo(b, c)),
        "negate": -c, "plus": c, "abs": F.abs(c), "not": _number(c == 0), "pow": _pow(b, c),
        "min": F.when(b.isNull() | c.isNull(), F.lit(None)).when(compared[">"], c).otherwise(b),
        "max": F.when(b.isNull() | c.isNull(), F.lit(None)).when(compared["<"], c).otherwise(b),
        "and": F.when(b != 0, c).otherwise(b), "or": F.when(b == 0, c).otherwise(b),
        "if": F.when(a.isNull(), a).when(a != 0, b).otherwise(c),
        "round": F.when(step["takes"] == 2, _round_half_even(b, step["arg"]))
                  .when(_finite(c), F.rint(c)),
        **{op: F.when(a != 0, _number(test)).otherwise(a) for op, test in compared.items()}}
    result = F.when(F.lit(False), F.lit(None).cast("double"))
    for op, value in values.items():
        result = result.when(step["op"] == op, value)
    return result


def run_program(program: Column, operands: Column) -> Column:
    """The price a program gives: null on an error or a result that is not finite.

    ``operands`` is an array of doubles in the order of ``OPERANDS``, without nulls.
    """
    def step(stack: Column, s: Column) -> Column:
        last = F.get(stack, F.size(stack) - 1)
        kept = F.when((s["takes"] == 3) & (s["arg"] == 1), F.array(last)).otherwise(
            F.array().cast("array<double>"))
        return F.concat(F.slice(stack, F.lit(1), F.size(stack) - s["takes"]),
                        F.array(_apply(s, stack, operands)), kept)

    result = F.aggregate(program, F.array().cast("array<double>"), step, lambda stack: F.get(stack, 0))
    return F.transform(F.array(result), lambda v: F.when(_finite(v), v))[0]
