"""Period labels and month arithmetic.

Index prices are labelled ``yyyy-MM`` for a month or ``yyyy-Qn`` for a
calendar quarter; anything else (``2020-Annual``, ``2020-13``) is not a
period. Inside the jobs a period is the first day of its month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_LABEL = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
QUARTER_LABEL = r"^[0-9]{4}-Q[1-4]$"

# Month names as they appear in page headers and workbook sheet names.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June",
               "July", "August", "September", "October", "November", "December"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_month_label(label) -> Column:
    """True for exactly ``yyyy-MM`` with a month 01..12."""
    c = _col(label)
    return F.coalesce((F.length(c) == 7) & c.rlike(MONTH_LABEL), F.lit(False))


def is_quarter_label(label) -> Column:
    """True for exactly ``yyyy-Qn`` with n 1..4."""
    c = _col(label)
    return F.coalesce((F.length(c) == 7) & c.rlike(QUARTER_LABEL), F.lit(False))


def is_period_label(label) -> Column:
    return is_month_label(label) | is_quarter_label(label)


def _year(c: Column) -> Column:
    return F.substring(c, 1, 4).try_cast("int")


def label_month(label) -> Column:
    """First day of a monthly label's month; null for any other label."""
    c = _col(label)
    return F.when(is_month_label(c),
                  F.make_date(_year(c), F.substring(c, 6, 2).try_cast("int"), F.lit(1)))


def quarter_first_month(label) -> Column:
    """First day of a quarter label's first month; null for any other label."""
    c = _col(label)
    q = F.substring(c, 7, 1).try_cast("int")
    return F.when(is_quarter_label(c), F.make_date(_year(c), (q - 1) * 3 + 1, F.lit(1)))


def period_end_month(label) -> Column:
    """The month a label is dated by: its own month, or a quarter's third month."""
    c = _col(label)
    return F.coalesce(label_month(c), F.add_months(quarter_first_month(c), 2))


def format_period(month) -> Column:
    """First-of-month date to its ``yyyy-MM`` label."""
    return F.date_format(_col(month), "yyyy-MM")


def horizon_month(as_of: dt.date, horizon: int) -> dt.date:
    """The month of ``as_of`` plus ``horizon`` months, as its first day."""
    index = as_of.year * 12 + (as_of.month - 1) + horizon
    return dt.date(index // 12, index % 12 + 1, 1)


def month_number(name) -> Column:
    """``Jan``/``January`` .. ``Dec``/``December`` to ``01``..``12`` (exact case).

    Any other text passes through unchanged.
    """
    c = _col(name)
    names = {}
    for i, (short, full) in enumerate(zip(MONTH_ABBREVIATIONS, MONTH_NAMES), start=1):
        names[short] = names[full] = f"{i:02d}"
    lookup = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def short_month_number(name) -> Column:
    """Only the three-letter names ``Jan``..``Dec`` map to ``01``..``12``."""
    c = _col(name)
    pairs = []
    for i, short in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(short), F.lit(f"{i:02d}")]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def range_label(first_month, last_month, length, delay) -> Column:
    """``2020-01-01 : 2020-02-29 (2/1)``; null when any part is null."""
    return F.concat(
        F.date_format(_col(first_month), "yyyy-MM-dd"), F.lit(" : "),
        F.date_format(F.last_day(_col(last_month)), "yyyy-MM-dd"), F.lit(" ("),
        _col(length).cast("string"), F.lit("/"), _col(delay).cast("string"), F.lit(")"))


def quarter_start(month) -> Column:
    return F.trunc(_col(month), "quarter")
