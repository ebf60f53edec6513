"""Small column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custflow.schemas import MONEY, MONEY_SUM

LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_upper(col: str | Column) -> Column:
    """Upper-case ASCII letters only; other characters are left as they are."""
    return F.translate(F.col(col) if isinstance(col, str) else col, LOWER_ASCII, UPPER_ASCII)


def is_cancellation(invoice_no: str | Column) -> Column:
    """An invoice number starting with C or c marks a cancellation."""
    c = F.col(invoice_no) if isinstance(invoice_no, str) else invoice_no
    return F.substring(c, 1, 1).isin("C", "c")


def line_sales(quantity: str | Column, unit_price: str | Column) -> Column:
    """Quantity times price, exact, rounded to cents half away from zero, kept at scale 4."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return F.round(q * p, 2).cast(MONEY)


def month_start_text(date_col: str | Column) -> Column:
    """First day of the date's month as text yyyy-MM-01."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM-01")


def money_sum(col: str | Column) -> Column:
    """Exact decimal sum at scale 4."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM)


def exact_mean_rounded(total: Column, count: Column, places: int = 4) -> Column:
    """Mean computed in decimal arithmetic and rounded half away from zero."""
    return F.round(total.cast("decimal(38,8)") / count.cast("decimal(20,0)"), places)


def array_median(values: Column) -> Column:
    """Median of an array without NULLs; the mean of the middle two where their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2
