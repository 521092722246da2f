"""Keys, labels and banding rules as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The order statuses a valid raw row may carry, exactly as written.
ORDER_STATUSES = ["COMPLETED", "CANCELLED", "RETURNED", "PENDING"]

# Region codes of orders and of customer countries.
REGIONS = ["NA", "EU", "APAC", "LATAM", "MEA"]

# Sales channels and payment methods of the order fact.
CHANNELS = ["web", "mobile_app", "marketplace", "store"]
PAYMENT_METHODS = ["credit_card", "debit_card", "paypal", "upi", "cod"]

# Product categories.
CATEGORIES = [
    "Electronics",
    "Apparel",
    "Home",
    "Grocery",
    "Sports",
    "Books",
    "Toys",
    "Beauty",
    "Automotive",
    "Garden",
]

# Salary bands, first match wins; only a NULL salary falls through to "NA".
SALARY_BANDS = [(">=", 70000, "High"), (">=", 55000, "Medium"), ("<", 55000, "Low")]
SALARY_BAND_DEFAULT = "NA"

# Grades of a mean mark; a mean of exactly 60 matches no rule and stays NULL.
GRADE_BANDS = [(">", 70, "Distn"), (">", 60, "pass"), ("<", 60, "Fail")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(sep: str, *parts: Column | str) -> Column:
    """Parts as text joined by ``sep``, NULL parts skipped (all NULL gives '')."""
    return F.concat_ws(sep, *[_col(p).cast("string") for p in parts])


def order_key(region: Column | str = "region", order_id: Column | str = "order_id") -> Column:
    """The ``region-order_id`` key; a NULL region gives the id alone."""
    return composite_key("-", region, order_id)


def concat_label(*parts: Column | str) -> Column:
    """Literal text and column values joined; any NULL part gives NULL."""
    return F.concat(*[_col(p).cast("string") for p in parts])


def customer_segment(customer_id: Column | str = "customer_id") -> Column:
    """VIP for multiples of 100, Loyal for other multiples of 10, else Regular."""
    cid = _col(customer_id)
    return (
        F.when(cid % 100 == 0, F.lit("VIP"))
        .when(cid % 10 == 0, F.lit("Loyal"))
        .otherwise(F.lit("Regular"))
    )


_OPS = {
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    "==": lambda c, v: c == v,
}


def case_bands(
    value: Column | str,
    rules: Sequence[tuple[str, object, str]],
    default: str | None = None,
) -> Column:
    """First matching ``(op, threshold, label)`` rule wins.

    With ``default`` None, a value no rule matches (including NULL) gives NULL.
    """
    v = _col(value)
    expr = None
    for op, threshold, label in rules:
        cond = _OPS[op](v, F.lit(threshold))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def salary_level(salary: Column | str = "salary") -> Column:
    """High from 70000, Medium from 55000, Low below; NA for a NULL salary."""
    return case_bands(salary, SALARY_BANDS, SALARY_BAND_DEFAULT)


def grade(mean_mark: Column | str) -> Column:
    """Distn above 70, pass above 60, Fail below 60; NULL at exactly 60 or for NULL."""
    return case_bands(mean_mark, GRADE_BANDS, None)


def pick_label(labels: Sequence[str], index: Column) -> Column:
    """1-based lookup of ``index`` in a literal list of labels."""
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index.cast("int"))
