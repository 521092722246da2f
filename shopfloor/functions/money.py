"""Money as text and as exact decimals.

Raw order amounts arrive as text such as ``$12.5``. Parsing removes every
``$``, ignores surrounding white space and accepts only a plain decimal
number with an optional sign; anything else (thousands separators, letters,
a second dot, empty text) gives NULL. Amounts are held as ``decimal(18,2)``
and rounded half up, so sums are exact and agree with any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.schemas import MONEY

# A plain decimal number: optional sign, digits with an optional fraction,
# or a bare fraction. No exponent, no separators.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# White space ignored around money text: space, tab, newline, vertical tab,
# form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text_body(text: Column | str) -> Column:
    """The text with every ``$`` removed and surrounding white space dropped.

    Character translation and trimming, no regular expressions.
    """
    return F.btrim(F.translate(_col(text), "$", ""), F.lit(WHITE_SPACE))


def is_money_text(text: Column | str) -> Column:
    """True when non-NULL text reads as a plain decimal amount; NULL for NULL text."""
    return money_text_body(text).rlike(PLAIN_DECIMAL)


def parse_money(text: Column | str) -> Column:
    """Exact amount of money text as ``decimal(18,2)``, half up; NULL if unreadable."""
    body = money_text_body(text)
    return F.when(body.rlike(PLAIN_DECIMAL), body.try_cast(MONEY)).cast(MONEY)


def parse_money_strict(text: Column | str) -> Column:
    """As ``parse_money``, but non-NULL text that does not parse raises an error."""
    body = money_text_body(text)
    return (
        F.when(_col(text).isNull(), F.lit(None).cast(MONEY))
        .when(body.rlike(PLAIN_DECIMAL), body.try_cast(MONEY))
        .otherwise(F.raise_error(F.concat(F.lit("unreadable money text: "), _col(text))))
        .cast(MONEY)
    )


def parse_ok(text: Column | str) -> Column:
    """False exactly when the text is present but does not parse."""
    return _col(text).isNull() | parse_money(text).isNotNull()


def net_amount(quantity: Column | str, unit_price: Column | str, discount: Column | str) -> Column:
    """``quantity × price × (1 − discount)`` on two-place decimals, half up to cents.

    NULL where a value is missing or too large for its decimal.
    """
    price = _col(unit_price).try_cast("decimal(12,2)")
    disc = _col(discount).try_cast("decimal(4,2)")
    gross = _col(quantity).cast("decimal(10,0)") * price * (F.lit(1).cast("decimal(1,0)") - disc)
    return F.round(gross, 2).try_cast(MONEY)


def format_money(amount: Column | str) -> Column:
    """Render an amount as ``$`` followed by the number without padding (``$12.5``)."""
    as_double = _col(amount).cast("double")
    return F.concat(F.lit("$"), as_double.cast("string"))


def to_report_double(amount: Column | str) -> Column:
    """Exact decimal totals leave the engine as doubles in report columns."""
    return _col(amount).cast("double")
