"""Row-at-a-time Python UDF variants of money parsing and the order key.

These are opt-in: the native expressions in ``shopfloor.functions.money``
and ``shopfloor.functions.labels`` compute the same values inside the JVM
with whole-stage code generation. The UDFs are Arrow-batched to cut the
serialisation cost, but every row still crosses into a Python worker.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

_PLAIN_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
_CENT = Decimal("0.01")


def parse_money_text(text: str | None) -> float | None:
    """``$`` removed, white space trimmed, a plain decimal rounded half up to cents.

    NULL stays NULL; any other text raises ``ValueError``.
    """
    if text is None:
        return None
    body = text.replace("$", "").strip()
    if not _PLAIN_DECIMAL.fullmatch(body):
        raise ValueError(f"unreadable money text: {text!r}")
    return float(Decimal(body).quantize(_CENT, rounding=ROUND_HALF_UP))


def order_key_text(order_id: int | None, region: str | None) -> str:
    """``region-order_id`` with NULL parts skipped."""
    return "-".join(str(p) for p in (region, order_id) if p is not None)


udf_parse_money = F.udf(parse_money_text, T.DoubleType(), useArrow=True)
udf_order_key = F.udf(order_key_text, T.StringType(), useArrow=True)
