"""Status code labels as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from larder.schema import ORDER_STATUS_LABELS, PAYMENT_STATUS_LABELS


def _label(col: Column | str, labels: dict[int, str]) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for code, text in labels.items():
        out = (F.when(c == code, F.lit(text)) if out is None
               else out.when(c == code, F.lit(text)))
    return out.otherwise(F.lit(None).cast("string"))


def order_status_label(col: Column | str) -> Column:
    """0 awaiting confirmation, 1 preparing, 2 delivering, 3 completed, 4 cancelled; else null."""
    return _label(col, ORDER_STATUS_LABELS)


def payment_status_label(col: Column | str) -> Column:
    """-1 error, 0 unpaid, 1 paid, 2 processing, 3 refunded; else null."""
    return _label(col, PAYMENT_STATUS_LABELS)
