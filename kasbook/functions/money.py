"""Money formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rupiah_text(amount: Column | str) -> Column:
    """Rupiah text: '.' between thousands, ',' before two decimals, leading '-' when negative.

    224923535 gives 224.923.535,00; 0.5 gives 0,50; -123456 gives -123.456,00.  NULL stays NULL.
    """
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.translate(F.format_number(col, 2), ",.", ".,")
