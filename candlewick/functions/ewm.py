"""Exponentially decayed sums and means as window functions.

Spark has no exponential moving average.  Every one used here rests on the
decayed sum ``S(n) = d * S(n-1) + x(n)``, i.e. ``S(n) = sum_i d^i x(n-i)``.
A single running ``sum(x * d^-n)`` would overflow after a few thousand rows,
so rows are cut into blocks of ``B`` consecutive positions:

* inside a block, ``local(n) = d^j * running_sum(x * d^-j)`` where ``j`` is
  the position inside the block (a window partitioned by key and block);
* ``S(n) = local(n) + d^(j+1) * E``, where ``E`` folds the last values of
  all earlier blocks, ``E = local(last of the previous block) + d^B * E'``.

Every earlier row counts, so the sum stays exact however long a series was zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TAIL = 40.0          # neglected weight of old blocks is e^-TAIL
MAX_EXPONENT = 600.0  # keeps d^-j well inside the double range


def span_decay(span: float) -> float:
    """Decay ``d = 1 - a`` of a span-parameterised mean, ``a = 2 / (span + 1)``."""
    return 1.0 - 2.0 / (span + 1.0)


def block_size(decays: Sequence[float]) -> int:
    """Block length for a set of decays that share one pair of windows."""
    slow = max(decays)
    fast = min(decays)
    size = max(1, math.ceil(TAIL / -math.log(slow)))
    if -math.log(fast) * size > MAX_EXPONENT:
        raise ValueError("decays too far apart to share one block size")
    return size


def decayed_sums(df: DataFrame, specs: Sequence[tuple[str, str, float]],
                 partition: Sequence[str], row: str) -> DataFrame:
    """Add ``S(n) = sum_{i=0..n} d^i x(n-i)`` for each ``(input, output, d)``.

    ``row`` is the 0-based position of the row within its ``partition``
    (consecutive integers); inputs must be non-null.  ``d = 0`` gives the
    input itself.
    """
    zero = [(x, out) for x, out, d in specs if d == 0.0]
    rest = [(x, out, d) for x, out, d in specs if d != 0.0]
    for x, out in zero:
        df = df.withColumn(out, F.col(x).cast("double"))
    if not rest:
        return df
    for _, _, d in rest:
        if not 0.0 < d < 1.0:
            raise ValueError(f"decay must lie in [0, 1): {d}")
    size = block_size([d for _, _, d in rest])
    blk, pos = "_ewm_block", "_ewm_pos"
    parts = ", ".join(partition)
    df = df.withColumns({blk: F.expr(f"floor({row} / {size})"),
                         pos: F.expr(f"{row} - floor({row} / {size}) * {size}")})
    in_block = (f"PARTITION BY {parts}, {blk} ORDER BY {row} "
                f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW")
    # Ordered by (block, row) like the in-block window, so both share one sort.
    before = (f"PARTITION BY {parts} ORDER BY {blk}, {row} "
              f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")
    locals_ = {f"_loc_{out}": F.expr(f"pow({_lit(d)}, {pos}) * sum({x} * pow({_lit(d)}, -{pos})) "
                                     f"OVER ({in_block})")
               for x, out, d in rest}
    df = df.withColumns(locals_)
    carries = {}
    for x, out, d in rest:
        loc = f"_loc_{out}"
        ends = f"collect_list(CASE WHEN {pos} = {size - 1} THEN {loc} END) OVER ({before})"
        earlier = f"aggregate({ends}, 0D, (s, x) -> s * pow({_lit(d)}, {size}) + x)"
        carries[out] = F.expr(f"{loc} + pow({_lit(d)}, {pos} + 1) * {earlier}")
    df = df.withColumns(carries)
    return df.drop(blk, pos, *locals_.keys())


def _lit(x: float) -> str:
    """A double literal in SQL text."""
    return f"{float(x)!r}D"


def adjusted_mean(total: Column, row: Column, d: float) -> Column:
    """Bias-adjusted mean from a decayed sum: ``S(n) / sum_{i=0..n} d^i``."""
    if d == 0.0:
        return total
    return total * F.lit(1.0 - d) / (F.lit(1.0) - F.pow(F.lit(d), row + 1))


def adjusted_mean_sql(total: str, row: str, d: float) -> str:
    """SQL text of :func:`adjusted_mean`."""
    if d == 0.0:
        return total
    return f"({total} * {_lit(1.0 - d)} / (1D - pow({_lit(d)}, {row} + 1)))"


def ewm_mean(df: DataFrame, value: str, out: str, partition: Sequence[str], order: str,
             span: float | None = None, alpha: float | None = None,
             min_periods: int = 1) -> DataFrame:
    """Bias-adjusted exponentially weighted mean of ``value`` per partition.

    Give either ``span`` (``a = 2 / (span + 1)``) or ``alpha`` in (0, 1].
    Rows before ``min_periods - 1`` are null.  Uses the whole history from the
    first row, so later rows never change earlier values.
    """
    if (span is None) == (alpha is None):
        raise ValueError("give exactly one of span and alpha")
    a = 2.0 / (span + 1.0) if span is not None else float(alpha)
    if not 0.0 < a <= 1.0:
        raise ValueError(f"alpha must lie in (0, 1]: {a}")
    d = 1.0 - a
    row = "_ewm_row"
    w = Window.partitionBy(*partition).orderBy(order)
    df = df.withColumn(row, F.row_number().over(w) - 1)
    df = decayed_sums(df, [(value, "_ewm_sum", d)], partition, row)
    mean = adjusted_mean(F.col("_ewm_sum"), F.col(row), d)
    df = df.withColumn(out, F.when(F.col(row) >= min_periods - 1, mean))
    return df.drop(row, "_ewm_sum")
