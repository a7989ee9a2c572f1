"""Top-N and last-N row selection per group."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName
from fleetgauge.primitives.crowding import reduce_groups


def top_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``pos``.

    For ``n`` up to 1,000, Spark applies the limit in every task before the shuffle, so a skewed
    group shuffles no more rows than any other.
    """
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("pos", pos).filter(F.col("pos") <= n)


def last_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows of each group; ``pos`` is 1 for the final row.

    The input is counted first and repartitioned if needed, so no task sorts a large part of a log.
    """
    select_latest = partial(
        top_rows, keys=keys, order=[F.desc(name) for name in order], n=n
    )
    return reduce_groups(rows, keys, order, select_latest)
