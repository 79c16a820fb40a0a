"""Exact global row positions and running totals without pulling rows into one task.

A global order is produced by Spark's range-partitioned sort.  Each sorted partition tags its rows with
``monotonically_increasing_id`` (partition index in the upper bits, position in the partition in the lower
33 bits); the per-partition row counts are a table with one row per partition, whose prefix sums are
broadcast back as offsets.  The tagged frame is checkpointed to the cluster's checkpoint folder first, so
the ids cannot change between the two uses, even when an executor is lost and a task is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from rollcast.session import checkpoint_root, work_path
from rollcast.sources import io

_LOW_BITS = (1 << 33) - 1


def _tagged(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("__part", F.shiftright(F.col("__mid"), 33))
    return tagged.checkpoint(eager=True)


def _offsets(tagged: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """One row per sorted partition: rows and column totals before it.  Bounded by the partition count."""
    per = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), *[F.sum(c).alias(f"__s_{c}") for c in sums])
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    cols = {"__off": F.coalesce(F.sum("__n").over(before), F.lit(0))}
    for c in sums:
        cols[f"__o_{c}"] = F.coalesce(F.sum(f"__s_{c}").over(before), F.lit(0))
    return per.withColumns(cols).select("__part", "__off", *[f"__o_{c}" for c in sums])


def row_positions(df: DataFrame, order: Sequence[Column | str], out: str = "pos") -> DataFrame:
    """``df`` with ``out`` = 0-based position in the global order ``order`` (which should end with a unique key)."""
    tagged = _tagged(df, order)
    offsets = _offsets(tagged)
    joined = tagged.join(F.broadcast(offsets), "__part")
    pos = F.col("__off") + F.col("__mid").bitwiseAND(F.lit(_LOW_BITS))
    return joined.withColumn(out, pos.cast("bigint")).drop("__mid", "__part", "__off")


def running_totals(df: DataFrame, order: Sequence[Column | str], sums: Sequence[str], prefix: str = "cum_"
                   ) -> DataFrame:
    """``df`` with ``cum_<c>`` = sum of ``c`` over this row and every row before it in ``order``.

    Within a partition the running sum is a window over that partition's rows only; across partitions the
    broadcast offsets add the totals of all earlier partitions.
    """
    tagged = _tagged(df, order)
    offsets = _offsets(tagged, sums)
    within = Window.partitionBy("__part").orderBy("__mid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = tagged.withColumns({f"__r_{c}": F.sum(c).over(within) for c in sums})
    joined = run.join(F.broadcast(offsets), "__part")
    cols = {f"{prefix}{c}": F.col(f"__o_{c}") + F.col(f"__r_{c}") for c in sums}
    return joined.withColumns(cols).drop("__mid", "__part", "__off", *[f"__o_{c}" for c in sums],
                                         *[f"__r_{c}" for c in sums])


class GlobalOrder:
    """The rows at given positions of a global order, found without sorting the rows.

    ``order`` are numbers or dates, ascending, NULL first, that together tell rows apart.  They alone are stored.  A
    position is then narrowed down by histograms of at most ``cells`` ranges, until ``fetched`` keys or fewer are left to
    look at.
    """

    def __init__(self, df: DataFrame, order: Sequence[Column | str], cells: int = 4096, fetched: int = 10_000):
        columns = [F.col(c) if isinstance(c, str) else c for c in order]
        types = [f.dataType for f in df.select(*[c.alias(f"k{i}") for i, c in enumerate(columns)]).schema.fields]
        self.columns = [F.unix_date(c).cast("bigint") if isinstance(t, DateType)
                        else c.cast("bigint" if isinstance(t, IntegralType) else "double") for c, t in zip(columns, types)]
        self.names = [f"k{i}" for i in range(len(columns))]
        path = work_path(df.sparkSession, "order")
        io.write_parquet(df.select(*[c.alias(n) for c, n in zip(self.columns, self.names)]), path)
        self.keys = df.sparkSession.read.parquet(path)
        self.rows = self.keys.count()
        self.cells, self.fetched = cells, fetched
        self._known: dict[tuple, list] = {}  # what earlier searches have read, by the ranges they had come to

    def _histogram(self, rows: DataFrame, name: str) -> list:
        """``low, high, n`` of ranges of a column in order; NULL is a range of its own."""
        low, high = rows.agg(F.min(name), F.max(name)).first()
        if low is None or low == high:
            cell = F.col(name).isNotNull().cast("bigint")
        else:
            exact = "double" if isinstance(low, float) else "decimal(20,0)"
            share = (F.col(name).cast(exact) - F.lit(low).cast(exact)).cast("double") / float(high - low)
            cell = F.when(F.col(name).isNotNull(), F.least(F.floor(share * self.cells), F.lit(self.cells - 1)))
        counts = rows.groupBy(cell.alias("cell")).agg(F.min(name), F.max(name), F.count(F.lit(1)))
        return [tuple(r)[1:] for r in counts.orderBy(F.col("cell").asc_nulls_first(), F.min(name).asc_nulls_first()).collect()]

    def key_at(self, position: int) -> tuple:
        """The order's values in the row at a 0-based position, dates as days since 1970."""
        rows, left, seen, key = self.keys, self.rows, (), []
        for name in self.names:
            while True:
                if left <= self.fetched:
                    if seen not in self._known:
                        self._known[seen] = [tuple(r) for r in rows.orderBy(*self.names).collect()]
                    return self._known[seen][position]
                if seen not in self._known:
                    self._known[seen] = self._histogram(rows, name)
                for low, high, left in self._known[seen]:
                    if position < left:
                        break
                    position -= left
                seen += ((name, low, high),)
                if low == high:
                    rows = rows.where(F.col(name).eqNullSafe(F.lit(low)))
                    key.append(low)
                    break
                rows = rows.where(F.col(name).between(low, high))
        return tuple(key)

    def band(self, positions: Sequence[int]) -> Column:
        """For rows of the ordered frame: how many of the ascending ``positions`` are at or before the row's own."""
        return sum((F.when(self._before(p), 0).otherwise(1) for p in positions), F.lit(0))

    def _before(self, position: int) -> Column:
        if not 0 < position < self.rows:
            return F.lit(position > 0)
        before = F.lit(False)
        for column, value in reversed(list(zip(self.columns, self.key_at(position)))):
            same = column.eqNullSafe(F.lit(value)) & before
            before = same if value is None else F.coalesce(column < F.lit(value), F.lit(True)) | same
        return before
