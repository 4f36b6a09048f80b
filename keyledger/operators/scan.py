"""Ordered scans within keys that stay parallel when one key is huge.

Most log rules look at a key's rows in order: the previous row, the next row,
a running count or the last value seen.  A plain window partitioned by the key
sends all of a key's rows to one task, and when one key holds a large share of
a table that task holds up the whole job.

:class:`KeyedScan` cuts every key into chunks of about
``keyledger.scan.rowsPerChunk`` rows, at places taken from a small random sample
of the table, so chunks are even also where a key's rows come in bursts.  A key
with fewer rows is one chunk.  Windows then run per ``(key, chunk)``.  What a
chunk needs from the chunks before or after it (the last row, a running total,
the last non-null value) is computed from a summary with one row per chunk of
the cut keys, and joined back.

Cuts and summaries are broadcast.  Both have about one row for every
``rowsPerChunk`` rows of the table: half a million for a million million rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_CHUNK_CONF = "keyledger.scan.rowsPerChunk"
DEFAULT_ROWS_PER_CHUNK = 2_000_000
SAMPLES_PER_CHUNK = 64

CHUNK = "_chunk"
SPLIT = "_split"


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _numeric(df: DataFrame, name: str) -> Column:
    """The order column as a number whose order matches the column's order."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(name)).cast("double")
    if isinstance(dtype, T.BooleanType):
        return F.col(name).cast("int").cast("double")
    return F.col(name).cast("double")


def _cuts(src: DataFrame, key: list[str], order0: str, per_chunk: int) -> list[tuple]:
    """For every key with more than about ``per_chunk`` rows: the key and where to cut its order column."""
    share = min(1.0, SAMPLES_PER_CHUNK / per_chunk)
    step = max(1, round(share * per_chunk))
    sample = src.select(*key, _numeric(src, order0).alias("_o"))
    if share < 1:
        sample = sample.sample(share, seed=1)
    places = sample.groupBy(*key).agg(F.sort_array(F.collect_list("_o")).alias("_at")).filter(F.size("_at") > step)
    cuts = F.transform(F.sequence(F.lit(step), F.size("_at") - 1, F.lit(step)), lambda i: F.get("_at", i))
    return [tuple(r) for r in places.select(*key, F.array_distinct(cuts).alias("_cuts")).collect()]


class KeyedScan:
    """A frame prepared for ordered scans within ``key`` by ``order``.

    ``order`` lists columns sorted ascending; together they must give a total
    order within a key for results to be deterministic.  The first one decides
    chunk ranges, so rows equal in it always share a chunk.  Each method adds
    columns and returns the scan, so calls chain; :meth:`result` returns the
    frame without the helper columns.

    ``bound`` is an optional cheaper frame to sample instead of ``df``, with
    the key columns and the first order column: typically the raw table that
    ``df`` was cleaned from.  Its count per key must be at least ``df``'s, so a
    key that is not large in ``bound`` is not large in ``df``.  Sampling a
    two-column projection of a parquet table avoids computing ``df`` twice.
    """

    def __init__(self, df: DataFrame, key: str | Sequence[str], order: str | Sequence[str],
                 split_chunks: int | None = None, bound: DataFrame | None = None):
        self.key = _names(key)
        self.order = _names(order)
        if split_chunks is None:
            df, split_chunks = self._assign_chunks(df, bound)
        self.df = df
        self.split_chunks = split_chunks

    # ------------------------------------------------------------------ setup
    def _assign_chunks(self, df: DataFrame, bound: DataFrame | None) -> tuple[DataFrame, int]:
        """Add the chunk of each row; chunks of a key are numbered in its order.

        All cuts lie on one line, so one binary search places a row: the ``i``-th
        cut key starts at ``3 * i``, and its cuts are spread from ``3 * i + 1`` to
        ``3 * i + 2``.
        """
        per_chunk = int(df.sparkSession.conf.get(ROWS_PER_CHUNK_CONF, str(DEFAULT_ROWS_PER_CHUNK)))
        src = df if bound is None else bound
        cuts = _cuts(src, self.key, self.order[0], per_chunk)
        if not cuts:
            return df.withColumn(CHUNK, F.lit(0).cast("long")).withColumn(SPLIT, F.lit(False)), 0
        starts, line = [], {float("inf")}
        for i, (*key, places) in enumerate(cuts):
            start, low, width = 3.0 * i, places[0], (places[-1] - places[0]) or 1.0
            starts.append((*key, start, low, width))
            line.update([start, *(start + 1.0 + (place - low) / width for place in places)])
        names = [f"_hk{i}" for i in range(len(self.key))]
        schema = T.StructType(
            [T.StructField(n, src.schema[k].dataType) for n, k in zip(names, self.key)]
            + [T.StructField(n, T.DoubleType()) for n in ("_start", "_low", "_width")])
        keys = F.broadcast(df.sparkSession.createDataFrame(starts, schema))
        cond = [df[k].eqNullSafe(keys[n]) for n, k in zip(names, self.key)]
        order = _numeric(df, self.order[0])
        place = F.when(order >= F.col("_low"), F.col("_start") + 1.0
                       + F.least((order - F.col("_low")) / F.col("_width"), F.lit(1.0))).otherwise(F.col("_start"))
        search = Bucketizer(splits=sorted(line), inputCol="_place", outputCol=CHUNK, handleInvalid="keep")
        out = (search.transform(df.join(keys, cond, "left").withColumn("_place", place))
               .withColumn(CHUNK, F.col(CHUNK).cast("long"))
               .withColumn(SPLIT, F.col("_start").isNotNull())
               .drop(*names, "_start", "_low", "_width", "_place"))
        return out, len(line) - 1

    def derive(self, df: DataFrame) -> KeyedScan:
        """A scan over a frame derived from this one (it keeps the chunk columns)."""
        scan = KeyedScan(df, self.key, self.order, split_chunks=self.split_chunks)
        return scan

    def reorder(self, order: str | Sequence[str]) -> KeyedScan:
        """The same chunking with more sort columns after the chunking column."""
        order = _names(order)
        if order[0] != self.order[0]:
            raise ValueError("a derived order must start with the chunking column")
        return KeyedScan(self.df, self.key, order, split_chunks=self.split_chunks)

    # ---------------------------------------------------------------- windows
    def _window(self, reverse: bool = False) -> Window:
        cols = [F.col(c).desc() for c in self.order] if reverse else [F.col(c) for c in self.order]
        return Window.partitionBy(*self.key, CHUNK).orderBy(*cols)

    def _chunk_window(self, reverse: bool = False) -> Window:
        c = F.col(CHUNK).desc() if reverse else F.col(CHUNK)
        return Window.partitionBy(*self.key).orderBy(c)

    def _order_struct(self) -> Column:
        return F.struct(*[F.col(c) for c in self.order])

    def _summary_source(self) -> DataFrame:
        return self.df.filter(F.col(SPLIT))

    def _attach(self, df: DataFrame, summary: DataFrame, carry: Sequence[str]) -> DataFrame:
        """Left-join per-chunk carry columns onto the rows of split keys."""
        renamed = summary.select(
            *[F.col(k).alias(f"_sk{i}") for i, k in enumerate(self.key)],
            F.col(CHUNK).alias("_sc"), *carry)
        renamed = F.broadcast(renamed)
        cond = [df[k].eqNullSafe(renamed[f"_sk{i}"]) for i, k in enumerate(self.key)]
        cond.append(df[CHUNK] == renamed["_sc"])
        return df.join(renamed, cond, "left").drop(
            *[f"_sk{i}" for i in range(len(self.key))], "_sc")

    # ----------------------------------------------------------------- scans
    def _neighbour(self, cols: Sequence[str], names: Sequence[str], forward: bool) -> KeyedScan:
        s = F.struct(*[F.col(c) for c in cols])
        w = self._window()
        local = F.lead(s).over(w) if forward else F.lag(s).over(w)
        df = self.df.withColumn("_nb", local)
        if self.split_chunks:
            pick = F.min_by(s, self._order_struct()) if forward else F.max_by(s, self._order_struct())
            edge = self._summary_source().groupBy(*self.key, CHUNK).agg(pick.alias("_edge"))
            wc = self._chunk_window()
            near = F.lead("_edge").over(wc) if forward else F.lag("_edge").over(wc)
            summary = edge.select(*self.key, CHUNK, near.alias("_nbc"))
            df = self._attach(df, summary, ["_nbc"])
            df = df.withColumn("_nb", F.coalesce("_nb", "_nbc")).drop("_nbc")
        for c, n in zip(cols, names):
            df = df.withColumn(n, F.col("_nb").getField(c))
        self.df = df.drop("_nb")
        return self

    def prev(self, cols: str | Sequence[str], names: str | Sequence[str] | None = None) -> KeyedScan:
        """Add the previous row's values of ``cols`` (null on a key's first row)."""
        cols = _names(cols)
        names = _names(names) if names is not None else [f"prev_{c}" for c in cols]
        return self._neighbour(cols, names, forward=False)

    def next(self, cols: str | Sequence[str], names: str | Sequence[str] | None = None) -> KeyedScan:
        """Add the next row's values of ``cols`` (null on a key's last row)."""
        cols = _names(cols)
        names = _names(names) if names is not None else [f"next_{c}" for c in cols]
        return self._neighbour(cols, names, forward=True)

    def running(self, expr: Column, name: str, how: str = "sum", inclusive: bool = True,
                reverse: bool = False) -> KeyedScan:
        """Add a running ``sum`` or ``max`` of ``expr`` over the rows so far.

        ``inclusive`` counts the current row; ``reverse`` runs from a key's
        last row backwards.  An empty sum is 0 and an empty max is null.
        """
        agg = {"sum": F.sum, "max": F.max}[how]
        frame_end = Window.currentRow if inclusive else -1
        local = agg(expr).over(self._window(reverse).rowsBetween(Window.unboundedPreceding, frame_end))
        df = self.df.withColumn("_run", local)
        if self.split_chunks:
            totals = self._summary_source().groupBy(*self.key, CHUNK).agg(agg(expr).alias("_tot"))
            wc = self._chunk_window(reverse).rowsBetween(Window.unboundedPreceding, -1)
            summary = totals.select(*self.key, CHUNK, agg("_tot").over(wc).alias("_runc"))
            df = self._attach(df, summary, ["_runc"])
            if how == "sum":
                df = df.withColumn("_run", F.coalesce("_run", F.lit(0)) + F.coalesce("_runc", F.lit(0)))
            else:
                df = df.withColumn("_run", F.greatest("_run", "_runc"))
            df = df.drop("_runc")
        elif how == "sum":
            df = df.withColumn("_run", F.coalesce("_run", F.lit(0)))
        self.df = df.withColumnRenamed("_run", name)
        return self

    def position(self, name: str, reverse: bool = False) -> KeyedScan:
        """Add a 1-based row number within the key (from the last row if ``reverse``)."""
        return self.running(F.lit(1).cast("long"), name, "sum", True, reverse)

    def carry(self, expr: Column, name: str, inclusive: bool = True,
              reverse: bool = False) -> KeyedScan:
        """Add the last non-null value of ``expr`` at or before each row.

        With ``reverse`` the scan runs from a key's last row backwards, giving
        the first non-null value at or after each row.
        """
        frame_end = Window.currentRow if inclusive else -1
        w = self._window(reverse).rowsBetween(Window.unboundedPreceding, frame_end)
        df = self.df.withColumn("_car", F.last(expr, ignorenulls=True).over(w))
        if self.split_chunks:
            pick = F.min_by if reverse else F.max_by
            last = pick(expr, F.when(expr.isNotNull(), self._order_struct()))
            tails = self._summary_source().groupBy(*self.key, CHUNK).agg(last.alias("_tail"))
            wc = self._chunk_window(reverse).rowsBetween(Window.unboundedPreceding, -1)
            summary = tails.select(*self.key, CHUNK,
                                   F.last("_tail", ignorenulls=True).over(wc).alias("_carc"))
            df = self._attach(df, summary, ["_carc"])
            df = df.withColumn("_car", F.coalesce("_car", "_carc")).drop("_carc")
        self.df = df.withColumnRenamed("_car", name)
        return self

    def result(self) -> DataFrame:
        """The frame with the added columns and without the chunk helpers."""
        return self.df.drop(CHUNK, SPLIT)
