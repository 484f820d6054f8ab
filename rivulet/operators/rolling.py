"""Rolling keyed aggregates: one output row per input row, in key order.

A keyed stream aggregate such as a running sum emits, for every record, the
aggregate over the key's records up to and including it. On a DataFrame the
arrival order is an explicit column (``order_by``), unique within a key.

Plan at scale
-------------
A plain ``Window.partitionBy(key).orderBy(order)`` sends every record of a
key to one task; with few keys (twelve months) or one hot key that is one
task holding a large share of the data. ``running`` instead computes a
parallel prefix scan:

1. Each row gets a bucket ``floor(order / bucket_width)``, so a
   ``(key, bucket)`` group holds at most ``bucket_width`` order positions.
2. Per ``(key, bucket)`` a summary row holds the bucket's partial
   aggregates (partial aggregation happens map-side before the shuffle).
3. A window over the small summary table gives, per ``(key, bucket)``,
   the combined aggregate of all *earlier* buckets of the key.
4. A window per ``(key, bucket)`` ordered by ``order_by`` computes the
   running values within the bucket, and joining the summaries on
   ``(key, bucket)`` adds the earlier buckets' share.

The row side is shuffled once, by ``(key, bucket)``; the join reuses that
partitioning. The summary table has one row per non-empty
``(key, bucket)``; adaptive execution broadcasts it only when its measured
size is under the broadcast threshold.

Every aggregate here is decomposable (sum, count, min, max, first row,
arg-min, arg-max, last known value), which is what makes the split exact. Arbitrary
user-supplied reduce and fold functions live in ``rivulet.functions.udf``.

The same machinery runs on streams: ``initial`` takes a per-key state table
(the ``state`` output of an earlier call) that acts as a bucket before all
others, which is how ``rivulet.streaming`` carries accumulators across
micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20
_MIN_LONG = -(1 << 63)
_BUCKET = "_rv_bucket"
_KEY = "_rv_key"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _add_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


class Agg:
    """One running aggregate; ``name`` is its output column.

    With ``exclusive`` the value covers the rows strictly before each row.
    """

    exclusive = False

    def __init__(self, name: str):
        self.name = name

    def bucket(self, order: Column) -> Column:  # aggregate over one (key, bucket)
        raise NotImplementedError

    def prefix(self, c: Column, w: Window) -> Column:  # earlier buckets' summaries
        raise NotImplementedError

    def total(self, c: Column, bucket: Column) -> Column:  # all summaries of a key
        raise NotImplementedError

    def local(self, order: Column, w: Window) -> Column:  # running within the bucket
        raise NotImplementedError

    def combine(self, prefix: Column, local: Column) -> Column:
        raise NotImplementedError

    def finish(self, c: Column) -> Column:
        return c


class Sum(Agg):
    """Running sum; integer inputs sum in 64 bits."""

    def __init__(self, name: str, value: str | Column):
        super().__init__(name)
        self.value = _col(value)

    def bucket(self, order):
        return F.sum(self.value)

    def prefix(self, c, w):
        return F.sum(c).over(w)

    def total(self, c, bucket):
        return F.sum(c)

    def local(self, order, w):
        return F.sum(self.value).over(w)

    def combine(self, prefix, local):
        return _add_nullable(prefix, local)


class Count(Agg):
    """Running count of rows (or of non-null ``value``)."""

    def __init__(self, name: str, value: str | Column | None = None):
        super().__init__(name)
        self.value = F.lit(1) if value is None else _col(value)

    def bucket(self, order):
        return F.count(self.value)

    def prefix(self, c, w):
        return F.sum(c).over(w)

    def total(self, c, bucket):
        return F.sum(c)

    def local(self, order, w):
        return F.count(self.value).over(w)

    def combine(self, prefix, local):
        return F.coalesce(prefix, F.lit(0)) + local


class Min(Agg):
    def __init__(self, name: str, value: str | Column):
        super().__init__(name)
        self.value = _col(value)

    def bucket(self, order):
        return F.min(self.value)

    def prefix(self, c, w):
        return F.min(c).over(w)

    def total(self, c, bucket):
        return F.min(c)

    def local(self, order, w):
        return F.min(self.value).over(w)

    def combine(self, prefix, local):
        return F.least(prefix, local)


class Max(Min):
    def __init__(self, name: str, value: str | Column, exclusive: bool = False):
        super().__init__(name, value)
        self.exclusive = exclusive

    def bucket(self, order):
        return F.max(self.value)

    def prefix(self, c, w):
        return F.max(c).over(w)

    def total(self, c, bucket):
        return F.max(c)

    def local(self, order, w):
        return F.max(self.value).over(w)

    def combine(self, prefix, local):
        return F.greatest(prefix, local)


class Last(Agg):
    """The last known value: that of the latest row whose ``value`` is not null."""

    def __init__(self, name: str, value: str | Column, exclusive: bool = False):
        super().__init__(name)
        self.value = _col(value)
        self.exclusive = exclusive

    def bucket(self, order):
        return F.max_by(self.value, F.when(self.value.isNotNull(), order))

    def prefix(self, c, w):
        return F.last(c, ignorenulls=True).over(w)

    def total(self, c, bucket):
        return F.max_by(c, F.when(c.isNotNull(), bucket))

    def local(self, order, w):
        return F.last(self.value, ignorenulls=True).over(w)

    def combine(self, prefix, local):
        return F.coalesce(local, prefix)


class First(Agg):
    """Columns of the key's first row (as a struct), whatever follows."""

    def __init__(self, name: str, *cols: str):
        super().__init__(name)
        self.cols = cols

    def _struct(self):
        return F.struct(*[F.col(c) for c in self.cols])

    def bucket(self, order):
        return F.min_by(self._struct(), order)

    def prefix(self, c, w):
        return F.first(c).over(w)

    def total(self, c, bucket):
        return F.min_by(c, bucket)

    def local(self, order, w):
        return F.first(self._struct()).over(w)

    def combine(self, prefix, local):
        return F.coalesce(prefix, local)


class MinBy(Agg):
    """The whole row holding the least ``value`` so far, earliest on ties.

    The result is a struct ``(value, order, *cols)`` of the winning row.
    Rows with a null ``value`` never win.
    """

    _pick = staticmethod(F.min)
    _merge = staticmethod(F.least)
    _sign = 1

    def __init__(self, name: str, value: str | Column, *cols: str):
        super().__init__(name)
        self.value = _col(value)
        self.cols = cols

    def _struct(self, order: Column) -> Column:
        # Ordering is (value, order) for the minimum; the maximum negates
        # the order so that the earliest row also wins its ties.
        return F.when(self.value.isNotNull(), F.struct(
            self.value.alias("value"), (order * self._sign).alias("order"),
            *[F.col(c) for c in self.cols]))

    def bucket(self, order):
        return self._pick(self._struct(order))

    def prefix(self, c, w):
        return self._pick(c).over(w)

    def total(self, c, bucket):
        return self._pick(c)

    def local(self, order, w):
        return self._pick(self._struct(order)).over(w)

    def combine(self, prefix, local):
        return self._merge(prefix, local)

    def finish(self, c):
        return F.when(c.isNotNull(), F.struct(
            c["value"].alias("value"), (c["order"] * self._sign).alias("order"),
            *[c[x].alias(x) for x in self.cols]))


class MaxBy(MinBy):
    """The whole row holding the greatest ``value`` so far, earliest on ties."""

    _pick = staticmethod(F.max)
    _merge = staticmethod(F.greatest)
    _sign = -1


def _names(key: str | Column | Sequence[str] | None) -> list[str]:
    if key is None:
        return []
    if isinstance(key, (str, Column)):
        return [key]
    return list(key)


def _key_names(key) -> list[Column]:
    """The key columns a result keeps (expression keys are not kept)."""
    return [F.col(k) for k in _names(key) if isinstance(k, str)]


def _key_columns(df: DataFrame, key) -> tuple[DataFrame, list[str]]:
    """Key column names, adding a column for each key given as an expression."""
    names = []
    for i, k in enumerate(_names(key)):
        if isinstance(k, str):
            names.append(k)
        else:
            name = f"_rv_k{i}"
            df = df.withColumn(name, k)
            names.append(name)
    return df, names


def running(df: DataFrame, key, order_by: str | Sequence[str], aggs: Sequence[Agg],
            bucket_width: int = DEFAULT_BUCKET_WIDTH,
            initial: DataFrame | None = None,
            with_state: bool = False, bucket: str | None = None):
    """Add one column per aggregate with its running value for every row.

    ``key`` is a column name, a Column expression (a key selector), or a
    list of either (``None`` for one global sequence); null keys form their
    own group. ``order_by`` is a numeric
    column, unique within a key, or a list of columns whose first is
    numeric (buckets follow the first; arg-min and arg-max need a single
    column). ``initial`` is an optional per-key state table (key columns
    plus one column per aggregate, as returned with ``with_state=True``)
    that precedes every row. ``bucket`` names a long column to use as the
    bucket instead of ``order div bucket_width``; it must never decrease
    along the order (for example the partition id after
    ``repartitionByRange`` on the order). With ``with_state`` the result
    is ``(rows, state)`` where ``state`` holds each key's totals.
    """
    base = [F.col(c) for c in df.columns]
    keyed, keys = _key_columns(df, key)
    orders = [order_by] if isinstance(order_by, str) else list(order_by)
    order = F.col(orders[0]) if len(orders) == 1 else F.struct(*orders)
    # Integer division keeps the bucket exact and monotone in the order.
    bucket_expr = (F.col(bucket).cast("long") if bucket is not None
                   else F.expr(f"`{orders[0]}` div {int(bucket_width)}").cast("long"))
    rows = keyed.withColumn(_BUCKET, bucket_expr)
    # The key travels as one struct column: structs with null fields compare
    # equal in joins, so null keys group and join like any other key, and a
    # plain equi-join on (key, bucket) can reuse the rows' partitioning.
    if keys:
        rows = rows.withColumn(_KEY, F.struct(*[F.col(k) for k in keys]))
    part = [_KEY, _BUCKET] if keys else [_BUCKET]

    summaries = rows.groupBy(*part).agg(*[a.bucket(order).alias(a.name) for a in aggs])
    if initial is not None:
        key_struct = [F.struct(*[F.col(k) for k in keys]).alias(_KEY)] if keys else []
        summaries = summaries.unionByName(
            initial.select(*key_struct, F.lit(_MIN_LONG).alias(_BUCKET),
                           *[F.col(a.name) for a in aggs]))

    prev_spec = Window.partitionBy(*part[:-1]) if keys else Window.partitionBy()
    w_prev = prev_spec.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summaries.select(
        *part, *[a.prefix(F.col(a.name), w_prev).alias(f"_rv_p_{a.name}") for a in aggs])

    w_local = Window.partitionBy(*part).orderBy(*orders).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    w_before = Window.partitionBy(*part).orderBy(*orders).rowsBetween(
        Window.unboundedPreceding, -1)
    # Running values within each (key, bucket) first; the rows are shuffled
    # once, by (key, bucket), and the join with the summaries keeps that
    # partitioning. Each step is its own projection so every window value
    # is computed once and referenced by name afterwards.
    local = rows.select(
        *base, *[F.col(c) for c in part],
        *[a.local(order, w_before if a.exclusive else w_local).alias(f"_rv_l_{a.name}")
          for a in aggs])
    joined = local.join(prefix, part, "left")
    combined = joined.select(
        *base, *[a.combine(F.col(f"_rv_p_{a.name}"), F.col(f"_rv_l_{a.name}")).alias(a.name)
                 for a in aggs])
    out = combined.select(*base, *[a.finish(F.col(a.name)).alias(a.name) for a in aggs])

    if not with_state:
        return out
    totals = summaries.groupBy(*part[:-1]).agg(
        *[a.total(F.col(a.name), F.col(_BUCKET)).alias(a.name) for a in aggs])
    state = totals.select(*[F.col(f"{_KEY}.{k}").alias(k) for k in keys],
                          *[F.col(a.name) for a in aggs])
    return out, state


# --- Typical uses -----------------------------------------------------------

def running_average(df: DataFrame, key, order_by: str, value: str, out: str = "avg",
                    **kw) -> DataFrame:
    """Exact 64-bit running sum divided by the running count, as a double."""
    r = running(df, key, order_by, [Sum("_s", F.col(value).cast("long")), Count("_n", value)],
                **kw)
    return r.withColumn(out, F.col("_s").cast("double") / F.col("_n")).drop("_s", "_n")
