"""Jobs over sale records (``profit_records``) keyed by month.

Every rolling job reads the records in arrival order (``seq``), keys them by
``month`` exactly as stored (so ``june`` and ``June `` are keys of their own)
and skips records whose month or profit is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import rolling as R
from rivulet.sources.sinks import tuple_line
from rivulet.sources.tables import read_table

KEY = "month"
ORDER = "seq"
LABELS = ("category", "product")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that take part in the keyed jobs: month and profit present."""
    return (read_table(spark, data_dir, "profit_records")
            .filter(F.col("month").isNotNull() & F.col("profit").isNotNull())
            .select("seq", "month", "category", "product", "profit"))


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-field record shape the profit jobs use, plus a count of one."""
    return (read_table(spark, data_dir, "profit_records")
            .select("seq", "month", "category", "product", "profit",
                    F.lit(1).cast("int").alias("one")))


# Each rolling job is a list of running aggregates plus a projection of the
# result; the batch job and its stream form share both.

def _first_labels(r: DataFrame) -> list:
    return [F.col("first.category").alias("category"), F.col("first.product").alias("product")]


def _average_aggs():
    return [R.Sum("_s", F.col("profit").cast("long")), R.Count("_n")]


def _average_finish(r):
    return r.select("seq", "month", (F.col("_s").cast("double") / F.col("_n")).alias("avg_profit"))


def _sum_aggs():
    return [R.First("first", *LABELS), R.Sum("_sum", F.col("profit").cast("long"))]


def _sum_finish(r):
    return r.select("seq", "month", *_first_labels(r), F.col("_sum").alias("profit"))


def _min_aggs():
    return [R.First("first", *LABELS), R.Min("_ext", "profit")]


def _max_aggs():
    return [R.First("first", *LABELS), R.Max("_ext", "profit")]


def _extreme_finish(r):
    return r.select("seq", "month", *_first_labels(r), F.col("_ext").alias("profit"))


def _min_by_aggs():
    return [R.MinBy("_win", "profit", *LABELS)]


def _max_by_aggs():
    return [R.MaxBy("_win", "profit", *LABELS)]


def _by_finish(r):
    return r.select("seq", "month", F.col("_win.order").alias("winner_seq"),
                    F.col("_win.category").alias("category"),
                    F.col("_win.product").alias("product"),
                    F.col("_win.value").alias("profit"))


def _reduce_aggs():
    return [R.First("first", *LABELS), R.Sum("profit_sum", F.col("profit").cast("long")),
            R.Count("n")]


def _reduce_finish(r):
    return r.select("seq", "month", *_first_labels(r), "profit_sum", "n")


def _fold_aggs():
    return [R.Sum("profit_sum", F.col("profit").cast("long")), R.Count("n")]


def _fold_finish(r):
    return r.select("seq", "month", "category", "profit_sum", "n")


def report_aggs() -> list[R.Agg]:
    return [R.First("first", *LABELS), R.Sum("sum_profit", F.col("profit").cast("long")),
            R.Min("min_profit", "profit"), R.MinBy("min_by", "profit", *LABELS),
            R.Max("max_profit", "profit"), R.MaxBy("max_by", "profit", *LABELS)]


def report_select(r: DataFrame) -> DataFrame:
    return r.select("seq", "month",
                    F.col("first.category").alias("first_category"),
                    F.col("first.product").alias("first_product"),
                    "sum_profit", "min_profit",
                    F.col("min_by.product").alias("min_by_product"),
                    "max_profit",
                    F.col("max_by.product").alias("max_by_product"))


def _count_trigger_aggs():
    return [R.Count("n"), R.Sum("profit_sum", F.col("profit").cast("long")),
            R.First("first", *LABELS)]


def _count_trigger_finish(r):
    return (r.filter(F.col("n") % TRIGGER_EVERY == 0)
            .select("month", "n", "seq", *_first_labels(r), "profit_sum"))


TRIGGER_EVERY = 5

# name: (running aggregates, projection of the result)
ROLLING = {
    "running_average": (_average_aggs, _average_finish),
    "rolling_sum": (_sum_aggs, _sum_finish),
    "rolling_min": (_min_aggs, _extreme_finish),
    "rolling_max": (_max_aggs, _extreme_finish),
    "rolling_min_by": (_min_by_aggs, _by_finish),
    "rolling_max_by": (_max_by_aggs, _by_finish),
    "rolling_reduce": (_reduce_aggs, _reduce_finish),
    "rolling_fold": (_fold_aggs, _fold_finish),
    "rolling_report": (report_aggs, report_select),
    "count_trigger": (_count_trigger_aggs, _count_trigger_finish),
}


def rolling(df: DataFrame, name: str, **kw) -> DataFrame:
    """Run the rolling job ``name`` over (filtered) sale records ``df``."""
    aggs, finish = ROLLING[name]
    return finish(R.running(df, KEY, ORDER, aggs(), **kw))


def running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average profit per month so far, for every record."""
    return rolling(sales(spark, data_dir), "running_average")


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running profit sum per month with the month's first labels."""
    return rolling(sales(spark, data_dir), "rolling_sum")


def rolling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running minimum profit per month with the month's first labels."""
    return rolling(sales(spark, data_dir), "rolling_min")


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum profit per month with the month's first labels."""
    return rolling(sales(spark, data_dir), "rolling_max")


def rolling_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, the month's record with the least profit so far (earliest on ties)."""
    return rolling(sales(spark, data_dir), "rolling_min_by")


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, the month's record with the greatest profit so far (earliest on ties)."""
    return rolling(sales(spark, data_dir), "rolling_max_by")


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce seeded by the month's first record: adds profit and a count."""
    return rolling(sales(spark, data_dir), "rolling_reduce")


def rolling_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold into the latest labels, a profit sum and a count."""
    return rolling(sales(spark, data_dir), "rolling_fold")


def key_by_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running profit sum keyed by the composite (month, category)."""
    r = R.running(sales(spark, data_dir), ["month", "category"], ORDER,
                  [R.Sum("profit_sum", F.col("profit").cast("long")), R.Count("n")])
    return r.select("seq", "month", "category", "profit_sum", "n")


def rolling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rolling aggregates of one record stream, computed together.

    One shuffle and one window serve all five (sum, min, min-by, max,
    max-by); ``report_lines`` gives the five text outputs.
    """
    return rolling(sales(spark, data_dir), "rolling_report")


def report_lines(r: DataFrame) -> dict[str, DataFrame]:
    """The report's five text outputs from its running columns.

    One ``(month,category,product,profit)`` line per record in each: the
    sum, min and max outputs carry the month's first labels, the min-by
    and max-by outputs the labels of the winning record.
    """
    first = [F.col("month"), F.col("first.category"), F.col("first.product")]

    def lines(*cols):
        return r.select("seq", tuple_line(*cols).alias("line"))

    return {
        "sum": lines(*first, F.col("sum_profit")),
        "min": lines(*first, F.col("min_profit")),
        "min_by": lines(F.col("month"), F.col("min_by.category"), F.col("min_by.product"),
                        F.col("min_by.value")),
        "max": lines(*first, F.col("max_profit")),
        "max_by": lines(F.col("month"), F.col("max_by.category"), F.col("max_by.product"),
                        F.col("max_by.value")),
    }


def write_tuple_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rolling sums as ``(month,category,product,sum)`` lines, read back."""
    from rivulet.session import work_dir
    from rivulet.sources.sinks import read_text_lines
    from rivulet.sources.sinks import write_tuple_text as write
    folder = work_dir(spark, "rolling-sum-text")
    write(rolling_sum(spark, data_dir), folder, ["month", "category", "product", "profit"])
    return read_text_lines(spark, folder)


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total profit and record count per month (one final row per month)."""
    return (sales(spark, data_dir).groupBy("month")
            .agg(F.sum(F.col("profit").cast("long")).alias("profit"),
                 F.count("*").alias("n")))


def count_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fifth record of a month emits the cumulative sum and count."""
    return rolling(sales(spark, data_dir), "count_trigger")


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of profit per month.

    ``percentile_approx`` keeps a bounded quantile summary per group (merged
    map-side), so no month's profits are ever sorted or gathered whole.
    Accuracy 10,000 bounds the rank error to 0.01% of a month's count.
    """
    q = F.percentile_approx("profit", [0.5, 0.9, 0.99], 10000)
    return (sales(spark, data_dir).groupBy("month").agg(q.alias("q"))
            .select("month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# --- The same results stated as plain SQL window queries ---------------------

_USED = "(SELECT * FROM profit_records WHERE month IS NOT NULL AND profit IS NOT NULL)"
_RUN = "PARTITION BY month ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

PROJECT_SQL = """
SELECT seq, month, category, product, profit, CAST(1 AS INTEGER) AS one FROM profit_records
"""

RUNNING_AVERAGE_SQL = f"""
SELECT seq, month,
       CAST(sum(CAST(profit AS BIGINT)) OVER w AS DOUBLE) / count(*) OVER w AS avg_profit
FROM {_USED} t WINDOW w AS ({_RUN})
"""

ROLLING_SUM_SQL = f"""
SELECT seq, month, first_value(category) OVER w AS category,
       first_value(product) OVER w AS product,
       CAST(sum(CAST(profit AS BIGINT)) OVER w AS BIGINT) AS profit
FROM {_USED} t WINDOW w AS ({_RUN})
"""

ROLLING_MIN_SQL = f"""
SELECT seq, month, first_value(category) OVER w AS category,
       first_value(product) OVER w AS product, min(profit) OVER w AS profit
FROM {_USED} t WINDOW w AS ({_RUN})
"""

ROLLING_MAX_SQL = ROLLING_MIN_SQL.replace("min(profit)", "max(profit)")

ROLLING_MIN_BY_SQL = f"""
SELECT seq, month, w.o AS winner_seq, w.c AS category, w.p AS product, w.v AS profit
FROM (SELECT seq, month,
             min({{'v': profit, 'o': seq, 'c': category, 'p': product}}) OVER w AS w
      FROM {_USED} t WINDOW w AS ({_RUN}))
"""

ROLLING_MAX_BY_SQL = f"""
SELECT seq, month, -w.o AS winner_seq, w.c AS category, w.p AS product, w.v AS profit
FROM (SELECT seq, month,
             max({{'v': profit, 'o': -seq, 'c': category, 'p': product}}) OVER w AS w
      FROM {_USED} t WINDOW w AS ({_RUN}))
"""

ROLLING_REDUCE_SQL = f"""
SELECT seq, month, first_value(category) OVER w AS category,
       first_value(product) OVER w AS product,
       CAST(sum(CAST(profit AS BIGINT)) OVER w AS BIGINT) AS profit_sum,
       count(*) OVER w AS n
FROM {_USED} t WINDOW w AS ({_RUN})
"""

ROLLING_FOLD_SQL = f"""
SELECT seq, month, category,
       CAST(sum(CAST(profit AS BIGINT)) OVER w AS BIGINT) AS profit_sum, count(*) OVER w AS n
FROM {_USED} t WINDOW w AS ({_RUN})
"""

KEY_BY_EXPRESSION_SQL = f"""
SELECT seq, month, category,
       CAST(sum(CAST(profit AS BIGINT)) OVER w AS BIGINT) AS profit_sum, count(*) OVER w AS n
FROM {_USED} t
WINDOW w AS (PARTITION BY month, category ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROLLING_REPORT_SQL = f"""
SELECT seq, month, first_value(category) OVER w AS first_category,
       first_value(product) OVER w AS first_product,
       CAST(sum(CAST(profit AS BIGINT)) OVER w AS BIGINT) AS sum_profit,
       min(profit) OVER w AS min_profit,
       (min({{'v': profit, 'o': seq, 'p': product}}) OVER w).p AS min_by_product,
       max(profit) OVER w AS max_profit,
       (max({{'v': profit, 'o': -seq, 'p': product}}) OVER w).p AS max_by_product
FROM {_USED} t WINDOW w AS ({_RUN})
"""

WRITE_TUPLE_TEXT_SQL = f"""
SELECT '(' || month || ',' || coalesce(category, 'null') || ',' || coalesce(product, 'null')
       || ',' || CAST(profit AS VARCHAR) || ')' AS line
FROM ({ROLLING_SUM_SQL})
"""

GROUP_SUM_SQL = f"""
SELECT month, CAST(sum(CAST(profit AS BIGINT)) AS BIGINT) AS profit, count(*) AS n
FROM {_USED} t GROUP BY month
"""

COUNT_TRIGGER_SQL = f"""
SELECT month, n, seq, category, product, profit_sum FROM (
  SELECT month, seq, count(*) OVER w AS n,
         first_value(category) OVER w AS category, first_value(product) OVER w AS product,
         CAST(sum(CAST(profit AS BIGINT)) OVER w AS BIGINT) AS profit_sum
  FROM {_USED} t WINDOW w AS ({_RUN}))
WHERE n % 5 = 0
"""

COUNT_TRIGGER_LINES_SQL = f"""
SELECT '(' || month || ',' || coalesce(category, 'null') || ',' || coalesce(product, 'null')
       || ',' || CAST(profit_sum AS VARCHAR) || ',' || CAST(n AS VARCHAR) || ')' AS line
FROM ({COUNT_TRIGGER_SQL})
"""
