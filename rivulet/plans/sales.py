"""Reports on the sale records: cleaning, the cube of all totals, ranks and recent sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.recent import over_last, ranked
from rivulet.sources.tables import read_table

MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november",
          "december")
# Forms of a sale date, as patterns of day, month and year; the numbers tell which group is which.
DATE_FORMS = (
    (r"^([0-9]{2})-([0-9]{2})-([0-9]{4})$", 1, 2, 3),
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$", 3, 2, 1),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 1, 2, 3),
)
RECENT = 100  # sales that a month's recent figures cover


def sale_date(text: Column) -> Column:
    """The day that a text names; null for other forms and for days that no calendar has."""
    found = []
    for pattern, *groups in DATE_FORMS:
        day, month, year = (F.regexp_extract(text, pattern, g).try_cast("int") for g in groups)
        first = F.when(month.between(1, 12) & (year > 0), F.make_date(year, month, F.lit(1)))
        found.append(F.when(day.between(1, F.day(F.last_day(first))), F.date_add(first, day - 1)))
    return F.coalesce(*found)


def checked(sales: DataFrame) -> DataFrame:
    """Sale records with ``sale_date``, ``month_no`` and the first ``problem`` that applies, null for clean ones."""
    strip = lambda c: F.regexp_replace(c, r"^ +| +$", "")
    name = F.translate(strip("month"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    number = F.array_position(F.array(*map(F.lit, MONTHS)), name).cast("int")
    rows = sales.withColumn("sale_date", sale_date(strip("date"))).withColumn("month_no", F.when(number > 0, number))
    problem = (F.when(F.col("profit").isNull(), "profit").when(F.col("month_no").isNull(), "month")
               .when(F.col("sale_date").isNull(), "date").when(F.month("sale_date") != F.col("month_no"), "conflict"))
    return rows.withColumn("problem", problem)


CLEAN = ("seq", "sale_date", "month_no", "category", "product", "profit")


def clean_into(sales: DataFrame, folder: str) -> DataFrame:
    """Write clean records to ``clean`` and the others, as received, to ``quarantine``; returns the number per problem.

    Each is a Parquet table in ``folder``, written anew. Clean records count under a null problem.
    """
    rows = checked(sales)
    rows.where("problem is null").select(*CLEAN).write.mode("overwrite").parquet(f"{folder}/clean")
    rows.where("problem is not null").select(*sales.columns, "problem").write.mode("overwrite").parquet(f"{folder}/quarantine")
    read = sales.sparkSession.read.parquet
    return (read(f"{folder}/clean").select(F.lit(None).cast("string").alias("problem"))
            .unionAll(read(f"{folder}/quarantine").select("problem")).groupBy("problem").agg(F.count("*").alias("n")))


def cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale record with its real date and month, and its problem if it has one."""
    return checked(read_table(spark, data_dir, "profit_records")).select(*CLEAN, "problem")


def cube_of(sales: DataFrame, by: list[str]) -> DataFrame:
    """``profit_sum``, ``n`` and ``sale_days`` for all combinations of the columns ``by``, on every level.

    Records are first combined per combination and day of the year. All levels
    are built from that smaller table, whose distinct days stay countable.
    """
    date = F.col("date")
    day = F.when(date.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), F.substring(date, 1, 5))
    daily = (sales.where(F.col("profit").isNotNull()).groupBy(*by, day.alias("day"))
             .agg(F.sum(F.col("profit").cast("long")).alias("profit_sum"), F.count("*").alias("n")))
    grouped = daily.cube(*by).agg(F.grouping_id().alias("g"), F.sum("profit_sum").alias("profit_sum"), F.sum("n").alias("n"),
                                  F.count_distinct("day").alias("sale_days"))
    # A bit of the grouping number is set for each column that a level does not group by.
    used = [F.when(F.col("g").bitwiseAND(1 << (len(by) - 1 - i)) == 0, c) for i, c in enumerate(by)]
    return grouped.where("n is not null").select(F.concat_ws(",", *used).alias("level"), *by, "profit_sum", "n", "sale_days")


def cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit, sales and days with sales by month, category and product, with all subtotals."""
    return cube_of(read_table(spark, data_dir, "profit_records"), ["month", "category", "product"])


def recent_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every sale, the total, lowest, highest and median profit of its month's last hundred sales."""
    sales = read_table(spark, data_dir, "profit_records").where("month is not null and profit is not null")
    rows = over_last(sales.select("seq", "month", "profit"), "month", "seq", RECENT,
                     {"profits": F.collect_list("profit")}).withColumn("profits", F.sort_array("profits"))
    n = F.size("profits")
    at = lambda i: F.get("profits", F.floor(i).cast("int"))
    total = F.aggregate("profits", F.lit(0).cast("long"), lambda s, x: s + x)
    return rows.select("seq", "month", n.alias("n"), total.alias("profit_sum"), at(F.lit(0)).alias("min_profit"),
                       at(n - 1).alias("max_profit"), ((at((n - 1) / 2).cast("double") + at(n / 2)) / 2).alias("median_profit"))


def ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sales by profit, with their rank and what the best sales up to each bring in together."""
    sales = read_table(spark, data_dir, "profit_records").where("profit is not null").select("seq", "profit")
    return ranked(sales, "profit", "seq").select("seq", "profit", "rank", "position", F.col("running_total").alias("running_profit"))


# --- The same results stated as plain SQL -------------------------------------

CLEANUP_SQL = """
WITH parts AS (
  SELECT *, trim(date, ' ') AS d, trim(month, ' ') AS m FROM profit_records
), dated AS (
  SELECT *, CASE
      WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN substr(d, 7) || '-' || substr(d, 4, 2) || '-' || substr(d, 1, 2)
      WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN d
      WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN split_part(d, '/', 3) || '-' || lpad(split_part(d, '/', 2), 2, '0') || '-' || lpad(split_part(d, '/', 1), 2, '0')
    END AS iso FROM parts
), typed AS (
  SELECT *, CASE WHEN iso NOT LIKE '0000%' THEN try_cast(iso AS DATE) END AS sale_date,
    nullif(list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october',
                          'november', 'december'], lower(m)), 0) AS month_no
  FROM dated
)
SELECT seq, sale_date, month_no, category, product, profit, CASE
    WHEN profit IS NULL THEN 'profit' WHEN month_no IS NULL THEN 'month' WHEN sale_date IS NULL THEN 'date'
    WHEN month(sale_date) != month_no THEN 'conflict' END AS problem
FROM typed
"""

CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(product) = 0 THEN 'product' END) AS level,
       month, category, product, CAST(sum(profit) AS BIGINT) AS profit_sum, count(*) AS n,
       count(DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN substr(date, 1, 5) END) AS sale_days
FROM profit_records WHERE profit IS NOT NULL GROUP BY CUBE (month, category, product)
"""

RECENT_PROFIT_SQL = """
SELECT seq, month, CAST(count(*) OVER w AS INTEGER) AS n, CAST(sum(profit) OVER w AS BIGINT) AS profit_sum,
       min(profit) OVER w AS min_profit, max(profit) OVER w AS max_profit, CAST(median(profit) OVER w AS DOUBLE) AS median_profit
FROM profit_records WHERE month IS NOT NULL AND profit IS NOT NULL
WINDOW w AS (PARTITION BY month ORDER BY seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
"""

RANKING_SQL = """
SELECT seq, profit, rank() OVER (ORDER BY profit DESC) AS rank, row_number() OVER (ORDER BY profit DESC, seq) AS position,
       CAST(sum(profit) OVER (ORDER BY profit DESC, seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_profit
FROM profit_records WHERE profit IS NOT NULL
"""

MONTH_LEADERS_SQL = """
WITH used AS (
  SELECT seq, month, product, profit FROM profit_records WHERE month IS NOT NULL AND product IS NOT NULL AND profit IS NOT NULL
), totals AS (
  SELECT seq, month, product, CAST(sum(profit) OVER w AS BIGINT) AS total, lead(seq) OVER (PARTITION BY month, product ORDER BY seq) AS until
  FROM used WINDOW w AS (PARTITION BY month, product ORDER BY seq)
), leaders AS (
  SELECT u.seq, u.month, min({'down': -t.total, 'product': t.product}) AS first
  FROM used u JOIN totals t ON t.month = u.month AND t.seq <= u.seq AND (t.until IS NULL OR u.seq < t.until) GROUP BY u.seq, u.month
), followed AS (
  SELECT *, lag(first.product) OVER (PARTITION BY month ORDER BY seq) AS previous_leader FROM leaders
)
SELECT seq, month, first.product AS leader, -first.down AS leader_total, previous_leader
FROM followed WHERE first.product IS DISTINCT FROM previous_leader
"""
