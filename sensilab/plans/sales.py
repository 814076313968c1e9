"""Sales by representative from a document export: totals per rep and per month, rankings and
a filtered listing. Re-delivered documents (same _id) count once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensilab.functions.columns import trimmed
from sensilab.operators.ordering import first_rows, row_index
from sensilab.session import materialize, table

# English month names, in calendar order; month text is matched to these ignoring case.
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]


def distinct_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """Orders with re-delivered documents removed (copies share the _id and every field)."""
    return table(spark, table_dir, "rep_orders").dropDuplicates(["_id"])


def month_name(col) -> F.Column:
    """Trimmed month text in the form 'September' when it names a month (any case), else the
    trimmed text unchanged."""
    t = trimmed(col)
    cap = F.initcap(F.lower(t))
    return F.when(cap.isin(*MONTHS), cap).otherwise(t)


def ranked_totals(totals: DataFrame, key: str, amount: str = "AMOUNT") -> DataFrame:
    """Rank groups by amount descending (nulls last), ties by key ascending (null last).

    Totals are written first: summed again in another order, their last digit could change and ranks repeat or skip."""
    ranked = row_index(materialize(totals), [(F.col(amount).isNull(), False), (-F.col(amount), False), (F.col(key), True)], name="_r")
    return ranked.withColumn("rank", (F.col("_r") + 1).cast("int")).drop("_r")


def rep_sales_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number and total of sales per representative, largest total first."""
    orders = distinct_orders(spark, table_dir)
    totals = orders.groupBy(trimmed("rep").alias("REP")).agg(F.count("amount").alias("COUNT"), F.sum("amount").alias("AMOUNT"))
    return ranked_totals(totals, "REP").select("REP", "COUNT", "AMOUNT", "rank")


def month_sales_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total sales per calendar month, largest first."""
    orders = distinct_orders(spark, table_dir)
    totals = orders.groupBy(month_name(F.col("month")).alias("MONTH")).agg(F.sum("amount").alias("AMOUNT"))
    return ranked_totals(totals, "MONTH").select("MONTH", "AMOUNT", "rank")


def rep_month_filter(spark: SparkSession, table_dir: str, rep: str = "Priya", month: str = "September") -> DataFrame:
    """One representative's sales in one month, with the number of such sales on every row."""
    orders = distinct_orders(spark, table_dir)
    kept = orders.where((trimmed("rep") == F.lit(rep)) & (F.lower(trimmed("month")) == F.lit(month.lower())))
    total = kept.agg(F.count(F.lit(1)).alias("n_total"))
    return kept.crossJoin(F.broadcast(total)).select("_id", "rep", "month", "amount", "n_total")


def top_reps(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` representatives with the largest total sales."""
    report = rep_sales_report(spark, table_dir).where(F.col("REP").isNotNull() & F.col("AMOUNT").isNotNull())
    return first_rows(report, k, [F.col("AMOUNT").desc(), F.col("REP").asc()]).select("pos", "REP", "AMOUNT")


# Reference SQL (DuckDB dialect) over a view named rep_orders.
REP_SALES_REPORT_SQL = r"""
WITH o AS (SELECT DISTINCT ON (_id) * FROM rep_orders),
t AS (SELECT regexp_replace(rep, '^\s+|\s+$', '', 'g') AS REP, count(amount) AS COUNT, sum(amount) AS AMOUNT FROM o GROUP BY 1)
SELECT REP, COUNT, AMOUNT, CAST(row_number() OVER (ORDER BY AMOUNT DESC NULLS LAST, REP ASC NULLS LAST) AS INTEGER) AS rank FROM t
"""

MONTH_SALES_REPORT_SQL = r"""
WITH o AS (SELECT DISTINCT ON (_id) * FROM rep_orders),
m AS (SELECT CASE WHEN lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) IN ('january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                   'september', 'october', 'november', 'december')
                  THEN upper(substr(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')), 1, 1)) || substr(lower(regexp_replace(month, '^\s+|\s+$', '', 'g')), 2) ELSE regexp_replace(month, '^\s+|\s+$', '', 'g') END AS MONTH,
             amount FROM o),
t AS (SELECT MONTH, sum(amount) AS AMOUNT FROM m GROUP BY 1)
SELECT MONTH, AMOUNT, CAST(row_number() OVER (ORDER BY AMOUNT DESC NULLS LAST, MONTH ASC NULLS LAST) AS INTEGER) AS rank FROM t
"""

REP_MONTH_FILTER_SQL = r"""
WITH k AS (SELECT DISTINCT ON (_id) * FROM rep_orders WHERE regexp_replace(rep, '^\s+|\s+$', '', 'g') = 'Priya' AND lower(regexp_replace(month, '^\s+|\s+$', '', 'g')) = 'september')
SELECT _id, rep, month, amount, (SELECT count(*) FROM k) AS n_total FROM k
"""

TOP_REPS_SQL = r"""
WITH o AS (SELECT DISTINCT ON (_id) * FROM rep_orders),
t AS (SELECT regexp_replace(rep, '^\s+|\s+$', '', 'g') AS REP, sum(amount) AS AMOUNT FROM o GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY AMOUNT DESC, REP) AS INTEGER) AS pos, REP, AMOUNT FROM t
WHERE REP IS NOT NULL AND AMOUNT IS NOT NULL ORDER BY pos LIMIT 5
"""
