"""Price-survey jobs: indices, weighted prices, correlations, exact revenue, imputation.

All measures of a job come from one aggregate over the quotes (map-side
combined), grouped by category and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.operators.aggregate import correlation_matrix as corr_matrix
from vigia.operators.aggregate import pearson, price_index as index_op, weighted_average
from vigia.operators.prepare import impute
from vigia.session import read_table

BASE_PERIOD = "2026-01-01"
CURRENT_PERIOD = "2026-12-01"


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_quotes")


def price_index(spark: SparkSession, data_dir: str, base_period=BASE_PERIOD,
                current_period=CURRENT_PERIOD) -> DataFrame:
    """Laspeyres, Paasche and Fisher indices per category between two months."""
    return index_op(_quotes(spark, data_dir), "category", "item_code", "period", "price", "quantity",
                    base_period, current_period)


PRICE_INDEX_SQL = f"""WITH i AS (
  SELECT category, item_code,
    avg(price::DOUBLE) FILTER (WHERE period = DATE '{BASE_PERIOD}') AS p0,
    sum(quantity) FILTER (WHERE period = DATE '{BASE_PERIOD}') AS q0,
    avg(price::DOUBLE) FILTER (WHERE period = DATE '{CURRENT_PERIOD}') AS p1,
    sum(quantity) FILTER (WHERE period = DATE '{CURRENT_PERIOD}') AS q1
  FROM price_quotes GROUP BY category, item_code),
s AS (SELECT category, count(*) AS items, sum(p1 * q0) AS s10, sum(p0 * q0) AS s00, sum(p1 * q1) AS s11,
        sum(p0 * q1) AS s01
      FROM i WHERE p0 IS NOT NULL AND q0 IS NOT NULL AND p1 IS NOT NULL AND q1 IS NOT NULL GROUP BY category)
SELECT category, CAST(items AS BIGINT) AS items,
  CASE WHEN s00 <> 0 THEN s10 / s00 END AS laspeyres, CASE WHEN s01 <> 0 THEN s11 / s01 END AS paasche,
  CASE WHEN s00 <> 0 AND s01 <> 0 AND (s10 / s00) * (s11 / s01) >= 0 THEN sqrt((s10 / s00) * (s11 / s01)) END AS fisher
FROM s"""


def weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity-weighted average price per category and month."""
    q = _quotes(spark, data_dir)
    both = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    return q.groupBy("category", "period").agg(
        weighted_average(F.col("price").cast("double"), "quantity").alias("weighted_price"),
        F.count_if(both).cast("bigint").alias("quotes"),
    )


WEIGHTED_PRICE_SQL = """SELECT category, period,
  CASE WHEN sum(quantity) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL) <> 0 THEN
    sum(price::DOUBLE * quantity) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL)
    / sum(quantity) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL) END AS weighted_price,
  CAST(count(*) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS quotes
FROM price_quotes GROUP BY category, period"""


def price_quantity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of price and quantity per category."""
    q = _quotes(spark, data_dir)
    both = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    return q.groupBy("category").agg(
        F.count_if(both).cast("bigint").alias("n"), pearson("price", "quantity").alias("pearson")
    )


def _pearson_sql(x: str, y: str) -> str:
    w = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (f"CASE WHEN count(*) FILTER (WHERE {w}) >= 2 AND stddev_samp({x}) FILTER (WHERE {w}) > 0 "
            f"AND stddev_samp({y}) FILTER (WHERE {w}) > 0 THEN covar_samp({x}, {y}) FILTER (WHERE {w}) / "
            f"(stddev_samp({x}) FILTER (WHERE {w}) * stddev_samp({y}) FILTER (WHERE {w})) END")


PRICE_QUANTITY_CORRELATION_SQL = f"""SELECT category,
  CAST(count(*) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS n,
  {_pearson_sql('price::DOUBLE', 'quantity')} AS pearson
FROM price_quotes GROUP BY category"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations of price, quantity and month number, long form."""
    q = _quotes(spark, data_dir).select(
        F.col("price").cast("double").alias("price"), "quantity", F.month("period").alias("month")
    )
    return corr_matrix(q, ["price", "quantity", "month"])


def _corr_pair_sql(a: str, b: str, ea: str, eb: str) -> str:
    w = f"{ea} IS NOT NULL AND {eb} IS NOT NULL"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(count(*) FILTER (WHERE {w}) AS BIGINT) AS n, "
            f"{_pearson_sql(ea, eb)} AS pearson FROM price_quotes")


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    [
        _corr_pair_sql("month", "price", "CAST(month(period) AS DOUBLE)", "price::DOUBLE"),
        _corr_pair_sql("month", "quantity", "CAST(month(period) AS DOUBLE)", "quantity"),
        _corr_pair_sql("price", "quantity", "price::DOUBLE", "quantity"),
    ]
)


def quote_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue per category and month: sum of price x quantity in decimal arithmetic."""
    q = _quotes(spark, data_dir)
    both = F.col("price").isNotNull() & F.col("quantity").isNotNull()
    qty = F.round(F.col("quantity"), 1).cast("decimal(18,1)")
    amount = F.when(both, F.col("price").cast("decimal(12,2)") * qty)
    return q.groupBy("category", "period").agg(
        F.round(F.coalesce(F.sum(amount), F.lit(0).cast("decimal(38,3)")), 2).cast("decimal(38,2)").alias("revenue"),
        F.count_if(both).cast("bigint").alias("quotes"),
    )


QUOTE_REVENUE_SQL = """SELECT category, period,
  CAST(round(coalesce(sum(price * CAST(round(quantity, 1) AS DECIMAL(18,1)))
    FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL), 0), 2) AS DECIMAL(38,2)) AS revenue,
  CAST(count(*) FILTER (WHERE price IS NOT NULL AND quantity IS NOT NULL) AS BIGINT) AS quotes
FROM price_quotes GROUP BY category, period"""


def impute_quantities(spark: SparkSession, data_dir: str, strategy: str = "median", value: float | None = None) -> DataFrame:
    """NULL quantities filled with the column's median, mean or a constant."""
    q = _quotes(spark, data_dir)
    return impute(q, ["quantity"], strategy, value)


IMPUTE_QUANTITIES_SQL = """SELECT quote_id, item_code, category, region, outlet, period, price,
  coalesce(quantity, (SELECT median(quantity) FROM price_quotes)) AS quantity, unit
FROM price_quotes"""


def price_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly chained Fisher index of the whole survey, of each category and of each region.

    Quotes are summed once per item, month, category and region; the three kinds of series
    are made from these sums. A series links each month with its previous month that has quotes.
    """
    sums = _quotes(spark, data_dir).groupBy("category", "region", "item_code", "period").agg(
        F.sum("price").alias("_paid"), F.count("price").alias("_prices"), F.sum("quantity").alias("_q"))
    series = F.explode(F.array(*(F.struct(F.lit(level).alias("level"), group.alias("group_value")) for level, group in (
        ("total", F.lit(None).cast("string")), ("category", F.col("category")), ("region", F.col("region"))))))
    key = ["level", "_group"]
    items = (sums.select("*", series.alias("_s")).select("*", "_s.*")
             .where((F.col("level") != "region") | F.col("group_value").isNotNull())
             .withColumn("_group", F.coalesce("group_value", F.lit("")))
             .groupBy(*key, "item_code", "period")
             .agg((F.sum("_paid").cast("double") / F.nullif(F.sum("_prices"), F.lit(0))).alias("p1"), F.sum("_q").alias("q1")))
    months = items.select(*key, "period").distinct().withColumn(
        "_before", F.lag("period").over(Window.partitionBy(*key).orderBy("period")))
    by_item = Window.partitionBy(*key, "item_code").orderBy("period")
    linked = F.lag("period").over(by_item) == F.col("_before")
    pairs = items.join(months, [*key, "period"]).withColumns({
        "p0": F.when(linked, F.lag("p1").over(by_item)), "q0": F.when(linked, F.lag("q1").over(by_item))})
    both = F.col("p0").isNotNull() & F.col("q0").isNotNull() & F.col("p1").isNotNull() & F.col("q1").isNotNull()
    total = lambda p, q: F.sum(F.when(both, F.col(p) * F.col(q)))
    links = pairs.groupBy(*key, "period").agg(
        F.count_if(both).alias("items"), total("p1", "q0").alias("_10"), total("p0", "q0").alias("_00"),
        total("p1", "q1").alias("_11"), total("p0", "q1").alias("_01"))
    positive = (F.col("_10") > 0) & (F.col("_00") > 0) & (F.col("_11") > 0) & (F.col("_01") > 0)
    link = F.when(positive, F.sqrt(F.col("_10") / F.col("_00") * F.col("_11") / F.col("_01")))
    so_far = Window.partitionBy(*key).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return links.withColumn("link", link).select(
        "level", F.when(F.col("level") != "total", F.col("_group")).alias("group_value"), "period",
        F.col("items").cast("bigint").alias("items"), "link",
        (100 * F.product(F.coalesce("link", F.lit(1.0))).over(so_far)).alias("index_value"))


PRICE_INDEX_SERIES_SQL = """WITH s AS (
  SELECT 'total' AS level, NULL::VARCHAR AS g, item_code, period, price, quantity FROM price_quotes UNION ALL
  SELECT 'category', category, item_code, period, price, quantity FROM price_quotes UNION ALL
  SELECT 'region', region, item_code, period, price, quantity FROM price_quotes WHERE region IS NOT NULL),
i AS (SELECT level, g, item_code, period, avg(price::DOUBLE) AS p, sum(quantity) AS q FROM s GROUP BY ALL),
m AS (SELECT level, g, period, lag(period) OVER (PARTITION BY level, g ORDER BY period) AS before
      FROM (SELECT DISTINCT level, g, period FROM i)),
t AS (SELECT m.level, m.g, m.period, count(b.p) AS items, sum(c.p * b.q) AS s10, sum(b.p * b.q) AS s00,
        sum(c.p * c.q) FILTER (WHERE b.p IS NOT NULL) AS s11, sum(b.p * c.q) AS s01
      FROM m LEFT JOIN i c ON c.level = m.level AND c.g IS NOT DISTINCT FROM m.g AND c.period = m.period
        AND c.p IS NOT NULL AND c.q IS NOT NULL
      LEFT JOIN i b ON b.level = m.level AND b.g IS NOT DISTINCT FROM m.g AND b.period = m.before
        AND b.item_code = c.item_code AND b.p IS NOT NULL AND b.q IS NOT NULL
      GROUP BY ALL),
l AS (SELECT *, CASE WHEN s10 > 0 AND s00 > 0 AND s11 > 0 AND s01 > 0 THEN sqrt(s10 / s00 * s11 / s01) END AS link FROM t)
SELECT level, g AS group_value, period, CAST(items AS BIGINT) AS items, link,
  100 * product(coalesce(link, 1)) OVER (PARTITION BY level, g ORDER BY period) AS index_value
FROM l"""
