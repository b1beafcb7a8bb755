"""Exploratory questions over clean lines and customers.

Question 1 monthly trend, 2 country contribution, 3 basket behaviour,
5 RFM shape and correlation, 6 spend concentration, 7 score profiles, plus
the tables behind the report's histograms and box plots.  (Question 4, on
cancellations and returns, lives in ``exceptions``.)

Aggregations keep Spark's partial (map-side) aggregation: distinct counts
are taken after first reducing lines to (month, invoice, customer) grain,
so the ``Expand`` Spark uses for several distinct counts sees invoices, not
lines.  Global orders (ranks, cumulative shares) use the bucketed numbering
of ``functions.ranking``; only tables bounded by construction (months,
countries, five categories, 125 score triples) are ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.predicates import month_of
from ..functions.ranking import exact_quantiles, quantiles_from_ranks, rank_within, running_total
from ..session import materialize
from .cleaning import INVOICE_LAYOUT, LINE_CTES, clean_lines, clean_lines_by_invoice
from .rfm import RFM_CTES, RFM_VARIABLES, customers_of, eligible_lines, ranked_rfm, scored_rfm


# ---------------------------------------------------------------- question 1
def monthly_trend(lines: DataFrame) -> DataFrame:
    """Per calendar month of clean lines: lines, invoices, customers, revenue."""
    grain = (
        clean_lines_by_invoice(lines)
        .withColumn("month", month_of())
        .groupBy("month", *INVOICE_LAYOUT)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue"))
    )
    return (
        grain.groupBy("month")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.count_distinct("invoice_no").alias("invoices"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        )
        .orderBy("month")
    )


def monthly_extremes(lines: DataFrame) -> DataFrame:
    """Best and worst revenue month (ties to the earliest) and the first and last month."""
    monthly = monthly_trend(lines)
    return monthly.agg(
        F.min_by("month", F.struct((-F.col("revenue")).alias("r"), F.col("month").alias("m"))).alias("best_month"),
        F.max("revenue").alias("best_revenue"),
        F.min_by("month", F.struct(F.col("revenue").alias("r"), F.col("month").alias("m"))).alias("worst_month"),
        F.min("revenue").alias("worst_revenue"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


# ---------------------------------------------------------------- question 2
def _country_revenue(lines: DataFrame) -> DataFrame:
    grain = (
        clean_lines_by_invoice(lines)
        .filter(F.col("country").isNotNull())
        .groupBy("country", *INVOICE_LAYOUT)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue"))
    )
    return grain.groupBy("country").agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def country_contribution(lines: DataFrame) -> DataFrame:
    """Revenue, invoices, customers and lines per country with share and cumulative share."""
    countries = materialize(
        _country_revenue(lines).withColumn("_neg_revenue", -F.col("revenue"))
    )
    total = countries.agg(F.sum("revenue")).first()[0]
    ranked = rank_within(countries, [], ["_neg_revenue", "country"], rank_col="rank", size_col="_n")
    cum = running_total(ranked, [], "rank", "revenue", "_cum_revenue")
    return cum.select(
        "country",
        "revenue",
        "invoices",
        "customers",
        "lines",
        (F.col("revenue").cast("double") * 100.0 / F.lit(float(total or 0))).alias("share"),
        "rank",
        (F.col("_cum_revenue").cast("double") * 100.0 / F.lit(float(total or 0))).alias("cumulative_share"),
    ).orderBy("rank")


def top_countries(lines: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` countries with the most clean revenue; rank 1 is the leader.

    A top-n report: ``orderBy(...).limit(n)`` runs as a per-partition top-n
    and the ``n`` winners are numbered on the driver.
    """
    countries = materialize(_country_revenue(lines))
    total = countries.agg(F.sum("revenue")).first()[0]
    top = countries.orderBy(F.col("revenue").desc(), F.col("country")).limit(n).collect()
    spark = lines.sparkSession
    rows = [(i + 1, r["country"], r["revenue"]) for i, r in enumerate(top)]
    ranked = spark.createDataFrame(rows, "rank long, country string, revenue decimal(38,4)")
    return ranked.select(
        "rank", "country", "revenue",
        (F.col("revenue").cast("double") * 100.0 / F.lit(float(total or 0))).alias("share"),
    ).orderBy("rank")


# ---------------------------------------------------------------- question 3
def invoice_baskets(lines: DataFrame) -> DataFrame:
    """Per (customer, invoice): basket value, distinct products, total quantity."""
    return eligible_lines(lines).groupBy("customer_id", "invoice_no").agg(
        F.sum("amount").cast("decimal(38,4)").alias("basket_value"),
        F.count_distinct("stock_code").alias("products"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def behavior_summary(lines: DataFrame) -> DataFrame:
    """n, mean, quartiles and max of basket value, products per basket and invoices per customer."""
    baskets = materialize(invoice_baskets(lines))
    per_customer = baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoices"))
    long = (
        baskets.select(
            F.lit("basket_value").alias("metric"),
            F.col("basket_value").cast("double").alias("value"),
            F.concat_ws("\u0001", "customer_id", "invoice_no").alias("key"),
        )
        .unionByName(
            baskets.select(
                F.lit("products_per_basket").alias("metric"),
                F.col("products").cast("double").alias("value"),
                F.concat_ws("\u0001", "customer_id", "invoice_no").alias("key"),
            )
        )
        .unionByName(
            per_customer.select(
                F.lit("invoices_per_customer").alias("metric"),
                F.col("invoices").cast("double").alias("value"),
                F.col("customer_id").alias("key"),
            )
        )
    )
    long = materialize(long)
    moments = long.groupBy("metric").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.max("value").alias("max")
    )
    q = exact_quantiles(long, ["metric"], "value", "key", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return moments.join(q, "metric", "left").select("metric", "n", "mean", "q1", "median", "q3", "max")


# ---------------------------------------------------------------- question 5
def _average_ranks(rfm: DataFrame) -> DataFrame:
    """Per customer and variable, the rank with ties sharing their average rank.

    Distinct values are numbered with their multiplicities (a running total
    of counts), so a heavily tied value is one row here; it is joined back
    on (variable, value), a skewed key AQE splits if needed.
    """
    long = rfm.select(
        "customer_id",
        F.explode(
            F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("decimal(38,4)").alias("value"))
                      for v in RFM_VARIABLES])
        ).alias("kv"),
    ).select("customer_id", "kv.variable", "kv.value")
    values = materialize(long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("ties")))
    ranked = rank_within(values, ["variable"], ["value"], rank_col="_vr", size_col="_vn")
    cum = running_total(ranked, ["variable"], "_vr", "ties", "_through")
    avg_rank = cum.select(
        "variable", "value",
        (F.col("_through") - F.col("ties") + (F.col("ties") + 1) / 2.0).alias("avg_rank"),
    )
    return long.join(avg_rank, ["variable", "value"])


PAIRS = [("recency", "frequency"), ("recency", "monetary"), ("frequency", "monetary")]


def _spearman_pairs(rfm: DataFrame) -> DataFrame:
    ranks = _average_ranks(rfm)
    wide = ranks.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("variable") == v, F.col("avg_rank"))).alias(v) for v in RFM_VARIABLES]
    )
    aggs = [  # null for a constant variable
        F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)).alias(f"{a}__{b}") for a, b in PAIRS
    ]
    aggs += [F.stddev_pop(v).alias(f"{v}__sd") for v in RFM_VARIABLES]
    return wide.agg(*aggs)


def spearman_matrix(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Spearman correlation of recency, frequency, monetary as nine (variable1, variable2) rows."""
    c = _spearman_pairs(customers_of(lines, customers))
    entries = []
    for i, a in enumerate(RFM_VARIABLES):
        for j, b in enumerate(RFM_VARIABLES):
            if a == b:
                val = F.when(F.col(f"{a}__sd") > 0, F.lit(1.0))
            else:
                x, y = (a, b) if (a, b) in PAIRS else (b, a)
                val = F.when((F.col(f"{x}__sd") > 0) & (F.col(f"{y}__sd") > 0), F.col(f"{x}__{y}"))
            entries.append(F.struct(F.lit(a).alias("variable1"), F.lit(b).alias("variable2"),
                                    val.cast("double").alias("coefficient"), F.lit(i * 3 + j).alias("o")))
    return c.select(F.explode(F.array(*entries)).alias("e")).select("e.*").orderBy("o").drop("o")


def strongest_correlation(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """The variable pair with the largest absolute Spearman coefficient (ties to the first listed)."""
    c = _spearman_pairs(customers_of(lines, customers))
    entries = [
        F.struct(F.lit(a).alias("variable1"), F.lit(b).alias("variable2"),
                 F.col(f"{a}__{b}").alias("coefficient"), F.lit(i).alias("o"))
        for i, (a, b) in enumerate(PAIRS)
    ]
    rows = c.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return (
        rows.filter(F.col("coefficient").isNotNull())
        .orderBy(F.abs("coefficient").desc(), "o")
        .limit(1)
        .drop("o")
    )


# ---------------------------------------------------------------- question 6
def _by_spend(rfm: DataFrame) -> tuple[DataFrame, float]:
    ordered = materialize(rfm.withColumn("_neg_monetary", -F.col("monetary")))
    total = ordered.agg(F.sum("monetary")).first()[0]
    ranked = rank_within(ordered, [], ["_neg_monetary", "customer_id"], rank_col="rank", size_col="n")
    return ranked, float(total) if total is not None else 0.0


def monetary_pareto(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Customers by falling spend with share, cumulative share and rank percentile."""
    ranked, total = _by_spend(customers_of(lines, customers))
    cum = running_total(ranked, [], "rank", "monetary", "_cum")
    return cum.select(
        "customer_id",
        "monetary",
        "rank",
        (F.col("monetary").cast("double") * 100.0 / F.lit(total)).alias("share"),
        (F.col("_cum").cast("double") * 100.0 / F.lit(total)).alias("cumulative_share"),
        (100.0 * F.col("rank") / F.col("n")).alias("customer_percent"),
    )


def top_customer_share(lines: DataFrame, top_fraction: float = 0.1, customers: DataFrame | None = None) -> DataFrame:
    """Share of spend held by the top max(1, ceil(fraction n)) customers, and the top customer."""
    ranked, total = _by_spend(customers_of(lines, customers))
    top_n = F.greatest(F.lit(1), F.ceil(F.col("n") * F.lit(top_fraction))).cast("bigint")
    summary = ranked.agg(
        F.max("n").alias("customers"),
        F.max(top_n).alias("top_n"),
        F.sum(F.when(F.col("rank") <= top_n, F.col("monetary"))).alias("_top_sum"),
        F.max_by(F.struct("customer_id", "recency", "frequency", "monetary"), -F.col("rank")).alias("top"),
    )
    return summary.select(
        "customers",
        "top_n",
        (F.col("_top_sum").cast("double") * 100.0 / F.lit(total)).alias("top_share"),
        F.col("top.customer_id").alias("top_customer_id"),
        F.col("top.recency").alias("top_recency"),
        F.col("top.frequency").alias("top_frequency"),
        F.col("top.monetary").alias("top_monetary"),
    )


# ---------------------------------------------------------------- question 7
def _score_medians(scored: DataFrame, group_cols: list[str], variables: list[str]) -> DataFrame:
    long = scored.select(
        *group_cols,
        "customer_id",
        F.explode(
            F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                      for v in variables])
        ).alias("kv"),
    ).select(*group_cols, "customer_id", "kv.variable", "kv.value")
    med = exact_quantiles(materialize(long), group_cols + ["variable"], "value", "customer_id", [0.5], ["median"])
    return med.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("variable") == v, F.col("median"))).alias(f"median_{v}") for v in variables]
    )


def score_profile(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Per (r, f, m) score triple: customers, medians, total and share of spend, most populous."""
    scored = materialize(scored_rfm(customers_of(lines, customers)))
    keys = ["r_score", "f_score", "m_score"]
    groups = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast("decimal(38,4)").alias("total_monetary"),
    )
    medians = _score_medians(scored, keys, RFM_VARIABLES)
    groups = materialize(groups)
    # Both figures come from the score-triple table (at most 125 rows) in one pass.
    summary = groups.agg(
        F.sum("total_monetary").alias("total"),
        F.min_by(F.struct(*keys), F.struct((-F.col("customers")).alias("c"), *keys)).alias("t"),
    ).first()
    total, top = summary["total"], summary["t"]
    is_top = F.lit(False)
    if top is not None:
        is_top = (F.col("r_score") == top["r_score"]) & (F.col("f_score") == top["f_score"]) & (
            F.col("m_score") == top["m_score"])
    return (
        groups.join(medians, keys)
        .select(
            *keys,
            "customers",
            "median_recency",
            "median_frequency",
            "median_monetary",
            "total_monetary",
            (F.col("total_monetary").cast("double") * 100.0 / F.lit(float(total or 0))).alias("share"),
            is_top.alias("most_populous"),
        )
        .orderBy(*keys)
    )


def score_heatmap(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Median monetary by recency score (rows) and frequency score (columns f1..f5)."""
    scored = materialize(scored_rfm(customers_of(lines, customers)))
    med = _score_medians(scored, ["r_score", "f_score"], ["monetary"])
    return (
        med.groupBy("r_score")
        .pivot("f_score", [1, 2, 3, 4, 5])
        .agg(F.first("median_monetary"))
        .select("r_score", *[F.col(str(i)).alias(f"f{i}") for i in range(1, 6)])
        .orderBy("r_score")
    )


# ---------------------------------------------------------------- figures
def equal_width_histogram(values: DataFrame, group_cols: list[str], value_col: str, bins: int,
                          count_name: str) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max per group, empty bins included.

    Bin i covers [lower, upper); the last bin also holds the maximum.  A
    constant group spans min - 0.5 .. max + 0.5.  The ranges (one row per
    histogram, a handful fixed by the caller) are read first and applied as
    literals, so binning is a narrow projection followed by a partially
    aggregated count.
    """
    v = F.col(value_col).cast("double")
    ranges = values.groupBy(*group_cols).agg(F.min(v).alias("lo"), F.max(v).alias("hi")).collect()
    spark = values.sparkSession
    out_schema = T.StructType(
        [values.schema[c] for c in group_cols]
        + [T.StructField("bin", T.LongType()), T.StructField("lower", T.DoubleType()),
           T.StructField("upper", T.DoubleType())]
    )
    grid_rows, lo_expr, width_expr = [], None, None
    for r in ranges:
        lo, hi = r["lo"], r["hi"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / float(bins)
        key = tuple(r[c] for c in group_cols)
        grid_rows += [(*key, b, lo + (b - 1) * width, lo + b * width) for b in range(1, bins + 1)]
        match = F.lit(True)
        for c, k in zip(group_cols, key):
            match = match & (F.col(c) == F.lit(k))
        lo_expr = F.when(match, F.lit(lo)) if lo_expr is None else lo_expr.when(match, F.lit(lo))
        width_expr = F.when(match, F.lit(width)) if width_expr is None else width_expr.when(match, F.lit(width))
    grid = spark.createDataFrame(grid_rows, out_schema)
    if lo_expr is None:
        return grid.withColumn(count_name, F.lit(0).cast("bigint"))
    lo_c, width_c = lo_expr, width_expr
    raw = (F.floor((v - lo_c) / width_c) + 1).cast("bigint")
    raw = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    fixed = (
        F.when((raw > 1) & (v < lo_c + (raw - 1) * width_c), raw - 1)
        .when((raw < bins) & (v >= lo_c + raw * width_c), raw + 1)
        .otherwise(raw)
    )
    counts = values.filter(v.isNotNull()).groupBy(*group_cols, fixed.alias("bin")).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    # Both sides have at most bins x histograms rows.
    return grid.join(counts, [*group_cols, "bin"], "left").select(
        *group_cols, "bin", "lower", "upper", F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)
    )


def rfm_histograms(lines: DataFrame, bins: int = 50, customers: DataFrame | None = None) -> DataFrame:
    """Equal-width bins of raw and log1p recency, frequency and monetary over customers."""
    rfm = customers_of(lines, customers)
    long = rfm.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(v).alias("variable"), F.lit(t).alias("transform"),
                           (F.col(v).cast("double") if t == "raw" else F.log1p(F.col(v).cast("double"))).alias("value"))
                  for v in RFM_VARIABLES for t in ("raw", "log1p")]
            )
        ).alias("kv")
    ).select("kv.*")
    return equal_width_histogram(long, ["variable", "transform"], "value", bins, "customers").orderBy(
        "variable", "transform", "bin"
    )


def basket_value_histogram(lines: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width bins of basket value over all customer invoices."""
    baskets = invoice_baskets(lines).select(F.col("basket_value").cast("double").alias("value"))
    return equal_width_histogram(baskets, [], "value", bins, "baskets").orderBy("bin")


def boxplot_stats(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Quartiles, whiskers at the furthest values inside the 1.5 IQR fences, and the count outside."""
    rfm = customers_of(lines, customers)
    ranked = ranked_rfm(rfm)
    q = quantiles_from_ranks(ranked, ["variable"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fenced = q.select(
        "variable", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    v = F.col("value").cast("double")
    joined = ranked.select("variable", "value").join(F.broadcast(fenced), "variable")
    out = joined.groupBy("variable", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outside"),
    )
    order = F.when(F.col("variable") == "recency", 0).when(F.col("variable") == "frequency", 1).otherwise(2)
    return out.orderBy(order).select("variable", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outside")


# ---------------------------------------------------------------- approximate variants
def approx_rfm_quantiles(lines: DataFrame, accuracy: int = 10_000, customers: DataFrame | None = None) -> DataFrame:
    """Percentiles 1..99 of R, F, M from a mergeable sketch (rank error 1 / accuracy)."""
    rfm = customers_of(lines, customers)
    probs = [p / 100.0 for p in range(1, 100)]
    long = rfm.select(
        F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                            for v in RFM_VARIABLES])).alias("kv")
    ).select("kv.*")
    q = long.groupBy("variable").agg(F.percentile_approx("value", probs, accuracy).alias("qs"))
    return q.select(
        "variable", F.posexplode("qs").alias("i", "value")
    ).select("variable", (F.col("i") + 1).cast("bigint").alias("percentile"), "value").orderBy("variable", "percentile")


def approx_monthly_customers(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per month, exact clean line counts and a HyperLogLog++ estimate of distinct customers."""
    return (
        clean_lines(lines)
        .withColumn("month", month_of())
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"),
        )
        .orderBy("month")
    )


# DuckDB reference SQL.
MONTHLY_TREND_SQL = "WITH" + LINE_CTES + """
SELECT strftime(invoice_date, '%Y-%m') AS month, count(*) AS lines,
       count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
       CAST(sum(amount) AS DECIMAL(38,4)) AS revenue
FROM clean GROUP BY 1"""

MONTHLY_EXTREMES_SQL = "WITH" + LINE_CTES + """,
m AS (SELECT strftime(invoice_date, '%Y-%m') AS month, CAST(sum(amount) AS DECIMAL(38,4)) AS revenue
      FROM clean GROUP BY 1)
SELECT (SELECT month FROM m ORDER BY revenue DESC, month LIMIT 1) AS best_month,
       (SELECT max(revenue) FROM m) AS best_revenue,
       (SELECT month FROM m ORDER BY revenue, month LIMIT 1) AS worst_month,
       (SELECT min(revenue) FROM m) AS worst_revenue,
       (SELECT min(month) FROM m) AS first_month, (SELECT max(month) FROM m) AS last_month"""

_COUNTRY_CTE = LINE_CTES + """,
c AS (SELECT country, CAST(sum(amount) AS DECIMAL(38,4)) AS revenue, count(DISTINCT invoice_no) AS invoices,
             count(DISTINCT customer_id) AS customers, count(*) AS lines
      FROM clean WHERE country IS NOT NULL GROUP BY country),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, country) AS rank,
             100.0 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share,
             100.0 * CAST(sum(revenue) OVER (ORDER BY revenue DESC, country
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
                   / CAST(sum(revenue) OVER () AS DOUBLE) AS cumulative_share
      FROM c)
"""

COUNTRY_CONTRIBUTION_SQL = "WITH" + _COUNTRY_CTE + """
SELECT country, revenue, invoices, customers, lines, share, rank, cumulative_share FROM r"""

TOP_COUNTRIES_SQL = "WITH" + _COUNTRY_CTE + """
SELECT rank, country, revenue, share FROM r WHERE rank <= 15"""

_BASKETS_CTE = LINE_CTES + """,
baskets AS (SELECT customer_id, invoice_no, CAST(sum(amount) AS DECIMAL(38,4)) AS basket_value,
                   count(DISTINCT stock_code) AS products, CAST(sum(quantity) AS BIGINT) AS total_quantity
            FROM eligible GROUP BY customer_id, invoice_no)
"""

INVOICE_BASKETS_SQL = "WITH" + _BASKETS_CTE + "SELECT * FROM baskets"

BEHAVIOR_SUMMARY_SQL = "WITH" + _BASKETS_CTE + """,
long AS (
  SELECT 'basket_value' AS metric, CAST(basket_value AS DOUBLE) AS value FROM baskets
  UNION ALL SELECT 'products_per_basket', CAST(products AS DOUBLE) FROM baskets
  UNION ALL SELECT 'invoices_per_customer', CAST(count(*) AS DOUBLE) FROM baskets GROUP BY customer_id)
SELECT metric, count(value) AS n, avg(value) AS mean, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long GROUP BY metric"""

_SPEARMAN_CTE = RFM_CTES + """,
avg_ranks AS (
  SELECT customer_id, variable,
         rank() OVER (PARTITION BY variable ORDER BY value)
           + (count(*) OVER (PARTITION BY variable, value) - 1) / 2.0 AS r
  FROM rfm_long),
wide AS (
  SELECT customer_id,
         max(CASE WHEN variable = 'recency' THEN r END) AS recency,
         max(CASE WHEN variable = 'frequency' THEN r END) AS frequency,
         max(CASE WHEN variable = 'monetary' THEN r END) AS monetary
  FROM avg_ranks GROUP BY customer_id),
pairs AS (
  SELECT 'recency' AS variable1, 'frequency' AS variable2, corr(recency, frequency) AS coefficient, 0 AS o FROM wide
  UNION ALL SELECT 'recency', 'monetary', corr(recency, monetary), 1 FROM wide
  UNION ALL SELECT 'frequency', 'monetary', corr(frequency, monetary), 2 FROM wide)
"""

SPEARMAN_MATRIX_SQL = "WITH" + _SPEARMAN_CTE + """
SELECT variable1, variable2, coefficient FROM pairs
UNION ALL SELECT variable2, variable1, coefficient FROM pairs
UNION ALL SELECT v, v, 1.0 FROM (VALUES ('recency'), ('frequency'), ('monetary')) t(v)"""

STRONGEST_CORRELATION_SQL = "WITH" + _SPEARMAN_CTE + """
SELECT variable1, variable2, coefficient FROM pairs WHERE coefficient IS NOT NULL
ORDER BY abs(coefficient) DESC, o LIMIT 1"""

_PARETO_CTE = RFM_CTES + """,
pareto AS (
  SELECT customer_id, recency, frequency, monetary,
         row_number() OVER (ORDER BY monetary DESC, customer_id) AS rank,
         count(*) OVER () AS n,
         100.0 * CAST(monetary AS DOUBLE) / CAST(sum(monetary) OVER () AS DOUBLE) AS share,
         100.0 * CAST(sum(monetary) OVER (ORDER BY monetary DESC, customer_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
               / CAST(sum(monetary) OVER () AS DOUBLE) AS cumulative_share
  FROM rfm)
"""

MONETARY_PARETO_SQL = "WITH" + _PARETO_CTE + """
SELECT customer_id, monetary, rank, share, cumulative_share, 100.0 * rank / n AS customer_percent FROM pareto"""

TOP_CUSTOMER_SHARE_SQL = "WITH" + _PARETO_CTE + """,
t AS (SELECT max(n) AS customers, greatest(1, CAST(ceil(0.1 * max(n)) AS BIGINT)) AS top_n FROM pareto)
SELECT t.customers, t.top_n,
       100.0 * CAST((SELECT sum(monetary) FROM pareto WHERE rank <= t.top_n) AS DOUBLE)
             / CAST((SELECT sum(monetary) FROM pareto) AS DOUBLE) AS top_share,
       p.customer_id AS top_customer_id, p.recency AS top_recency, p.frequency AS top_frequency,
       p.monetary AS top_monetary
FROM t, pareto p WHERE p.rank = 1"""

SCORE_PROFILE_SQL = "WITH" + RFM_CTES + """,
g AS (
  SELECT r_score, f_score, m_score, count(*) AS customers,
         quantile_cont(CAST(recency AS DOUBLE), 0.5) AS median_recency,
         quantile_cont(CAST(frequency AS DOUBLE), 0.5) AS median_frequency,
         quantile_cont(CAST(monetary AS DOUBLE), 0.5) AS median_monetary,
         CAST(sum(monetary) AS DECIMAL(38,4)) AS total_monetary
  FROM scored GROUP BY r_score, f_score, m_score)
SELECT *, 100.0 * CAST(total_monetary AS DOUBLE) / CAST(sum(total_monetary) OVER () AS DOUBLE) AS share,
       row_number() OVER (ORDER BY customers DESC, r_score, f_score, m_score) = 1 AS most_populous
FROM g"""

SCORE_HEATMAP_SQL = "WITH" + RFM_CTES + """
SELECT r_score,
  quantile_cont(CAST(monetary AS DOUBLE), 0.5) FILTER (WHERE f_score = 1) AS f1,
  quantile_cont(CAST(monetary AS DOUBLE), 0.5) FILTER (WHERE f_score = 2) AS f2,
  quantile_cont(CAST(monetary AS DOUBLE), 0.5) FILTER (WHERE f_score = 3) AS f3,
  quantile_cont(CAST(monetary AS DOUBLE), 0.5) FILTER (WHERE f_score = 4) AS f4,
  quantile_cont(CAST(monetary AS DOUBLE), 0.5) FILTER (WHERE f_score = 5) AS f5
FROM scored GROUP BY r_score"""


def _histogram_sql(source: str, group_cols: list[str], bins: int, count_name: str) -> str:
    g = ", ".join(group_cols)
    gsel = (g + ", ") if g else ""
    using = f"USING ({g})" if g else "ON true"
    return f"""
rng AS (
  SELECT {gsel}CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM {source} GROUP BY ALL),
w AS (SELECT *, (hi - lo) / {float(bins)} AS width FROM rng),
raw AS (
  SELECT {gsel}value, lo, width,
         least(greatest(CAST(floor((value - lo) / width) + 1 AS BIGINT), 1), {bins}) AS b
  FROM {source} JOIN w {using} WHERE value IS NOT NULL),
fixed AS (
  SELECT {gsel}CASE WHEN b > 1 AND value < lo + (b - 1) * width THEN b - 1
              WHEN b < {bins} AND value >= lo + b * width THEN b + 1 ELSE b END AS bin
  FROM raw),
counts AS (SELECT {gsel}bin, count(*) AS n FROM fixed GROUP BY ALL),
grid AS (SELECT {gsel}CAST(s.bin AS BIGINT) AS bin, lo + (s.bin - 1) * width AS lower, lo + s.bin * width AS upper
         FROM w, range(1, {bins + 1}) s(bin))
SELECT {gsel}grid.bin, lower, upper, CAST(coalesce(n, 0) AS BIGINT) AS {count_name}
FROM grid LEFT JOIN counts USING ({gsel}bin)"""


RFM_HISTOGRAMS_SQL = "WITH" + RFM_CTES + """,
hv AS (
  SELECT 'recency' AS variable, 'raw' AS transform, CAST(recency AS DOUBLE) AS value FROM rfm
  UNION ALL SELECT 'recency', 'log1p', ln(1 + CAST(recency AS DOUBLE)) FROM rfm
  UNION ALL SELECT 'frequency', 'raw', CAST(frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'frequency', 'log1p', ln(1 + CAST(frequency AS DOUBLE)) FROM rfm
  UNION ALL SELECT 'monetary', 'raw', CAST(monetary AS DOUBLE) FROM rfm
  UNION ALL SELECT 'monetary', 'log1p', ln(1 + CAST(monetary AS DOUBLE)) FROM rfm),""" + _histogram_sql(
    "hv", ["variable", "transform"], 50, "customers")

BASKET_VALUE_HISTOGRAM_SQL = "WITH" + _BASKETS_CTE + """,
hv AS (SELECT CAST(basket_value AS DOUBLE) AS value FROM baskets),""" + _histogram_sql("hv", [], 60, "baskets")

BOXPLOT_STATS_SQL = "WITH" + RFM_CTES + """,
q AS (SELECT variable, quantile_cont(CAST(value AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(value AS DOUBLE), 0.5) AS median,
             quantile_cont(CAST(value AS DOUBLE), 0.75) AS q3
      FROM rfm_long GROUP BY variable),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT variable, q1, median, q3,
       min(CAST(value AS DOUBLE)) FILTER (WHERE CAST(value AS DOUBLE) >= lo) AS lower_whisker,
       max(CAST(value AS DOUBLE)) FILTER (WHERE CAST(value AS DOUBLE) <= hi) AS upper_whisker,
       count(*) FILTER (WHERE CAST(value AS DOUBLE) < lo OR CAST(value AS DOUBLE) > hi) AS outside
FROM rfm_long JOIN f USING (variable) GROUP BY variable, q1, median, q3"""
