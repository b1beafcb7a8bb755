"""Customer Recency / Frequency / Monetary features, their summaries, flags and scores.

The customer table is built with one full-data shuffle (see
``cleaning.distinct_eligible_lines``): eligible lines are reduced to one row per
(customer, invoice) inside the de-duplicating partitions, then partially
aggregated per customer before the only other, customer-sized, shuffle.
A hot customer therefore never concentrates raw lines in one task.  The
table is materialized once and every summary below branches from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.predicates import calendar_date, is_eligible, line_amount
from ..functions.ranking import quantiles_from_ranks, rank_within
from ..functions.stats import corrected_skewness
from ..session import checkpoint_table, materialize
from .cleaning import KNOWN_DISTINCT, LINE_CTES, distinct_eligible_lines

RFM_VARIABLES = ["recency", "frequency", "monetary"]
VALUE_TYPE = "decimal(38,4)"


def eligible_lines(lines: DataFrame) -> DataFrame:
    return distinct_eligible_lines(lines).withColumn("amount", line_amount())


def stored_form(lines: DataFrame) -> DataFrame:
    """Distinct eligible lines, marked so that operators on them don't look for copies again.

    Worth storing where the customer table is built or checked more than once.
    """
    return distinct_eligible_lines(lines).withColumn(KNOWN_DISTINCT, F.lit(True))


def reference_date(lines: DataFrame) -> DataFrame:
    """Earliest and latest eligible invoice time and the reference time one day later."""
    return (
        eligible_lines(lines)
        .agg(
            F.min("invoice_date").alias("min_invoice_date"),
            F.max("invoice_date").alias("max_invoice_date"),
        )
        .withColumn("reference_date", F.col("max_invoice_date") + F.expr("INTERVAL 1 DAY"))
    )


def customer_aggregates(eligible: DataFrame) -> DataFrame:
    """Last purchase, distinct invoices and spend per customer (no recency yet)."""
    per_invoice = eligible.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("last_date"), F.sum("amount").alias("invoice_amount")
    )
    return per_invoice.groupBy("customer_id").agg(
        F.max("last_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("invoice_amount").cast(VALUE_TYPE).alias("monetary"),
    )


def with_recency(customers: DataFrame, reference) -> DataFrame:
    """Calendar days from the last purchase date to the reference date (>= 1)."""
    return customers.select(
        "customer_id",
        "last_purchase_date",
        F.datediff(calendar_date(reference), F.to_date("last_purchase_date"))
        .cast("bigint")
        .alias("recency"),
        "frequency",
        "monetary",
    )


def build_customer_rfm(lines: DataFrame) -> tuple[DataFrame, object]:
    """Materialized customer RFM table and its reference timestamp.

    The reference time is the latest eligible invoice time plus one day;
    it equals the latest ``last_purchase_date``, so it is read from the
    (customer-sized, materialized) aggregate rather than the raw lines.
    """
    aggregates = checkpoint_table(customer_aggregates(eligible_lines(lines)))
    latest = aggregates.agg(F.max("last_purchase_date")).first()[0]
    reference = None
    if latest is not None:
        import datetime as _dt

        reference = latest + _dt.timedelta(days=1)
    rfm = materialize(with_recency(aggregates, reference))
    return rfm, reference


def customer_rfm(lines: DataFrame) -> DataFrame:
    """One Recency, Frequency, Monetary row per customer from eligible lines."""
    rfm, _ = build_customer_rfm(lines)
    return rfm


def customers_of(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """The given customer table, or one built from ``lines``.

    Jobs that answer several questions build the customer table once and
    pass it to each operator instead of rebuilding it.
    """
    return customers if customers is not None else customer_rfm(lines)


def rfm_long(rfm: DataFrame) -> DataFrame:
    """Long form (customer_id, variable, value) with an exact decimal value."""
    return rfm.select(
        "customer_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(v).alias("variable"), F.col(v).cast(VALUE_TYPE).alias("value"))
                    for v in RFM_VARIABLES
                ]
            )
        ).alias("kv"),
    ).select("customer_id", "kv.variable", "kv.value")


def ranked_rfm(rfm: DataFrame) -> DataFrame:
    """Per variable, customers numbered 1..n by ascending value, ties by id as text."""
    long = materialize(rfm_long(rfm))
    return materialize(rank_within(long, ["variable"], ["value", "customer_id"]))


def variable_quantiles(ranked: DataFrame, probs, names) -> DataFrame:
    return quantiles_from_ranks(ranked, ["variable"], "value", probs, names)


def _moments(long: DataFrame) -> DataFrame:
    v = F.col("value").cast("double")
    return long.groupBy("variable").agg(
        F.count("value").alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        corrected_skewness(v).alias("skewness"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count_if(
            F.when(F.col("variable") == "recency", F.col("value") < 0).otherwise(F.col("value") <= 0)
        ).alias("invalid"),
    )


def _variable_order(df: DataFrame) -> DataFrame:
    order = F.when(F.col("variable") == "recency", 0).when(F.col("variable") == "frequency", 1).otherwise(2)
    return df.orderBy(order)


def rfm_distribution(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Count, mean, sample std, quartiles, tails, skewness, missing and invalid per variable."""
    rfm = customers_of(lines, customers)
    ranked = ranked_rfm(rfm)
    q = variable_quantiles(
        ranked,
        [0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999],
        ["q1", "median", "q3", "p90", "p95", "p99", "p999"],
    )
    out = _moments(rfm_long(rfm)).join(q, "variable", "left")
    return _variable_order(
        out.select(
            "variable", "n", "mean", "std", "min", "q1", "median", "q3", "max", "skewness",
            "p90", "p95", "p99", "p999", "missing", "invalid",
        )
    )


def rfm_diagnostics(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Question 5: shape of recency, frequency and monetary across customers."""
    rfm = customers_of(lines, customers)
    ranked = ranked_rfm(rfm)
    q = variable_quantiles(
        ranked,
        [0.25, 0.5, 0.75, 0.9, 0.95, 0.99],
        ["p25", "p50", "p75", "p90", "p95", "p99"],
    )
    out = _moments(rfm_long(rfm)).join(q, "variable", "left")
    return _variable_order(
        out.select(
            "variable", "n", "mean", "std", "min", "p25", "p50", "p75", "p90", "p95", "p99",
            "max", "skewness",
        )
    )


def fences(ranked: DataFrame) -> DataFrame:
    """Quartiles, IQR and 1.5 IQR fences per variable (three rows)."""
    q = variable_quantiles(ranked, [0.25, 0.75], ["q1", "q3"])
    return q.select(
        "variable",
        "q1",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper"),
    )


def outlier_flags_from(rfm: DataFrame, ranked: DataFrame) -> DataFrame:
    """Flags per customer; the three-row fence table is broadcast, nobody is removed."""
    f = {r["variable"]: r for r in fences(ranked).collect()}
    cols = {}
    for v in RFM_VARIABLES:
        if v not in f:
            cols[f"{v}_outlier"] = F.lit(False)
            continue
        lo, hi = f[v]["lower"], f[v]["upper"]
        x = F.col(v).cast("double")
        cols[f"{v}_outlier"] = F.coalesce((x < F.lit(lo)) | (x > F.lit(hi)), F.lit(False))
    flagged = rfm.withColumns(cols)
    return flagged.withColumn(
        "any_outlier",
        F.col("recency_outlier") | F.col("frequency_outlier") | F.col("monetary_outlier"),
    )


def rfm_outlier_flags(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Customers flagged outside the 1.5 IQR fences of each variable."""
    rfm = customers_of(lines, customers)
    flagged = outlier_flags_from(rfm, ranked_rfm(rfm))
    return flagged.select(
        "customer_id", "recency", "frequency", "monetary",
        "recency_outlier", "frequency_outlier", "monetary_outlier", "any_outlier",
    )


def rfm_outlier_summary(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Per variable fences and flagged counts, plus a row for any variable."""
    rfm = customers_of(lines, customers)
    ranked = ranked_rfm(rfm)
    fence = fences(ranked)
    flagged = outlier_flags_from(rfm, ranked)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.count_if(f"{v}_outlier").alias(v) for v in RFM_VARIABLES],
        F.count_if("any_outlier").alias("any"),
    )
    long_counts = counts.select(
        "customers",
        F.explode(
            F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("flagged")) for v in RFM_VARIABLES + ["any"]])
        ).alias("kv"),
    ).select("customers", "kv.variable", "kv.flagged")
    out = long_counts.join(F.broadcast(fence), "variable", "left")
    order = (
        F.when(F.col("variable") == "recency", 0)
        .when(F.col("variable") == "frequency", 1)
        .when(F.col("variable") == "monetary", 2)
        .otherwise(3)
    )
    return out.orderBy(order).select(
        "variable", "q1", "q3", "iqr", "lower", "upper",
        F.col("flagged").cast("bigint").alias("flagged"),
        F.try_divide(100.0 * F.col("flagged"), F.col("customers")).alias("percent"),
    )


def scores_from(ranked: DataFrame) -> DataFrame:
    """Quintile score ceil(5 rank / n) per customer and variable, pivoted to one row."""
    score = ((5 * F.col("rank") + F.col("group_n") - 1) / F.col("group_n")).cast("bigint")
    wide = ranked.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("variable") == v, score)).alias(f"_{v}") for v in RFM_VARIABLES]
    )
    return wide.select(
        "customer_id",
        (6 - F.col("_recency")).alias("r_score"),
        F.col("_frequency").alias("f_score"),
        F.col("_monetary").alias("m_score"),
    )


def scored_rfm(rfm: DataFrame) -> DataFrame:
    scores = scores_from(ranked_rfm(rfm))
    return rfm.join(scores, "customer_id").withColumns(
        {
            "score_string": F.concat(
                F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
            ),
            "total_score": F.col("r_score") + F.col("f_score") + F.col("m_score"),
        }
    )


def rfm_scores(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Quintile scores (recency reversed), score string and total per customer."""
    scored = scored_rfm(customers_of(lines, customers))
    return scored.select(
        "customer_id", "recency", "frequency", "monetary",
        "r_score", "f_score", "m_score", "score_string", "total_score",
    )


def rfm_score_distribution(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Customers per observed (r, f, m) score triple."""
    scored = scored_rfm(customers_of(lines, customers))
    return (
        scored.groupBy("r_score", "f_score", "m_score")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("r_score", "f_score", "m_score")
    )


def build_customer_rfm_table(lines: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Scored customer table: RFM, outlier flags, scores, score string and total."""
    rfm = customers_of(lines, customers)
    ranked = ranked_rfm(rfm)
    flagged = outlier_flags_from(rfm, ranked)
    scores = scores_from(ranked)
    return flagged.join(scores, "customer_id").select(
        "customer_id", "last_purchase_date", "recency", "frequency", "monetary",
        "recency_outlier", "frequency_outlier", "monetary_outlier", "any_outlier",
        "r_score", "f_score", "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("score_string"),
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).alias("total_score"),
    )


# DuckDB reference SQL.  ``RFM_CTES`` extends the cleaning CTEs with the
# customer table ``rfm`` and its long, ranked form ``ranked``.
RFM_CTES = LINE_CTES + r""",
customers AS (
  SELECT customer_id, max(invoice_date) AS last_purchase_date,
         count(DISTINCT invoice_no) AS frequency, CAST(sum(amount) AS DECIMAL(38,4)) AS monetary
  FROM eligible GROUP BY customer_id),
rfm AS (
  SELECT customer_id, last_purchase_date,
         CAST(date_diff('day', CAST(last_purchase_date AS DATE),
              CAST((SELECT max(invoice_date) FROM eligible) + INTERVAL 1 DAY AS DATE)) AS BIGINT)
           AS recency,
         frequency, monetary
  FROM customers),
rfm_long AS (
  SELECT customer_id, 'recency' AS variable, CAST(recency AS DECIMAL(38,4)) AS value FROM rfm
  UNION ALL SELECT customer_id, 'frequency', CAST(frequency AS DECIMAL(38,4)) FROM rfm
  UNION ALL SELECT customer_id, 'monetary', monetary FROM rfm),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY variable ORDER BY value, customer_id) AS rank,
         count(*) OVER (PARTITION BY variable) AS group_n
  FROM rfm_long),
scores AS (
  SELECT customer_id,
         6 - max(CASE WHEN variable = 'recency' THEN (5 * rank + group_n - 1) // group_n END) AS r_score,
         max(CASE WHEN variable = 'frequency' THEN (5 * rank + group_n - 1) // group_n END) AS f_score,
         max(CASE WHEN variable = 'monetary' THEN (5 * rank + group_n - 1) // group_n END) AS m_score
  FROM ranked GROUP BY customer_id),
scored AS (
  SELECT rfm.*, CAST(r_score AS BIGINT) AS r_score, CAST(f_score AS BIGINT) AS f_score,
         CAST(m_score AS BIGINT) AS m_score
  FROM rfm JOIN scores USING (customer_id)),
fences AS (
  SELECT variable, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
  FROM (SELECT variable, quantile_cont(CAST(value AS DOUBLE), 0.25) AS q1,
               quantile_cont(CAST(value AS DOUBLE), 0.75) AS q3
        FROM rfm_long GROUP BY variable)),
flagged AS (
  SELECT rfm.*,
    CAST(recency AS DOUBLE) < (SELECT lower FROM fences WHERE variable = 'recency')
      OR CAST(recency AS DOUBLE) > (SELECT upper FROM fences WHERE variable = 'recency') AS recency_outlier,
    CAST(frequency AS DOUBLE) < (SELECT lower FROM fences WHERE variable = 'frequency')
      OR CAST(frequency AS DOUBLE) > (SELECT upper FROM fences WHERE variable = 'frequency') AS frequency_outlier,
    CAST(monetary AS DOUBLE) < (SELECT lower FROM fences WHERE variable = 'monetary')
      OR CAST(monetary AS DOUBLE) > (SELECT upper FROM fences WHERE variable = 'monetary') AS monetary_outlier
  FROM rfm)
"""

REFERENCE_DATE_SQL = "WITH" + LINE_CTES + """
SELECT min(invoice_date) AS min_invoice_date, max(invoice_date) AS max_invoice_date,
       max(invoice_date) + INTERVAL 1 DAY AS reference_date
FROM eligible"""

CUSTOMER_RFM_SQL = "WITH" + RFM_CTES + "SELECT * FROM rfm"

_MOMENTS_SQL = """
  SELECT variable, count(value) AS n, avg(CAST(value AS DOUBLE)) AS mean,
         stddev_samp(CAST(value AS DOUBLE)) AS std, min(CAST(value AS DOUBLE)) AS min,
         max(CAST(value AS DOUBLE)) AS max,
         CASE WHEN count(value) < 3 THEN NULL WHEN max(value) = min(value) THEN 0.0
              ELSE skewness(CAST(value AS DOUBLE)) END AS skewness,
         {quantiles}{extra}
  FROM rfm_long GROUP BY variable"""


def _quantile_list(pairs):
    return ", ".join(f"quantile_cont(CAST(value AS DOUBLE), {p}) AS {n}" for n, p in pairs)


RFM_DISTRIBUTION_SQL = "WITH" + RFM_CTES + """,
m AS (""" + _MOMENTS_SQL.format(quantiles=_quantile_list(
    [("q1", 0.25), ("median", 0.5), ("q3", 0.75), ("p90", 0.9), ("p95", 0.95), ("p99", 0.99),
     ("p999", 0.999)]), extra=""",
    count(*) FILTER (WHERE value IS NULL) AS missing,
    count(*) FILTER (WHERE (variable = 'recency' AND value < 0) OR (variable <> 'recency' AND value <= 0))
      AS invalid""") + """)
SELECT variable, n, mean, std, min, q1, median, q3, max, skewness, p90, p95, p99, p999, missing, invalid
FROM m"""

RFM_DIAGNOSTICS_SQL = "WITH" + RFM_CTES + """,
m AS (""" + _MOMENTS_SQL.format(quantiles=_quantile_list(
    [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9), ("p95", 0.95), ("p99", 0.99)]), extra="") + """)
SELECT variable, n, mean, std, min, p25, p50, p75, p90, p95, p99, max, skewness FROM m"""

RFM_OUTLIER_FLAGS_SQL = "WITH" + RFM_CTES + """
SELECT customer_id, recency, frequency, monetary, recency_outlier, frequency_outlier,
       monetary_outlier, recency_outlier OR frequency_outlier OR monetary_outlier AS any_outlier
FROM flagged"""

RFM_OUTLIER_SUMMARY_SQL = "WITH" + RFM_CTES + """,
counts AS (
  SELECT 'recency' AS variable, count(*) FILTER (WHERE recency_outlier) AS flagged, count(*) AS customers FROM flagged
  UNION ALL SELECT 'frequency', count(*) FILTER (WHERE frequency_outlier), count(*) FROM flagged
  UNION ALL SELECT 'monetary', count(*) FILTER (WHERE monetary_outlier), count(*) FROM flagged
  UNION ALL SELECT 'any', count(*) FILTER (WHERE recency_outlier OR frequency_outlier OR monetary_outlier),
                   count(*) FROM flagged)
SELECT c.variable, f.q1, f.q3, f.iqr, f.lower, f.upper, c.flagged,
       100.0 * c.flagged / c.customers AS percent
FROM counts c LEFT JOIN fences f USING (variable)"""

RFM_SCORES_SQL = "WITH" + RFM_CTES + """
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS score_string,
       r_score + f_score + m_score AS total_score
FROM scored"""

RFM_SCORE_DISTRIBUTION_SQL = "WITH" + RFM_CTES + """
SELECT r_score, f_score, m_score, count(*) AS customers FROM scored GROUP BY ALL"""

REFRESH_RFM_SNAPSHOT_SQL = "WITH" + RFM_CTES + """,
fresh AS (
  SELECT customer_id, last_purchase_date, frequency, monetary,
         (SELECT max(invoice_date) + INTERVAL 1 DAY FROM eligible) AS snapshot_date
  FROM rfm)
SELECT customer_id, last_purchase_date, frequency, CAST(monetary AS DECIMAL(38,4)) AS monetary, snapshot_date
FROM rfm_snapshot WHERE customer_id NOT IN (SELECT customer_id FROM fresh)
UNION ALL SELECT * FROM fresh"""

STREAM_CUSTOMER_RFM_SQL = "WITH" + RFM_CTES + """
SELECT customer_id, last_purchase_date, frequency, monetary FROM customers"""
