"""Quality, balance and agreement metrics of labelled segmentations.

A *model* is (candidate, k, seed); its points are the finite scaled
features of a candidate matched to the model's labels.  All metrics are
grouped aggregates: per (model, cluster) statistics are at most k rows per
model, and the few statistics that need every pair of cluster centres
(Davies-Bouldin) are evaluated on the model's array of k centres with
higher-order functions, never as joined pair rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import exact_quantiles
from ..functions.stats import is_finite
from ..session import materialize
from .rfm import RFM_CTES, customer_rfm

MODEL = ["candidate", "k", "seed"]
XYZ = ["recency_scaled", "frequency_scaled", "monetary_scaled"]
TINY_RATIO = 0.01


def finite_points(points: DataFrame) -> DataFrame:
    """Scaled points whose three features are finite, one row per (customer, candidate)."""
    ok = is_finite(XYZ[0]) & is_finite(XYZ[1]) & is_finite(XYZ[2])
    return points.filter(ok).dropDuplicates(["customer_id", "candidate"])


def labelled_points(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Points matched to every model's labels on (customer_id, candidate)."""
    lab = labels.dropDuplicates(["customer_id", "candidate", "k", "seed"])
    return finite_points(points).join(lab, ["customer_id", "candidate"])


def _mean(column: str) -> F.Column:
    """The average; of equal values exactly that value."""
    return F.when(F.min(column) == F.max(column), F.min(column)).otherwise(F.avg(column))


def cluster_means(lp: DataFrame) -> DataFrame:
    """Per (model, cluster): size and mean point (k rows per model)."""
    return lp.groupBy(*MODEL, "cluster_id").agg(
        F.count(F.lit(1)).alias("size"), *[_mean(c).alias(f"m_{c}") for c in XYZ]
    )


def _with_means(lp: DataFrame, means: DataFrame) -> DataFrame:
    # One row per (model, cluster): usually tiny, and adaptive execution then
    # broadcasts it from its measured size; many models join like any table.
    return lp.join(means, [*MODEL, "cluster_id"])


def _sq_dist(prefix_a: str = "", prefix_b: str = "m_") -> F.Column:
    return sum((F.col(f"{prefix_a}{c}") - F.col(f"{prefix_b}{c}")) ** 2 for c in XYZ)


def cluster_inertia(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Within-cluster sum of squared distances to the cluster means per model."""
    lp = labelled_points(points, labels)
    means = cluster_means(lp)
    return _with_means(lp, means).groupBy(*MODEL).agg(F.sum(_sq_dist()).alias("inertia"))


def davies_bouldin(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Mean over clusters of the worst (s_i + s_j) / d(c_i, c_j); null below two clusters."""
    lp = labelled_points(points, labels)
    means = cluster_means(lp)
    scatter = _with_means(lp, means).groupBy(*MODEL, "cluster_id").agg(
        F.avg(F.sqrt(_sq_dist())).alias("s"), *[F.first(f"m_{c}").alias(f"m_{c}") for c in XYZ]
    )
    per_model = scatter.groupBy(*MODEL).agg(
        F.collect_list(F.struct("cluster_id", "s", *[f"m_{c}" for c in XYZ])).alias("cs")
    )

    def ratio(ci, cj):
        d = F.sqrt(sum((ci[f"m_{c}"] - cj[f"m_{c}"]) ** 2 for c in XYZ))
        return F.when(d == 0, F.lit(0.0)).otherwise((ci["s"] + cj["s"]) / d)

    worst = F.transform(
        "cs",
        lambda ci: F.array_max(
            F.transform(F.filter("cs", lambda cj: cj["cluster_id"] != ci["cluster_id"]), lambda cj: ratio(ci, cj))
        ),
    )
    total = F.aggregate(worst, F.lit(0.0), lambda acc, x: acc + x)
    return per_model.select(
        *MODEL, F.when(F.size("cs") >= 2, total / F.size("cs")).alias("davies_bouldin")
    )


def calinski_harabasz(points: DataFrame, labels: DataFrame) -> DataFrame:
    """(between / (c - 1)) / (within / (n - c)); 1 when within is 0; null if c < 2 or n = c."""
    lp = labelled_points(points, labels)
    means = cluster_means(lp)
    within = _with_means(lp, means).groupBy(*MODEL).agg(F.sum(_sq_dist()).alias("within"))
    overall = lp.groupBy(*MODEL).agg(F.count(F.lit(1)).alias("n"), *[_mean(c).alias(f"o_{c}") for c in XYZ])
    between = (
        means.join(overall, MODEL)
        .groupBy(*MODEL, "n")
        .agg(
            F.sum(F.col("size") * sum((F.col(f"m_{c}") - F.col(f"o_{c}")) ** 2 for c in XYZ)).alias("between"),
            F.count(F.lit(1)).alias("c"),
        )
    )
    out = between.join(within, MODEL)
    index = (F.col("between") / (F.col("c") - 1)) / (F.col("within") / (F.col("n") - F.col("c")))
    return out.select(
        *MODEL,
        F.when((F.col("c") < 2) | (F.col("n") == F.col("c")), F.lit(None).cast("double"))
        .when(F.col("within") == 0, F.lit(1.0))
        .otherwise(index)
        .alias("calinski_harabasz"),
    )


def sizes_from_counts(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Sizes in ascending cluster-id order and balance figures from (group, cluster_id, size) rows."""
    per = counts.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct("cluster_id", "size"))).alias("_s")
    )
    sizes = F.transform("_s", lambda s: s["size"])
    n = F.aggregate(sizes, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return per.select(
        *group_cols,
        sizes.alias("sizes"),
        F.array_min(sizes).alias("min_size"),
        F.array_max(sizes).alias("max_size"),
        (F.array_min(sizes) / n).alias("min_ratio"),
        (F.array_max(sizes) / n).alias("max_ratio"),
        (F.array_max(sizes) / F.array_min(sizes)).alias("imbalance"),
        ((F.array_min(sizes) / n) < TINY_RATIO).alias("tiny"),
    )


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Cluster sizes in label order with smallest and largest size, ratios and imbalance."""
    counts = labels.groupBy(*MODEL, "cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return sizes_from_counts(counts, MODEL)


def _comb2(x: F.Column) -> F.Column:
    x = x.cast("double")
    return x * (x - 1) / 2.0


def adjusted_rand_from(labels: DataFrame, run_cols: list[str], group_cols: list[str]) -> DataFrame:
    """ARI for every ordered pair of runs inside each group, over items labelled under both.

    ``labels`` has (item, *group_cols, *run_cols, cluster_id).  Each item is
    joined only to its own labels of the same group, so the join emits
    (runs per group)^2 rows per item, a small constant (49 for seven seeds).
    """
    a = labels.select("item", *group_cols, *[F.col(c).alias(f"{c}_a") for c in run_cols], F.col("cluster_id").alias("ca"))
    b = labels.select("item", *group_cols, *[F.col(c).alias(f"{c}_b") for c in run_cols], F.col("cluster_id").alias("cb"))
    pair_keys = [*group_cols, *[f"{c}_a" for c in run_cols], *[f"{c}_b" for c in run_cols]]
    cont = a.join(b, ["item", *group_cols]).groupBy(*pair_keys, "ca", "cb").agg(F.count(F.lit(1)).alias("nij"))
    return agreement_of(cont, pair_keys)


def agreement_of(cont: DataFrame, pair_keys: list[str]) -> DataFrame:
    """ARI per pair of runs from ``nij``, the number of items in cluster ``ca`` of one and ``cb`` of the other."""
    rows = cont.groupBy(*pair_keys, "ca").agg(F.sum("nij").alias("ai"))
    cols = cont.groupBy(*pair_keys, "cb").agg(F.sum("nij").alias("bj"))
    s = cont.groupBy(*pair_keys).agg(F.sum(_comb2(F.col("nij"))).alias("S"), F.sum("nij").alias("n"))
    a_sum = rows.groupBy(*pair_keys).agg(F.sum(_comb2(F.col("ai"))).alias("A"))
    b_sum = cols.groupBy(*pair_keys).agg(F.sum(_comb2(F.col("bj"))).alias("B"))
    out = s.join(a_sum, pair_keys).join(b_sum, pair_keys)
    e = F.try_divide(F.col("A") * F.col("B"), _comb2(F.col("n")))
    den = (F.col("A") + F.col("B")) / 2.0 - e
    return out.select(
        *pair_keys,
        F.col("n").cast("bigint").alias("customers"),
        F.when((den == 0) | den.isNull(), F.lit(1.0)).otherwise(F.try_divide(F.col("S") - e, den)).alias("ari"),
    )


def adjusted_rand(labels: DataFrame) -> DataFrame:
    """ARI between the labels of every ordered seed pair per (candidate, k)."""
    lab = labels.dropDuplicates(["customer_id", "candidate", "k", "seed"]).withColumnRenamed("customer_id", "item")
    out = adjusted_rand_from(lab, ["seed"], ["candidate", "k"])
    return out.select("candidate", "k", "seed_a", "seed_b", "customers", "ari")


PIVOT_CANDIDATES = ["STANDARD_RAW", "LOG_STANDARD", "ROBUST_RAW"]
PIVOT_KS = [2, 3, 4, 5]


def cluster_size_pivot(labels: DataFrame, seed: int = 42) -> DataFrame:
    """Cluster id x model matrix of sizes at one seed, columns named candidate_k in lower case."""
    names = [f"{c.lower()}_{k}" for c in PIVOT_CANDIDATES for k in PIVOT_KS]
    lab = labels.filter(F.col("seed") == seed).dropDuplicates(["customer_id", "candidate", "k", "seed"])
    tagged = lab.withColumn("model", F.concat(F.lower("candidate"), F.lit("_"), F.col("k").cast("string")))
    wide = tagged.groupBy("cluster_id").pivot("model", names).count()
    return wide.select("cluster_id", *[F.col(n).cast("bigint").alias(n) for n in names]).orderBy("cluster_id")


def cluster_review(labels: DataFrame, lines: DataFrame, rfm: DataFrame | None = None) -> DataFrame:
    """Per model and cluster, size and share with raw RFM medians, maxima and a tiny warning.

    ``rfm`` is the customer table built from ``lines``; it is built here when
    not given.
    """
    rfm = rfm if rfm is not None else customer_rfm(lines)
    lab = labels.dropDuplicates(["customer_id", "candidate", "k", "seed"])
    joined = materialize(lab.join(rfm, "customer_id"))
    stats = joined.groupBy(*MODEL, "cluster_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.max("frequency").alias("max_frequency"),
        F.max("monetary").cast("decimal(38,4)").alias("max_monetary"),
    )
    matched = joined.groupBy(*MODEL).agg(F.count(F.lit(1)).alias("_matched"))
    long = joined.select(
        *MODEL, "cluster_id", "customer_id",
        F.explode(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                            for v in ("recency", "frequency", "monetary")])).alias("kv"),
    ).select(*MODEL, "cluster_id", "customer_id", "kv.variable", "kv.value")
    med = exact_quantiles(materialize(long), [*MODEL, "cluster_id", "variable"], "value", "customer_id", [0.5], ["m"])
    med = med.groupBy(*MODEL, "cluster_id").agg(
        *[F.max(F.when(F.col("variable") == v, F.col("m"))).alias(f"median_{v}") for v in ("recency", "frequency", "monetary")]
    )
    out = stats.join(matched, MODEL).join(med, [*MODEL, "cluster_id"])
    ratio = F.col("size") / F.col("_matched")
    return out.select(
        *MODEL, "cluster_id", "size", ratio.alias("ratio"),
        "median_recency", "median_frequency", "median_monetary", "max_frequency", "max_monetary",
        F.when(ratio < TINY_RATIO, F.lit("TINY_CLUSTER")).otherwise(F.lit("")).alias("warning"),
    )


# DuckDB reference SQL over views ``segment_points`` and ``segment_labels``.
LABELLED_CTES = """
pts AS (SELECT DISTINCT ON (customer_id, candidate) * FROM segment_points
        WHERE isfinite(recency_scaled) AND isfinite(frequency_scaled) AND isfinite(monetary_scaled)),
lp AS (SELECT p.*, l.k, l.seed, l.cluster_id
       FROM pts p JOIN (SELECT DISTINCT * FROM segment_labels) l USING (customer_id, candidate)),
means AS (SELECT candidate, k, seed, cluster_id, count(*) AS size, avg(recency_scaled) AS mx,
                 avg(frequency_scaled) AS my, avg(monetary_scaled) AS mz
          FROM lp GROUP BY ALL),
lpm AS (SELECT lp.*, mx, my, mz, size FROM lp JOIN means USING (candidate, k, seed, cluster_id))
"""

CLUSTER_INERTIA_SQL = "WITH" + LABELLED_CTES + """
SELECT candidate, k, seed,
       sum((recency_scaled - mx) ^ 2 + (frequency_scaled - my) ^ 2 + (monetary_scaled - mz) ^ 2) AS inertia
FROM lpm GROUP BY ALL"""

DAVIES_BOULDIN_SQL = "WITH" + LABELLED_CTES + """,
sc AS (SELECT candidate, k, seed, cluster_id, mx, my, mz,
              avg(sqrt((recency_scaled - mx) ^ 2 + (frequency_scaled - my) ^ 2 + (monetary_scaled - mz) ^ 2)) AS s
       FROM lpm GROUP BY ALL),
pr AS (SELECT a.candidate, a.k, a.seed, a.cluster_id,
              max(CASE WHEN sqrt((a.mx - b.mx) ^ 2 + (a.my - b.my) ^ 2 + (a.mz - b.mz) ^ 2) = 0 THEN 0
                       ELSE (a.s + b.s) / sqrt((a.mx - b.mx) ^ 2 + (a.my - b.my) ^ 2 + (a.mz - b.mz) ^ 2) END) AS worst
       FROM sc a JOIN sc b ON a.candidate = b.candidate AND a.k = b.k AND a.seed = b.seed
                           AND a.cluster_id <> b.cluster_id
       GROUP BY ALL),
cnt AS (SELECT candidate, k, seed, count(*) AS c FROM sc GROUP BY ALL)
SELECT cnt.candidate, cnt.k, cnt.seed, CASE WHEN c >= 2 THEN (SELECT avg(worst) FROM pr
       WHERE pr.candidate = cnt.candidate AND pr.k = cnt.k AND pr.seed = cnt.seed) END AS davies_bouldin
FROM cnt"""

CALINSKI_HARABASZ_SQL = "WITH" + LABELLED_CTES + """,
w AS (SELECT candidate, k, seed, count(*) AS n, avg(recency_scaled) AS ox, avg(frequency_scaled) AS oy,
             avg(monetary_scaled) AS oz,
             sum((recency_scaled - mx) ^ 2 + (frequency_scaled - my) ^ 2 + (monetary_scaled - mz) ^ 2) AS within
      FROM lpm GROUP BY ALL),
b AS (SELECT m.candidate, m.k, m.seed, count(*) AS c,
             sum(size * ((mx - ox) ^ 2 + (my - oy) ^ 2 + (mz - oz) ^ 2)) AS between
      FROM means m JOIN w USING (candidate, k, seed) GROUP BY ALL)
SELECT candidate, k, seed,
       CASE WHEN c < 2 OR n = c THEN NULL WHEN within = 0 THEN 1.0
            ELSE (between / (c - 1)) / (within / (n - c)) END AS calinski_harabasz
FROM w JOIN b USING (candidate, k, seed)"""

CLUSTER_SIZES_SQL = """
WITH c AS (SELECT candidate, k, seed, cluster_id, count(*) AS size FROM segment_labels GROUP BY ALL),
s AS (SELECT candidate, k, seed, list(size ORDER BY cluster_id) AS sizes, sum(size) AS n FROM c GROUP BY ALL)
SELECT candidate, k, seed, sizes, list_min(sizes) AS min_size, list_max(sizes) AS max_size,
       list_min(sizes) / n AS min_ratio, list_max(sizes) / n AS max_ratio,
       list_max(sizes) / list_min(sizes) AS imbalance, list_min(sizes) / n < 0.01 AS tiny
FROM s"""

ADJUSTED_RAND_SQL = """
WITH l AS (SELECT DISTINCT ON (customer_id, candidate, k, seed) * FROM segment_labels),
cont AS (SELECT a.candidate, a.k, a.seed AS seed_a, b.seed AS seed_b, a.cluster_id AS ca, b.cluster_id AS cb,
                count(*) AS nij
         FROM l a JOIN l b ON a.customer_id = b.customer_id AND a.candidate = b.candidate AND a.k = b.k
         GROUP BY ALL),
s AS (SELECT candidate, k, seed_a, seed_b, sum(nij * (nij - 1) / 2.0) AS s, sum(nij) AS n FROM cont GROUP BY ALL),
ra AS (SELECT candidate, k, seed_a, seed_b, sum(ai * (ai - 1) / 2.0) AS a
       FROM (SELECT candidate, k, seed_a, seed_b, ca, sum(nij) AS ai FROM cont GROUP BY ALL) GROUP BY ALL),
rb AS (SELECT candidate, k, seed_a, seed_b, sum(bj * (bj - 1) / 2.0) AS b
       FROM (SELECT candidate, k, seed_a, seed_b, cb, sum(nij) AS bj FROM cont GROUP BY ALL) GROUP BY ALL),
j AS (SELECT *, a * b / (n * (n - 1) / 2.0) AS e FROM s JOIN ra USING (candidate, k, seed_a, seed_b)
      JOIN rb USING (candidate, k, seed_a, seed_b))
SELECT candidate, k, seed_a, seed_b, CAST(n AS BIGINT) AS customers,
       CASE WHEN (a + b) / 2.0 - e = 0 OR ((a + b) / 2.0 - e) IS NULL THEN 1.0
            ELSE (s - e) / ((a + b) / 2.0 - e) END AS ari
FROM j"""

CLUSTER_SIZE_PIVOT_SQL = """
WITH l AS (SELECT DISTINCT ON (customer_id, candidate, k, seed) * FROM segment_labels WHERE seed = 42)
SELECT cluster_id,
""" + ",\n".join(
    f"  nullif(count(*) FILTER (WHERE candidate = '{c}' AND k = {k}), 0) AS {c.lower()}_{k}"
    for c in PIVOT_CANDIDATES for k in PIVOT_KS
) + "\nFROM l GROUP BY cluster_id"

CLUSTER_REVIEW_SQL = "WITH" + RFM_CTES + """,
j AS (SELECT l.candidate, l.k, l.seed, l.cluster_id, r.*
      FROM (SELECT DISTINCT ON (customer_id, candidate, k, seed) * FROM segment_labels) l
      JOIN rfm r USING (customer_id)),
g AS (SELECT candidate, k, seed, cluster_id, count(*) AS size,
             quantile_cont(CAST(recency AS DOUBLE), 0.5) AS median_recency,
             quantile_cont(CAST(frequency AS DOUBLE), 0.5) AS median_frequency,
             quantile_cont(CAST(monetary AS DOUBLE), 0.5) AS median_monetary,
             max(frequency) AS max_frequency, CAST(max(monetary) AS DECIMAL(38,4)) AS max_monetary
      FROM j GROUP BY ALL)
SELECT candidate, k, seed, cluster_id, size, size / sum(size) OVER (PARTITION BY candidate, k, seed) AS ratio,
       median_recency, median_frequency, median_monetary, max_frequency, max_monetary,
       CASE WHEN size / sum(size) OVER (PARTITION BY candidate, k, seed) < 0.01 THEN 'TINY_CLUSTER' ELSE '' END
         AS warning
FROM g"""
