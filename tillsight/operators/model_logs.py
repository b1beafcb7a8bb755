"""Model selection over logged K-Means runs.

``model_runs`` holds one row per fit (study, candidate, k, seed) and
``seed_agreement`` the adjusted Rand index between seeds.  Selection is
per study: every window here is partitioned by study (and candidate), so
the work spreads over studies and each window holds at most the 27 grid
models of one study.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import round_significant

PRIMARY_SEED = 42
SEEDS = [0, 7, 21, 42, 84, 123, 2026]
K_RANGE = list(range(2, 11))
N_INIT = 20
MAX_ITER = 500
TINY_RATIO = 0.01
RUN_KEY = ["study_id", "candidate", "k", "seed"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """Runs logged twice are identical copies; keep one per (study, candidate, k, seed)."""
    return runs.dropDuplicates(RUN_KEY)


def size_figures(sizes: Column) -> dict[str, Column]:
    n = F.aggregate(sizes, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    mn = F.array_min(sizes)
    mx = F.array_max(sizes)
    return {
        "min_size": mn,
        "max_size": mx,
        "min_ratio": mn / n,
        "max_ratio": mx / n,
        "imbalance": mx / mn,
        "tiny": (mn / n) < TINY_RATIO,
    }


def model_grid(runs: DataFrame) -> DataFrame:
    """Primary-seed sweep per study with metrics and cluster-size balance figures."""
    grid = distinct_runs(runs.filter(F.col("seed") == PRIMARY_SEED))
    figs = size_figures(F.col("cluster_sizes"))
    return grid.select(
        "study_id", "candidate", "k", "inertia", "silhouette", "davies_bouldin", "calinski_harabasz",
        "iterations", *[c.alias(name) for name, c in figs.items()],
    )


def elbow(runs: DataFrame) -> DataFrame:
    """Second difference of inertia over k per (study, candidate); every maximum is an elbow."""
    grid = model_grid(runs)
    w = Window.partitionBy("study_id", "candidate").orderBy("k")
    prev_k, next_k = F.lag("k").over(w), F.lead("k").over(w)
    second = F.when(
        (prev_k == F.col("k") - 1) & (next_k == F.col("k") + 1),
        F.lag("inertia").over(w) - 2 * F.col("inertia") + F.lead("inertia").over(w),
    )
    with_second = grid.select("study_id", "candidate", "k", "inertia", second.alias("second_difference"))
    peak = F.max("second_difference").over(Window.partitionBy("study_id", "candidate"))
    return with_second.withColumn(
        "is_elbow", F.coalesce(F.col("second_difference") == peak, F.lit(False))
    )


def _min_rank(col: str, descending: bool, partition: list[str]) -> Column:
    v = round_significant(col)
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    return F.rank().over(Window.partitionBy(*partition).orderBy(order)).cast("double")


def shortlist(runs: DataFrame) -> DataFrame:
    """Composite rank within (study, candidate) and the best two k values."""
    part = ["study_id", "candidate"]
    grid = model_grid(runs)
    composite = (
        _min_rank("silhouette", True, part)
        + _min_rank("davies_bouldin", False, part)
        + _min_rank("calinski_harabasz", True, part)
        + _min_rank("imbalance", False, part)
    ) / 4.0 + F.when(F.col("tiny"), 3.0).otherwise(0.0)
    scored = grid.withColumn("composite", composite)
    pick = F.row_number().over(Window.partitionBy(*part).orderBy("composite", "k"))
    return scored.withColumn("shortlisted", pick <= 2)


def stability_summary(agreement: DataFrame) -> DataFrame:
    """Seed-to-seed agreement over the unordered seed pairs, with PASS / WARNING."""
    pairs = agreement.filter(F.col("seed_a") < F.col("seed_b")).dropDuplicates(
        ["study_id", "candidate", "k", "seed_a", "seed_b"]
    )
    return pairs.groupBy("study_id", "candidate", "k").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("ari").alias("mean_ari"),
        F.stddev_pop("ari").alias("std_ari"),
        F.min("ari").alias("min_ari"),
        F.max("ari").alias("max_ari"),
    ).withColumn(
        "stability",
        F.when((F.col("mean_ari") >= 0.80) & (F.col("min_ari") >= 0.60), F.lit("PASS")).otherwise(F.lit("WARNING")),
    )


def select_model(runs: DataFrame, agreement: DataFrame) -> DataFrame:
    """Selection score over the shortlist per study; every grid model gets a status."""
    short = shortlist(runs)
    stab = stability_summary(agreement).select("study_id", "candidate", "k", "mean_ari", "stability")
    rows = short.join(stab, ["study_id", "candidate", "k"], "left")
    part = ["study_id", "_in"]
    cand = rows.withColumn("_in", F.col("shortlisted"))
    score = (
        _min_rank("silhouette", True, part)
        + _min_rank("davies_bouldin", False, part)
        + _min_rank("calinski_harabasz", True, part)
        + _min_rank("imbalance", False, part)
        + _min_rank("mean_ari", True, part)
    ) / 5.0 + F.when(F.col("tiny"), 4.0).otherwise(0.0) + F.when(
        F.coalesce(F.col("stability") == "PASS", F.lit(False)), 0.0
    ).otherwise(3.0)
    cand = cand.withColumn("selection_score", F.when(F.col("_in"), score))
    best = F.row_number().over(
        Window.partitionBy(*part).orderBy(
            F.col("selection_score").asc_nulls_last(), F.col("silhouette").desc_nulls_last(), "candidate", "k"
        )
    )
    return cand.select(
        "study_id", "candidate", "k", "composite", "mean_ari", "stability", "selection_score",
        F.when(F.col("_in") & (best == 1), F.lit("SELECTED"))
        .when(F.col("_in"), F.lit("SHORTLISTED"))
        .otherwise(F.lit("REJECTED"))
        .alias("status"),
        "silhouette", "davies_bouldin", "calinski_harabasz", "inertia",
    )


def final_model_config(runs: DataFrame, agreement: DataFrame) -> DataFrame:
    """One row per study describing the selected model and its primary-seed figures."""
    chosen = select_model(runs, agreement).filter(F.col("status") == "SELECTED")
    return chosen.select(
        "study_id", "candidate", "k",
        F.lit(PRIMARY_SEED).cast("bigint").alias("seed"),
        F.lit(N_INIT).cast("bigint").alias("n_init"),
        F.lit(MAX_ITER).cast("bigint").alias("max_iter"),
        "silhouette", "davies_bouldin", "calinski_harabasz", "inertia", "mean_ari",
    )


def selection_matrix(runs: DataFrame, agreement: DataFrame) -> DataFrame:
    """Every grid model per study with composite, mean ARI, stability, selection score and status."""
    return select_model(runs, agreement).select(
        "study_id", "candidate", "k", "composite", "mean_ari", "stability", "selection_score", "status"
    )


def seed_spread(runs: DataFrame) -> DataFrame:
    """How much quality varies over seeds per (study, candidate, k)."""
    return distinct_runs(runs).groupBy("study_id", "candidate", "k").agg(
        F.count_distinct("seed").alias("seeds"),
        F.min("inertia").alias("min_inertia"),
        F.max("inertia").alias("max_inertia"),
        F.min("silhouette").alias("min_silhouette"),
        F.max("silhouette").alias("max_silhouette"),
        F.count_distinct(F.to_json("cluster_sizes")).alias("distinct_partitions"),
        F.min_by("seed", F.struct(F.col("inertia"), F.col("seed"))).alias("best_seed"),
    )


def cluster_acceptance(runs: DataFrame, agreement: DataFrame) -> DataFrame:
    """Per study: candidates, full primary-seed grid, seven seeds, valid sizes and ARI values."""
    distinct = distinct_runs(runs)
    bad_size = (F.size("cluster_sizes") != F.col("k")) | F.exists("cluster_sizes", lambda x: x <= 0)
    in_grid = (F.col("seed") == PRIMARY_SEED) & F.col("k").between(K_RANGE[0], K_RANGE[-1])
    per_model = distinct.groupBy("study_id", "candidate", "k").agg(
        F.count_distinct("seed").alias("seeds"),
        F.max(F.when(in_grid, 1)).alias("_grid"),
        F.count_if(bad_size).alias("_bad"),
    )
    per_study = per_model.groupBy("study_id").agg(
        F.count_distinct("candidate").alias("candidates"),
        F.count_if(F.col("_grid") == 1).alias("grid_models"),
        F.min("seeds").alias("min_seeds"),
        F.sum("_bad").cast("bigint").alias("bad_sizes"),
    )
    bad_ari = agreement.groupBy("study_id").agg(
        F.count_if(F.col("ari").isNull() | (F.col("ari") < -1) | (F.col("ari") > 1)).alias("bad_ari")
    )
    out = per_study.join(bad_ari, "study_id", "left").withColumn(
        "bad_ari", F.coalesce(F.col("bad_ari"), F.lit(0)).cast("bigint")
    )
    ok = (
        (F.col("candidates") == 3)
        & (F.col("grid_models") == len(K_RANGE) * 3)
        & (F.col("min_seeds") == len(SEEDS))
        & (F.col("bad_sizes") == 0)
        & (F.col("bad_ari") == 0)
    )
    return out.select(
        "study_id", "candidates", "grid_models", "min_seeds", "bad_sizes", "bad_ari",
        F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def duplicate_run_keys(runs: DataFrame) -> DataFrame:
    """Run keys logged more than once, with their number of copies."""
    return runs.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


# DuckDB reference SQL over views ``model_runs`` and ``seed_agreement``.
def _round9(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} = 0 OR isnan({c}) THEN {c} ELSE "
            f"round({c} * pow(10.0, 8 - floor(log10(abs({c})))) ) / pow(10.0, 8 - floor(log10(abs({c})))) END")


GRID_CTES = f"""
grid AS (
  SELECT DISTINCT ON (study_id, candidate, k) study_id, candidate, k, inertia, silhouette, davies_bouldin,
         calinski_harabasz, iterations, list_min(cluster_sizes) AS min_size, list_max(cluster_sizes) AS max_size,
         list_min(cluster_sizes) / list_sum(cluster_sizes) AS min_ratio,
         list_max(cluster_sizes) / list_sum(cluster_sizes) AS max_ratio,
         list_max(cluster_sizes) / list_min(cluster_sizes) AS imbalance,
         list_min(cluster_sizes) / list_sum(cluster_sizes) < 0.01 AS tiny
  FROM model_runs WHERE seed = 42),
shortlisted AS (
  SELECT *, row_number() OVER (PARTITION BY study_id, candidate ORDER BY composite, k) <= 2 AS shortlisted
  FROM (SELECT *,
    (rank() OVER (PARTITION BY study_id, candidate ORDER BY {_round9('silhouette')} DESC NULLS LAST)
     + rank() OVER (PARTITION BY study_id, candidate ORDER BY {_round9('davies_bouldin')} ASC NULLS LAST)
     + rank() OVER (PARTITION BY study_id, candidate ORDER BY {_round9('calinski_harabasz')} DESC NULLS LAST)
     + rank() OVER (PARTITION BY study_id, candidate ORDER BY {_round9('imbalance')} ASC NULLS LAST)) / 4.0
    + CASE WHEN tiny THEN 3 ELSE 0 END AS composite
  FROM grid)),
stability AS (
  SELECT study_id, candidate, k, count(*) AS pairs, avg(ari) AS mean_ari, stddev_pop(ari) AS std_ari,
         min(ari) AS min_ari, max(ari) AS max_ari,
         CASE WHEN avg(ari) >= 0.80 AND min(ari) >= 0.60 THEN 'PASS' ELSE 'WARNING' END AS stability
  FROM (SELECT DISTINCT * FROM seed_agreement WHERE seed_a < seed_b) GROUP BY study_id, candidate, k),
scored AS (
  SELECT s.*, st.mean_ari, st.stability,
    CASE WHEN shortlisted THEN
      (rank() OVER (PARTITION BY study_id, shortlisted ORDER BY {_round9('silhouette')} DESC NULLS LAST)
       + rank() OVER (PARTITION BY study_id, shortlisted ORDER BY {_round9('davies_bouldin')} ASC NULLS LAST)
       + rank() OVER (PARTITION BY study_id, shortlisted ORDER BY {_round9('calinski_harabasz')} DESC NULLS LAST)
       + rank() OVER (PARTITION BY study_id, shortlisted ORDER BY {_round9('imbalance')} ASC NULLS LAST)
       + rank() OVER (PARTITION BY study_id, shortlisted ORDER BY {_round9('mean_ari')} DESC NULLS LAST)) / 5.0
      + CASE WHEN tiny THEN 4 ELSE 0 END + CASE WHEN coalesce(st.stability = 'PASS', false) THEN 0 ELSE 3 END
    END AS selection_score
  FROM shortlisted s LEFT JOIN stability st USING (study_id, candidate, k)),
selected AS (
  SELECT *, CASE WHEN shortlisted AND row_number() OVER (PARTITION BY study_id, shortlisted
                   ORDER BY selection_score NULLS LAST, silhouette DESC NULLS LAST, candidate, k) = 1
                 THEN 'SELECTED' WHEN shortlisted THEN 'SHORTLISTED' ELSE 'REJECTED' END AS status
  FROM scored)
"""

MODEL_GRID_SQL = "WITH" + GRID_CTES + "SELECT * FROM grid"

ELBOW_SQL = "WITH" + GRID_CTES + """,
e AS (
  SELECT study_id, candidate, k, inertia,
    CASE WHEN lag(k) OVER w = k - 1 AND lead(k) OVER w = k + 1
         THEN lag(inertia) OVER w - 2 * inertia + lead(inertia) OVER w END AS second_difference
  FROM grid WINDOW w AS (PARTITION BY study_id, candidate ORDER BY k))
SELECT *, coalesce(second_difference = max(second_difference) OVER (PARTITION BY study_id, candidate), false)
  AS is_elbow
FROM e"""

SHORTLIST_SQL = "WITH" + GRID_CTES + "SELECT study_id, candidate, k, composite, shortlisted FROM shortlisted"

STABILITY_SUMMARY_SQL = "WITH" + GRID_CTES + "SELECT * FROM stability"

SELECT_MODEL_SQL = "WITH" + GRID_CTES + """
SELECT study_id, candidate, k, composite, mean_ari, stability, selection_score, status FROM selected"""

FINAL_MODEL_CONFIG_SQL = "WITH" + GRID_CTES + """
SELECT study_id, candidate, k, 42 AS seed, 20 AS n_init, 500 AS max_iter, silhouette, davies_bouldin,
       calinski_harabasz, inertia, mean_ari
FROM selected WHERE status = 'SELECTED'"""

SEED_SPREAD_SQL = """
SELECT study_id, candidate, k, count(DISTINCT seed) AS seeds, min(inertia) AS min_inertia,
       max(inertia) AS max_inertia, min(silhouette) AS min_silhouette, max(silhouette) AS max_silhouette,
       count(DISTINCT cluster_sizes) AS distinct_partitions, arg_min(seed, (inertia, seed)) AS best_seed
FROM (SELECT DISTINCT * FROM model_runs) GROUP BY study_id, candidate, k"""

CLUSTER_ACCEPTANCE_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_runs),
m AS (SELECT study_id, candidate, k, count(DISTINCT seed) AS seeds,
             max(CASE WHEN seed = 42 AND k BETWEEN 2 AND 10 THEN 1 END) AS g,
             count(*) FILTER (WHERE len(cluster_sizes) <> k OR list_min(cluster_sizes) <= 0) AS bad
      FROM r GROUP BY ALL),
s AS (SELECT study_id, count(DISTINCT candidate) AS candidates, count(*) FILTER (WHERE g = 1) AS grid_models,
             min(seeds) AS min_seeds, CAST(sum(bad) AS BIGINT) AS bad_sizes FROM m GROUP BY study_id),
a AS (SELECT study_id, count(*) FILTER (WHERE ari IS NULL OR ari < -1 OR ari > 1) AS bad_ari
      FROM seed_agreement GROUP BY study_id)
SELECT s.*, coalesce(a.bad_ari, 0) AS bad_ari,
       CASE WHEN candidates = 3 AND grid_models = 27 AND min_seeds = 7 AND bad_sizes = 0
                 AND coalesce(a.bad_ari, 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM s LEFT JOIN a USING (study_id)"""

DUPLICATE_RUN_KEYS_SQL = """
SELECT study_id, candidate, k, seed, count(*) AS copies FROM model_runs GROUP BY ALL HAVING count(*) > 1"""
