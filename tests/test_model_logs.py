import pytest

from tillsight.operators import model_logs as ml
from tillsight.sources.tables import read_table

from helpers import assert_same

RUNS_ONLY = [
    ("model_grid", ml.model_grid, ml.MODEL_GRID_SQL),
    ("elbow", ml.elbow, ml.ELBOW_SQL),
    ("shortlist", lambda r: ml.shortlist(r).select("study_id", "candidate", "k", "composite", "shortlisted"),
     ml.SHORTLIST_SQL),
    ("seed_spread", ml.seed_spread, ml.SEED_SPREAD_SQL),
    ("duplicate_run_keys", ml.duplicate_run_keys, ml.DUPLICATE_RUN_KEYS_SQL),
]
BOTH = [
    ("select_model", ml.selection_matrix, ml.SELECT_MODEL_SQL),
    ("final_model_config", ml.final_model_config, ml.FINAL_MODEL_CONFIG_SQL),
    ("cluster_acceptance", ml.cluster_acceptance, ml.CLUSTER_ACCEPTANCE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", RUNS_ONLY, ids=[c[0] for c in RUNS_ONLY])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_runs(spark, sf_dir, odd_dir, which, name, fn, sql):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(fn(read_table(spark, d, "model_runs")), sql, d)


@pytest.mark.parametrize("name,fn,sql", BOTH, ids=[c[0] for c in BOTH])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_runs_and_agreement(spark, sf_dir, odd_dir, which, name, fn, sql):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(fn(read_table(spark, d, "model_runs"), read_table(spark, d, "seed_agreement")), sql, d)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stability(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(ml.stability_summary(read_table(spark, d, "seed_agreement")), ml.STABILITY_SUMMARY_SQL, d)


def test_recorded_selection(spark):
    """Selection rules on a made-up three-candidate grid with known composites."""
    import itertools

    rows = []
    # Made-up metrics: LOG_STANDARD k=2 dominates every metric and is stable.
    for cand, k in itertools.product(["STANDARD_RAW", "LOG_STANDARD", "ROBUST_RAW"], range(2, 11)):
        bonus = 1.0 if cand == "LOG_STANDARD" else 0.5
        sil = bonus / k
        rows.append((1, cand, k, 42, 5, 100.0 / k, sil, k / bonus, 1000.0 * bonus / k, 0.1,
                     [100] * (k - 1) + [100 + k]))
    runs = spark.createDataFrame(rows, "study_id long, candidate string, k long, seed long, iterations long, "
                                 "inertia double, silhouette double, davies_bouldin double, "
                                 "calinski_harabasz double, runtime_seconds double, cluster_sizes array<long>")
    agree = spark.createDataFrame(
        [(1, c, k, a, b, 1.0) for c in ["STANDARD_RAW", "LOG_STANDARD", "ROBUST_RAW"] for k in range(2, 11)
         for a in ml.SEEDS for b in ml.SEEDS],
        "study_id long, candidate string, k long, seed_a long, seed_b long, ari double")
    out = {(r.candidate, r.k): r for r in ml.selection_matrix(runs, agree).collect()}
    assert out[("LOG_STANDARD", 2)].status == "SELECTED"
    assert sum(r.status != "REJECTED" for r in out.values()) == 6
    assert out[("LOG_STANDARD", 2)].composite == 1.0
