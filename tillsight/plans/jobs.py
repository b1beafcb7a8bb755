"""End-to-end jobs: cleaning, text ingest, RFM build, exploration, model selection.

Each job reads its inputs as DataFrames, writes its tables as parquet under
an output folder given by the caller, checks what must hold, and returns
the paths it wrote.  Reused intermediates (the customer table, scaled
features, labels) are materialized once so the many branches of a job do
not recompute the de-duplicating shuffle.
"""

from __future__ import annotations

import inspect
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes, cleaning, exceptions, explore, quality, rfm, scaling, segment_model, segmentation
from ..operators.cluster_metrics import cluster_review
from ..session import checkpoint_table, materialize
from ..sources.csv_files import read_csv, write_csv
from ..sources.tables import INVOICE_COLUMNS
from ..sources.text_export import parse_failures, typed_invoice_lines


class JobFailed(RuntimeError):
    """A job stopped because one of its checks failed."""


def write_table(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def _out(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


# ---------------------------------------------------------------- cleaning
def clean_invoice_lines_job(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Write clean, exception and RFM-eligible tables and a reconciled count row.

    ``lines`` may be stored ``counted_lines``, which are not de-duplicated again.
    """
    counted = lines if cleaning.COPIES in lines.columns else checkpoint_table(cleaning.counted_lines(lines))
    flagged = cleaning.flag_invoice_exceptions(counted)
    clean = flagged.filter("is_clean").select(*INVOICE_COLUMNS).withColumn("amount", cleaning.line_amount())
    excluded = flagged.filter(~F.col("is_clean")).select(
        "invoice_no", "stock_code", "invoice_date", "quantity", "unit_price", "country", *cleaning.FLAG_COLUMNS
    )
    eligible = clean.filter(F.col("customer_id").isNotNull() & F.col("invoice_no").isNotNull())
    paths = {
        "clean": write_table(clean, _out(out_dir, "clean")),
        "exceptions": write_table(excluded, _out(out_dir, "exceptions")),
        "eligible": write_table(eligible, _out(out_dir, "eligible")),
    }
    counts = cleaning.cleaning_counts(counted).first()
    spark = lines.sparkSession
    written = {name: spark.read.parquet(p).count() for name, p in paths.items()}
    if written["clean"] != counts["clean_rows"] or written["exceptions"] != counts["exception_rows"]:
        raise JobFailed(f"written tables do not reconcile with counts: {written} vs {counts.asDict()}")
    if counts["clean_rows"] + counts["exception_rows"] != counts["distinct_rows"]:
        raise JobFailed("clean + exception rows differ from distinct rows")
    paths["counts"] = write_table(spark.createDataFrame([counts]), _out(out_dir, "counts"))
    return paths


def ingest_invoice_text_job(text: DataFrame, out_dir: str) -> dict[str, str]:
    """Type the text export (no row dropped) and report per column how many values failed to parse."""
    missing = [c for c in INVOICE_COLUMNS if c not in text.columns]
    if missing:
        raise JobFailed(f"text export lacks required columns: {', '.join(sorted(missing))}")
    if text.isEmpty():
        raise JobFailed("text export is empty")
    return {
        "typed": write_table(typed_invoice_lines(text), _out(out_dir, "typed")),
        "parse_failures": write_table(parse_failures(text), _out(out_dir, "parse_failures")),
    }


# ---------------------------------------------------------------- RFM build
def build_customer_rfm_job(lines: DataFrame, out_dir: str, sample_seed: int = 42) -> dict[str, str]:
    """Customer RFM, scored table, scaled candidates, checks, reconciliation and summaries.

    The distinct eligible lines are stored once for all steps but the fingerprints and the
    reconciliation, which go back to ``lines``.
    """
    before = quality.table_fingerprint(lines).first()
    stored = checkpoint_table(rfm.stored_form(lines))
    customers, reference = rfm.build_customer_rfm(stored)
    eligible = rfm.eligible_lines(stored)
    quality.require(quality.rfm_acceptance_of(customers, eligible, reference))
    ranked = rfm.ranked_rfm(customers)
    flagged = rfm.outlier_flags_from(customers, ranked)
    scores = rfm.scores_from(ranked)
    scored = flagged.join(scores, "customer_id").withColumns(
        {
            "score_string": F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]),
            "total_score": F.col("r_score") + F.col("f_score") + F.col("m_score"),
        }
    )
    paths = {
        "customer_rfm": write_table(customers, _out(out_dir, "customer_rfm")),
        "scored_rfm": write_table(scored, _out(out_dir, "scored_rfm")),
        "standard_raw": write_table(scaling.standard_features(customers), _out(out_dir, "standard_raw")),
        "log_standard": write_table(scaling.log_standard_features(customers), _out(out_dir, "log_standard")),
        "robust_raw": write_table(scaling.robust_features(customers, ranked), _out(out_dir, "robust_raw")),
    }
    sample = quality.validation_sample_of(customers, sample_seed)
    written = lines.sparkSession.read.parquet(paths["customer_rfm"])
    recon = materialize(quality.reconcile_rfm(lines, sample, (written, reference)))  # a row per sampled customer
    bad = recon.filter(~(F.col("date_match") & F.col("recency_match") & F.col("frequency_match") & F.col("monetary_match")))
    if not bad.isEmpty():
        raise JobFailed("sampled customers do not reconcile with source lines")
    paths["validation_sample"] = write_table(sample, _out(out_dir, "validation_sample"))
    paths["reconciliation"] = write_table(recon, _out(out_dir, "reconciliation"))
    paths["distribution"] = write_table(rfm.rfm_distribution(lines, customers=customers),
                                        _out(out_dir, "distribution"))
    paths["outlier_summary"] = write_table(rfm.rfm_outlier_summary(lines, customers=customers),
                                           _out(out_dir, "outlier_summary"))
    paths["run_summary"] = write_table(quality.rfm_run_summary(stored), _out(out_dir, "run_summary"))
    after = quality.table_fingerprint(lines).first()
    if before != after:
        raise JobFailed("input changed while the job ran")
    return paths


# ---------------------------------------------------------------- hand-over
def export_stage_tables_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Hand cleaned lines, exceptions, customer and scaled features over as CSV files.

    Builds the tables with the cleaning and the customer job, writes each under ``csv`` and reads it back
    from its files alone.  Returns one row per table about what was read; a table whose records
    don't all come back as written stops the job.  Null and empty text are the same in CSV.
    """
    spark = lines.sparkSession
    cleaned = clean_invoice_lines_job(lines, _out(out_dir, "cleaning"))
    built = build_customer_rfm_job(lines, _out(out_dir, "customers"))
    tables = {
        "clean": cleaned["clean"],
        "rfm_eligible": cleaned["eligible"],
        "cancellations_returns": cleaned["exceptions"],
        "rfm_customers": built["customer_rfm"],
        "rfm_with_scores": built["scored_rfm"],
        "rfm_standard_raw": built["standard_raw"],
        "rfm_log_standard": built["log_standard"],
        "rfm_robust_raw": built["robust_raw"],
    }
    report = []
    for name, path in tables.items():
        table = spark.read.parquet(path)
        back = checkpoint_table(_plain_text(read_csv(spark, write_csv(table, os.path.join(out_dir, "csv", name)))))
        if not changes.changed_rows(_plain_text(table), back).isEmpty():
            raise JobFailed(f"CSV files of {name} don't read back as written")
        customers = F.count_distinct(F.nullif("customer_id", F.lit(""))) if "customer_id" in back.columns else F.lit(None)
        empty = sum((F.count_if(F.col(c) == "") for c in back.columns), F.lit(0))
        read = back.agg(F.count(F.lit(1)), customers, empty).first()
        report.append((name, ",".join(back.columns), *read, True))
    return spark.createDataFrame(
        report, "table_name string, header string, rows long, customers long, empty_cells long, matches boolean"
    )


def _plain_text(table: DataFrame) -> DataFrame:
    return table.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in table.columns])


# ---------------------------------------------------------------- exploration
QUESTIONS = [
    # (question, table name, operator) in report order.
    ("Q01", "monthly_trend", explore.monthly_trend),
    ("Q01", "monthly_extremes", explore.monthly_extremes),
    ("Q02", "country_contribution", explore.country_contribution),
    ("Q02", "top_countries", explore.top_countries),
    ("Q03", "invoice_baskets", explore.invoice_baskets),
    ("Q03", "behavior_summary", explore.behavior_summary),
    ("Q03", "basket_value_histogram", explore.basket_value_histogram),
    ("Q04", "classified_exceptions", exceptions.classify_exceptions),
    ("Q04", "exception_profile", exceptions.exception_profile),
    ("Q04", "exception_pivot", exceptions.exception_pivot),
    ("Q04", "exception_totals", exceptions.exception_totals),
    ("Q04", "exception_by_country", exceptions.exception_by_country),
    ("Q04", "exception_by_product", exceptions.exception_by_product),
    ("Q05", "rfm_diagnostics", rfm.rfm_diagnostics),
    ("Q05", "spearman_matrix", explore.spearman_matrix),
    ("Q05", "strongest_correlation", explore.strongest_correlation),
    ("Q05", "rfm_histograms", explore.rfm_histograms),
    ("Q05", "boxplot_stats", explore.boxplot_stats),
    ("Q06", "monetary_pareto", explore.monetary_pareto),
    ("Q06", "top_customer_share", explore.top_customer_share),
    ("Q07", "score_profile", explore.score_profile),
    ("Q07", "score_heatmap", explore.score_heatmap),
]


def explore_retail_questions_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Answer the seven questions; each table is written and must not be empty.

    Returns an index with one row per written table.
    """
    spark = lines.sparkSession
    base = checkpoint_table(cleaning.known_distinct_lines(lines))
    customers = rfm.customer_rfm(base)
    rows = []
    for question, name, op in QUESTIONS:
        takes_customers = "customers" in inspect.signature(op).parameters
        result = op(base, customers=customers) if takes_customers else op(base)
        path = write_table(result, _out(out_dir, name))
        n = spark.read.parquet(path).count()
        if n == 0:
            raise JobFailed(f"{question} table {name} is empty")
        rows.append((question, name, path, n))
    return spark.createDataFrame(rows, "question string, table_name string, path string, rows long")


# ---------------------------------------------------------------- model selection
def select_segmentation_model_job(lines: DataFrame, out_dir: str) -> tuple[dict[str, str], segmentation.Selection]:
    """Sweep, shortlist, refit with seven seeds, select, review clusters and export assignments."""
    customers, _ = rfm.build_customer_rfm(lines)
    points = checkpoint_table(scaling.scaled_candidates(customers, rfm.ranked_rfm(customers)))
    quality.require(quality.feature_alignment(points))
    sel = segmentation.select_segmentation(points)
    shortlisted = sel.matrix.filter(F.col("status") != "REJECTED").select("candidate", "k")
    review_labels = sel.sweep.labels([(r["candidate"], r["k"]) for r in shortlisted.collect()])
    assigned = materialize(segmentation.assignments(sel, customers))
    paths = {
        "scaled_features": write_table(points, _out(out_dir, "scaled_features")),
        "kmeans_metrics": write_table(sel.sweep.grid_runs, _out(out_dir, "kmeans_metrics")),
        "elbow": write_table(segmentation.model_logs.elbow(sel.sweep.grid_runs), _out(out_dir, "elbow")),
        "multi_seed_runs": write_table(sel.stability.runs, _out(out_dir, "multi_seed_runs")),
        "seed_agreement": write_table(sel.stability.agreement, _out(out_dir, "seed_agreement")),
        "stability": write_table(segmentation.model_logs.stability_summary(sel.stability.agreement),
                                 _out(out_dir, "stability")),
        "selection": write_table(segmentation.selection_table(sel), _out(out_dir, "selection")),
        "cluster_review": write_table(cluster_review(review_labels, lines, customers), _out(out_dir, "cluster_review")),
        "assignments": write_table(materialize(assigned), _out(out_dir, "assignments")),
        "segment_model": segment_model.save(segment_model.selected(sel, customers), lines.sparkSession, _out(out_dir, "segment_model")),
        "final_model": write_table(
            segmentation.model_logs.final_model_config(sel.sweep.grid_runs, sel.stability.agreement),
            _out(out_dir, "final_model"),
        ),
    }
    checks = segmentation.segmentation_acceptance(sel, assigned)
    paths["acceptance"] = write_table(checks, _out(out_dir, "acceptance"))
    quality.require(checks)
    return paths, sel


# ---------------------------------------------------------------- read-back
def verify_readback(spark: SparkSession, outputs: dict[str, str], expected_rows: dict[str, int] | None = None) -> DataFrame:
    """Re-read each written table: readable, rows, columns and PASS / FAIL."""
    rows = []
    for name, path in outputs.items():
        try:
            df = spark.read.parquet(path)
            n, cols, ok = df.count(), len(df.columns), True
        except Exception:  # unreadable output is reported, not raised
            n, cols, ok = 0, 0, False
        want = (expected_rows or {}).get(name)
        status = "PASS" if ok and cols > 0 and (want is None or want == n) else "FAIL"
        rows.append((name, path, ok, n, cols, status))
    return spark.createDataFrame(rows, "output string, path string, readable boolean, rows long, columns long, status string")
