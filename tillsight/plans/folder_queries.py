"""Every query as a function of (spark, data folder) over the parquet tables in that folder.

The folder holds one ``<table>.parquet`` per table (``invoice_lines``,
``invoice_text``, ``rfm_snapshot``, ``model_runs``, ``seed_agreement``,
``segment_points``, ``segment_labels``).  Jobs that write tables put them
in a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import (
    baskets,
    changes,
    cleaning,
    cluster_metrics,
    cohorts,
    column_audit,
    exceptions,
    explore,
    kmeans,
    model_logs,
    movement,
    quality,
    repeat_purchase,
    returns,
    rfm,
    scaling,
    segment_model,
    segmentation,
    silhouette,
)
from ..session import checkpoint_table, scratch_path
from ..sources.csv_files import write_csv
from ..sources.tables import invoice_lines, read_table, table_path
from ..sources.versioned import VersionedTable
from ..sources.text_export import read_transactions_csv as read_csv_lines, typed_invoice_lines
from ..streaming import invoice_stream
from . import jobs, loading, snapshots


def _lines(spark, d):
    return invoice_lines(spark, d)


def _t(spark, d, name):
    return read_table(spark, d, name)


def products_bought_together(spark: SparkSession, d: str) -> DataFrame:
    return baskets.products_bought_together(_lines(spark, d))


def match_returns(spark: SparkSession, d: str) -> DataFrame:
    return returns.match_returns(_lines(spark, d))


def net_customer_spend(spark: SparkSession, d: str) -> DataFrame:
    return returns.net_customer_spend(_lines(spark, d))


def cohort_retention(spark: SparkSession, d: str) -> DataFrame:
    return cohorts.cohort_retention(_lines(spark, d))


def audit_invoice_columns(spark: SparkSession, d: str) -> DataFrame:
    return column_audit.audit_columns(_lines(spark, d))


def predict_repeat_purchase(spark: SparkSession, d: str) -> DataFrame:
    """Purchases from September to November 2023, foreseen on the first of September."""
    return repeat_purchase.predict_repeat_purchase(_lines(spark, d), dt.date(2023, 9, 1))


def read_transactions_csv(spark: SparkSession, d: str) -> DataFrame:
    """Write the text export as CSV files and read them back as typed lines."""
    path = write_csv(_t(spark, d, "invoice_text"), scratch_path(spark, "transactions-csv"))
    return read_csv_lines(spark, path, null_tokens=["", "NA"])


# ---------------------------------------------------------------- cleaning
def dedupe_invoice_lines(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.dedupe_invoice_lines(_lines(spark, d))


def flag_invoice_exceptions(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.flag_invoice_exceptions(_lines(spark, d))


def exception_lines(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.exception_lines(_lines(spark, d))


def rfm_eligible_lines(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.rfm_eligible_lines(_lines(spark, d))


def cleaning_counts(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.cleaning_counts(_lines(spark, d))


def duplicate_lines(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.duplicate_lines(_lines(spark, d))


def table_fingerprint(spark: SparkSession, d: str) -> DataFrame:
    return quality.table_fingerprint(_lines(spark, d))


def input_contract(spark: SparkSession, d: str) -> DataFrame:
    tables = ["invoice_lines", "invoice_text"]  # as they are: the readers reject or drop columns
    return quality.input_contract({t: spark.read.parquet(f"{d}/{t}.parquet") for t in tables})


def eligibility_audit(spark: SparkSession, d: str) -> DataFrame:
    return quality.eligibility_audit(_lines(spark, d))


# ---------------------------------------------------------------- labelled-model metrics
def cluster_inertia(spark: SparkSession, d: str) -> DataFrame:
    return cluster_metrics.cluster_inertia(_t(spark, d, "segment_points"), _t(spark, d, "segment_labels"))


def silhouette_score(spark: SparkSession, d: str) -> DataFrame:
    return silhouette.silhouette_score(_t(spark, d, "segment_points"), _t(spark, d, "segment_labels"))


def davies_bouldin(spark: SparkSession, d: str) -> DataFrame:
    return cluster_metrics.davies_bouldin(_t(spark, d, "segment_points"), _t(spark, d, "segment_labels"))


def calinski_harabasz(spark: SparkSession, d: str) -> DataFrame:
    return cluster_metrics.calinski_harabasz(_t(spark, d, "segment_points"), _t(spark, d, "segment_labels"))


def cluster_sizes(spark: SparkSession, d: str) -> DataFrame:
    return cluster_metrics.cluster_sizes(_t(spark, d, "segment_labels"))


def adjusted_rand(spark: SparkSession, d: str) -> DataFrame:
    return cluster_metrics.adjusted_rand(_t(spark, d, "segment_labels"))


def cluster_size_pivot(spark: SparkSession, d: str) -> DataFrame:
    return cluster_metrics.cluster_size_pivot(_t(spark, d, "segment_labels"))


def cluster_review(spark: SparkSession, d: str) -> DataFrame:
    return cluster_metrics.cluster_review(_t(spark, d, "segment_labels"), _lines(spark, d))


def sampled_silhouette(spark: SparkSession, d: str) -> DataFrame:
    return silhouette.sampled_silhouette(_t(spark, d, "segment_points"), _t(spark, d, "segment_labels"))


# ---------------------------------------------------------------- exploration
def monthly_trend(spark: SparkSession, d: str) -> DataFrame:
    return explore.monthly_trend(_lines(spark, d))


def monthly_extremes(spark: SparkSession, d: str) -> DataFrame:
    return explore.monthly_extremes(_lines(spark, d))


def country_contribution(spark: SparkSession, d: str) -> DataFrame:
    return explore.country_contribution(_lines(spark, d))


def top_countries(spark: SparkSession, d: str) -> DataFrame:
    return explore.top_countries(_lines(spark, d))


def invoice_baskets(spark: SparkSession, d: str) -> DataFrame:
    return explore.invoice_baskets(_lines(spark, d))


def behavior_summary(spark: SparkSession, d: str) -> DataFrame:
    return explore.behavior_summary(_lines(spark, d))


def classify_exceptions(spark: SparkSession, d: str) -> DataFrame:
    return exceptions.classify_exceptions(_lines(spark, d))


def exception_profile(spark: SparkSession, d: str) -> DataFrame:
    return exceptions.exception_profile(_lines(spark, d))


def exception_pivot(spark: SparkSession, d: str) -> DataFrame:
    return exceptions.exception_pivot(_lines(spark, d))


def exception_totals(spark: SparkSession, d: str) -> DataFrame:
    return exceptions.exception_totals(_lines(spark, d))


def exception_by_country(spark: SparkSession, d: str) -> DataFrame:
    return exceptions.exception_by_country(_lines(spark, d))


def exception_by_product(spark: SparkSession, d: str) -> DataFrame:
    return exceptions.exception_by_product(_lines(spark, d))


def rfm_diagnostics(spark: SparkSession, d: str) -> DataFrame:
    return rfm.rfm_diagnostics(_lines(spark, d))


def spearman_matrix(spark: SparkSession, d: str) -> DataFrame:
    return explore.spearman_matrix(_lines(spark, d))


def strongest_correlation(spark: SparkSession, d: str) -> DataFrame:
    return explore.strongest_correlation(_lines(spark, d))


def monetary_pareto(spark: SparkSession, d: str) -> DataFrame:
    return explore.monetary_pareto(_lines(spark, d))


def top_customer_share(spark: SparkSession, d: str) -> DataFrame:
    return explore.top_customer_share(_lines(spark, d))


def score_profile(spark: SparkSession, d: str) -> DataFrame:
    return explore.score_profile(_lines(spark, d))


def score_heatmap(spark: SparkSession, d: str) -> DataFrame:
    return explore.score_heatmap(_lines(spark, d))


def rfm_histograms(spark: SparkSession, d: str) -> DataFrame:
    return explore.rfm_histograms(_lines(spark, d))


def basket_value_histogram(spark: SparkSession, d: str) -> DataFrame:
    return explore.basket_value_histogram(_lines(spark, d))


def boxplot_stats(spark: SparkSession, d: str) -> DataFrame:
    return explore.boxplot_stats(_lines(spark, d))


def approx_rfm_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return explore.approx_rfm_quantiles(_lines(spark, d))


def approx_monthly_customers(spark: SparkSession, d: str) -> DataFrame:
    return explore.approx_monthly_customers(_lines(spark, d))


# ---------------------------------------------------------------- RFM features
def reference_date(spark: SparkSession, d: str) -> DataFrame:
    return rfm.reference_date(_lines(spark, d))


def customer_rfm(spark: SparkSession, d: str) -> DataFrame:
    return rfm.customer_rfm(_lines(spark, d))


def rfm_distribution(spark: SparkSession, d: str) -> DataFrame:
    return rfm.rfm_distribution(_lines(spark, d))


def rfm_outlier_flags(spark: SparkSession, d: str) -> DataFrame:
    return rfm.rfm_outlier_flags(_lines(spark, d))


def rfm_outlier_summary(spark: SparkSession, d: str) -> DataFrame:
    return rfm.rfm_outlier_summary(_lines(spark, d))


def rfm_scores(spark: SparkSession, d: str) -> DataFrame:
    return rfm.rfm_scores(_lines(spark, d))


def rfm_score_distribution(spark: SparkSession, d: str) -> DataFrame:
    return rfm.rfm_score_distribution(_lines(spark, d))


def scale_standard(spark: SparkSession, d: str) -> DataFrame:
    return scaling.scale_standard(_lines(spark, d))


def scale_log_standard(spark: SparkSession, d: str) -> DataFrame:
    return scaling.scale_log_standard(_lines(spark, d))


def scale_robust(spark: SparkSession, d: str) -> DataFrame:
    return scaling.scale_robust(_lines(spark, d))


def scaled_features(spark: SparkSession, d: str) -> DataFrame:
    return scaling.scaled_features(_lines(spark, d))


def scaling_comparison(spark: SparkSession, d: str) -> DataFrame:
    return scaling.scaling_comparison(_t(spark, d, "segment_points"))


def rfm_acceptance(spark: SparkSession, d: str) -> DataFrame:
    return quality.rfm_acceptance(_lines(spark, d))


def validation_sample(spark: SparkSession, d: str) -> DataFrame:
    return quality.validation_sample(_lines(spark, d))


def reconcile_rfm(spark: SparkSession, d: str) -> DataFrame:
    return quality.reconcile_rfm(_lines(spark, d))


def feature_alignment(spark: SparkSession, d: str) -> DataFrame:
    return quality.feature_alignment(_t(spark, d, "segment_points"))


def rfm_run_summary(spark: SparkSession, d: str) -> DataFrame:
    return quality.rfm_run_summary(_lines(spark, d))


# ---------------------------------------------------------------- model logs
def model_grid(spark: SparkSession, d: str) -> DataFrame:
    return model_logs.model_grid(_t(spark, d, "model_runs"))


def elbow(spark: SparkSession, d: str) -> DataFrame:
    return model_logs.elbow(_t(spark, d, "model_runs"))


def shortlist(spark: SparkSession, d: str) -> DataFrame:
    return model_logs.shortlist(_t(spark, d, "model_runs")).select(
        "study_id", "candidate", "k", "composite", "shortlisted"
    )


def stability_summary(spark: SparkSession, d: str) -> DataFrame:
    return model_logs.stability_summary(_t(spark, d, "seed_agreement"))


def select_model(spark: SparkSession, d: str) -> DataFrame:
    return model_logs.selection_matrix(_t(spark, d, "model_runs"), _t(spark, d, "seed_agreement"))


def final_model_config(spark: SparkSession, d: str) -> DataFrame:
    return model_logs.final_model_config(_t(spark, d, "model_runs"), _t(spark, d, "seed_agreement"))


def seed_spread(spark: SparkSession, d: str) -> DataFrame:
    return model_logs.seed_spread(_t(spark, d, "model_runs"))


def cluster_acceptance(spark: SparkSession, d: str) -> DataFrame:
    return model_logs.cluster_acceptance(_t(spark, d, "model_runs"), _t(spark, d, "seed_agreement"))


def duplicate_run_keys(spark: SparkSession, d: str) -> DataFrame:
    return model_logs.duplicate_run_keys(_t(spark, d, "model_runs"))


# ---------------------------------------------------------------- K-Means
def kmeans_fit(spark: SparkSession, d: str) -> DataFrame:
    return kmeans.kmeans_fit(_t(spark, d, "segment_points"))


def kmeans_grid(spark: SparkSession, d: str) -> DataFrame:
    return segmentation.kmeans_grid(_t(spark, d, "segment_points"))


def multi_seed_runs(spark: SparkSession, d: str) -> DataFrame:
    return segmentation.multi_seed_runs(_t(spark, d, "segment_points"))


# ---------------------------------------------------------------- jobs
def clean_invoice_lines(spark: SparkSession, d: str) -> DataFrame:
    paths = jobs.clean_invoice_lines_job(_lines(spark, d), scratch_path(spark, "clean_invoice_lines"))
    return spark.read.parquet(paths["clean"])


def ingest_invoice_text(spark: SparkSession, d: str) -> DataFrame:
    paths = jobs.ingest_invoice_text_job(_t(spark, d, "invoice_text"), scratch_path(spark, "ingest_invoice_text"))
    return spark.read.parquet(paths["typed"])


def build_customer_rfm(spark: SparkSession, d: str) -> DataFrame:
    paths = jobs.build_customer_rfm_job(_lines(spark, d), scratch_path(spark, "build_customer_rfm"))
    return spark.read.parquet(paths["scored_rfm"])


def export_stage_tables(spark: SparkSession, d: str) -> DataFrame:
    """Run the hand-over job, which writes eight tables as CSV, and return its report."""
    return jobs.export_stage_tables_job(_lines(spark, d), scratch_path(spark, "export_stage_tables"))


def explore_retail_questions(spark: SparkSession, d: str) -> DataFrame:
    """Run the exploration job and return its index of written question tables."""
    return jobs.explore_retail_questions_job(_lines(spark, d), scratch_path(spark, "explore_retail_questions"))


def select_segmentation_model(spark: SparkSession, d: str) -> DataFrame:
    """The 27-model selection matrix of the model-selection job (which writes all its tables)."""
    paths, _sel = jobs.select_segmentation_model_job(_lines(spark, d), scratch_path(spark, "select_segmentation_model"))
    return spark.read.parquet(paths["selection"])


def cluster_assignments(spark: SparkSession, d: str) -> DataFrame:
    """Every RFM customer with its cluster under the selected model (runs the selection job)."""
    paths, _sel = jobs.select_segmentation_model_job(_lines(spark, d), scratch_path(spark, "cluster_assignments"))
    return spark.read.parquet(paths["assignments"])


def segment_profile(spark: SparkSession, d: str) -> DataFrame:
    """Describe the clusters of the selected model (runs the selection job)."""
    return segmentation.segment_profile(cluster_assignments(spark, d))


def customer_segment_drift(spark: SparkSession, d: str) -> DataFrame:
    """Each customer's cluster before July 2023 and now, under the model selected now."""
    lines = checkpoint_table(rfm.stored_form(_lines(spark, d)))
    paths, _sel = jobs.select_segmentation_model_job(lines, scratch_path(spark, "customer_segment_drift"))
    model = segment_model.load(spark, paths["segment_model"])
    before = lines.filter("invoice_date < timestamp_ntz'2023-07-01'")
    return segment_model.segment_drift(model, rfm.customer_rfm(before), rfm.customer_rfm(lines))


def changed_invoice_lines(spark: SparkSession, d: str) -> DataFrame:
    """Lines in which the stored invoice table and the typed text export differ."""
    return changes.changed_rows(_lines(spark, d), typed_text_lines(spark, d))


def monthly_customer_movement(spark: SparkSession, d: str) -> DataFrame:
    """Store one customer summary per month and compare all months from these alone."""
    path = scratch_path(spark, "monthly_customer_summaries")
    jobs.write_table(movement.monthly_summaries(_lines(spark, d)), path)
    return movement.customer_movement(spark.read.parquet(path))


def load_invoice_export(spark: SparkSession, d: str) -> DataFrame:
    """Load the text export into a stored table of the invoice lines; what became of each row."""
    table = VersionedTable(spark, scratch_path(spark, "stored_invoice_lines"))
    table.replace(_lines(spark, d))
    return loading.load_invoice_export(table, _t(spark, d, "invoice_text"), scratch_path(spark, "unreadable_lines"))


def _stored_snapshot(spark: SparkSession, d: str, name: str) -> VersionedTable:
    table = VersionedTable(spark, scratch_path(spark, name))
    snapshots.start_snapshot(table, _t(spark, d, "rfm_snapshot"))
    return table


def refresh_rfm_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Store the snapshot, refresh it in place and return what the table then holds."""
    table = _stored_snapshot(spark, d, "refresh_rfm_snapshot")
    snapshots.refresh_snapshot(table, _lines(spark, d))
    return table.read()


def snapshot_history(spark: SparkSession, d: str) -> DataFrame:
    """Refresh the stored snapshot month by month since it was taken; what changed in each version."""
    table = _stored_snapshot(spark, d, "snapshot_history")
    snapshots.refresh_by_month(table, _lines(spark, d), since="2023-07")
    return snapshots.snapshot_history(table)


def verify_readback(spark: SparkSession, d: str) -> DataFrame:
    """Run the cleaning job, then re-read each table it wrote and check rows against its counts."""
    lines = checkpoint_table(cleaning.counted_lines(_lines(spark, d)))
    paths = jobs.clean_invoice_lines_job(lines, scratch_path(spark, "verify_readback"))
    counts = cleaning.cleaning_counts(lines).first()
    expected = {"clean": counts["clean_rows"], "exceptions": counts["exception_rows"],
                "eligible": counts["eligible_rows"], "counts": 1}
    return jobs.verify_readback(spark, paths, expected)


# ---------------------------------------------------------------- streams
def stream_clean_invoice_lines(spark: SparkSession, d: str) -> DataFrame:
    """Replay the invoice lines as a stream and return the clean lines it committed."""
    base = scratch_path(spark, "stream_clean_invoice_lines")
    sink = os.path.join(base, "lines")
    invoice_stream.stream_clean_lines(spark, table_path(d, "invoice_lines"), sink, os.path.join(base, "checkpoint"))
    return invoice_stream.read_clean_sink(spark, sink)


def stream_monthly_revenue(spark: SparkSession, d: str) -> DataFrame:
    """Replay the invoice lines as a stream and return the maintained monthly figures."""
    base = scratch_path(spark, "stream_monthly_revenue")
    partials = os.path.join(base, "partials")
    invoice_stream.stream_monthly_revenue(spark, table_path(d, "invoice_lines"), partials, os.path.join(base, "checkpoint"))
    return invoice_stream.monthly_revenue_view(spark, partials)


def stream_customer_rfm(spark: SparkSession, d: str) -> DataFrame:
    """Replay the invoice lines as a stream and return the maintained customer figures."""
    base = scratch_path(spark, "stream_customer_rfm")
    partials = os.path.join(base, "partials")
    invoice_stream.stream_customer_rfm(spark, table_path(d, "invoice_lines"), partials, os.path.join(base, "checkpoint"))
    return invoice_stream.customer_rfm_view(spark, partials)


def typed_text_lines(spark: SparkSession, d: str) -> DataFrame:
    """The text export typed like ``invoice_lines`` (no job outputs)."""
    return typed_invoice_lines(_t(spark, d, "invoice_text"))


def flagship(spark: SparkSession, d: str) -> DataFrame:
    """The scored customer table: RFM, outlier flags and quintile scores."""
    return rfm.build_customer_rfm_table(_lines(spark, d))

