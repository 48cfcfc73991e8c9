"""Stateful jobs that span multiple runs: resumable fits and incrementally updated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockwise.incremental.assignments import AssignmentTable
from flockwise.incremental.model_history import ModelHistory
from flockwise.incremental.months import loaded_in, get_load_months
from flockwise.incremental.resumable import ResumableFit, ResumableSweep
from flockwise.incremental.totals_history import TotalsHistory
from flockwise.operators.lloyd import SWEEP
from flockwise.plans import inputs
from flockwise.session import scratch_folder
from flockwise.sources.tables import read_table


def kmeans_fit_resume(
    spark: SparkSession, folder: str, *, pause_after: int = 3, store: str | None = None
) -> DataFrame:
    """Pause a fit after ``pause_after`` iterations, resume it from its saved state alone, and return its log."""
    store = store or scratch_folder(spark, "resumable-fit")
    points = inputs.points(spark, folder)
    centers = inputs.start_centers(spark, folder)
    ResumableFit(spark, store, centers).run(
        points, pause_when=lambda fit: fit.iterations >= pause_after
    )
    resumed = ResumableFit(spark, store, centers)
    resumed.run(points)
    return resumed.log()


def kmeans_sweep_resume(
    spark: SparkSession, folder: str, *, store: str | None = None
) -> DataFrame:
    """Pause a sweep as soon as any configuration finishes, resume it, and return the stored summaries."""
    store = store or scratch_folder(spark, "resumable-sweep")
    points = inputs.points(spark, folder)
    centers = inputs.sweep_centers(spark, folder)
    ResumableSweep(spark, store, centers).run(
        points, pause_when=lambda fits: any(map(SWEEP.finished, fits.values()))
    )
    resumed = ResumableSweep(spark, store, centers)
    resumed.run(points)
    return resumed.summaries()


def kmeans_warm_refit(
    spark: SparkSession, folder: str, *, store: str | None = None
) -> DataFrame:
    """Return quarterly model versions, each refitted on all points to date with a warm start from the previous one."""
    store = store or scratch_folder(spark, "model-history")
    history = ModelHistory(spark, store, inputs.start_centers(spark, folder))
    history.refit(inputs.points(spark, folder))
    return history.versions().selectExpr(
        "quarter_start", "cluster_id", *inputs.CENTER_FEATURES, "n", "rounds"
    )


def assignments_upsert(
    spark: SparkSession, folder: str, *, store: str | None = None
) -> DataFrame:
    """Upsert the monthly batches into the assignment table in order and return each flight's current cluster."""
    store = store or scratch_folder(spark, "assignments")
    table = AssignmentTable(spark, store, inputs.saved_model(spark, folder))
    table.merge(read_table(spark, folder, "flights"))
    return table.read()


def cluster_totals_merge(
    spark: SparkSession, folder: str, *, store: str | None = None
) -> DataFrame:
    """Backfill past months, merge the latest month, and return cluster sizes and means as of each month end."""
    store = store or scratch_folder(spark, "totals-history")
    flights = read_table(spark, folder, "flights")
    history = TotalsHistory(spark, store, inputs.saved_model(spark, folder))
    months = get_load_months(flights)
    for batch_months in (months[:-1], months[-1:]):
        history.merge(flights.filter(loaded_in(*batch_months)))
    return history.versions()
