"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from flockwise.plans import (
    assignment,
    preparation,
    reporting,
    scaling,
    selection,
    words,
)


@pytest.fixture
def physical_plan(spark, small_data, capsys):
    def explain(plan) -> str:
        plan(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "plan",
    [
        assignment.point_distances,
        assignment.assign_per_config,
        assignment.assignment_margins,
        assignment.subspace_assignment,
        assignment.join_centers,
        scaling.scale_zscore,
        scaling.scale_labeled_vectors,
    ],
)
def test_assignment_and_scaling_do_not_shuffle_points(physical_plan, plan):
    assert not re.search(
        r"\bExchange|CartesianProduct|NestedLoop|BatchEvalPython", physical_plan(plan)
    )


@pytest.mark.parametrize(
    "plan",
    [
        preparation.cast_features,
        scaling.scale_minmax,
        assignment.point_distances,
        words.document_word_count,
    ],
)
def test_parsing_scaling_and_counting_stay_in_the_jvm(physical_plan, plan):
    assert not re.search("Python|Arrow", physical_plan(plan))


def test_filter_does_not_reevaluate_parsing(physical_plan):
    conditions = re.findall(r"Condition : .*", physical_plan(scaling.scale_minmax))
    assert conditions
    assert not any("RLIKE" in condition for condition in conditions)


def test_report_prunes_columns_and_labels_each_point_once(physical_plan):
    plan = physical_plan(reporting.monthly_cluster_drift)
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1
    assert "IsNotNull(scheduled_at)" in re.search(r"PushedFilters: .*", plan)[0]
    assert not re.search(
        "point_id|origin|loaded_at", re.search(r"ReadSchema: .*", plan)[0]
    )


def test_all_configurations_are_scored_in_one_scan(physical_plan):
    assert len(re.findall(r"\) Scan parquet", physical_plan(selection.cost_by_k))) == 1


def test_representatives_apply_window_group_limit_before_shuffle(physical_plan):
    assert re.search(
        r"row_number\(\), 5, Partial", physical_plan(reporting.cluster_representatives)
    )
