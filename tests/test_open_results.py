"""Tests for jobs with no SQL equivalent: estimates, ML models, row IDs and Python UDFs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml import PipelineModel

from factmill.jobs import learning, user_rules
from factmill.jobs.definitions import build_definition_query
from factmill.jobs.reloading import dispositions_with_row_ids
from factmill.jobs.staffing import agent_duration_effects
from factmill.jobs.user_functions import user_scalar_menu_path
from tests.support import run_sql, table, collect_sorted_tuples


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def frame(data_dir: str, name: str) -> pd.DataFrame:
    return run_sql(data_dir, build_definition_query(name)).to_pandas()


def test_conversion_model_generalizes_to_holdout_calls(spark, medium_dir, tmp_path):
    model_path = str(tmp_path / "model")
    scored = learning.learn_call_conversion(
        spark, medium_dir, model_path=model_path
    ).toPandas()
    assert PipelineModel.load(model_path).stages

    calls = frame(medium_dir, "blend_outcomes_to_calls").set_index("call_id")
    converted = calls.sum_outcome_amount.notna().astype(int)
    is_training = calls.time_call_start.dt.date < learning.TRAINING_END
    assert (
        scored.set_index("call_id").converted.to_dict()
        == converted[~is_training].to_dict()
    )

    def log_loss(probability) -> float:
        return -np.log(np.where(scored.converted, probability, 1 - probability)).mean()

    positive_scores, negative_scores = (
        scored.probability[scored.converted == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.75
    assert log_loss(scored.probability) < 0.9 * log_loss(converted[is_training].mean())


@pytest.mark.parametrize("training_end", [learning.TRAINING_END, dt.date(2020, 1, 1)])
def test_edge_case_or_missing_training_data_yields_valid_probabilities(
    spark, odd_dir, training_end
):
    scored = learning.learn_call_conversion(
        spark, odd_dir, training_end=training_end
    ).toPandas()
    assert len(scored) and scored.probability.between(0, 1).all()


def test_saves_constant_model_when_training_set_is_empty(
    spark, odd_dir, tmp_path, caplog
):
    options = {
        "model_path": str(tmp_path / "model"),
        "training_end": dt.date(2019, 1, 1),
    }
    scored = learning.learn_call_conversion(spark, odd_dir, **options).toPandas()
    assert set(scored.probability) == {0.5} and "even odds" in caplog.text
    assert PipelineModel.load(options["model_path"]).stages


@pytest.mark.parametrize("count", [0, 1, 2, 7])
def test_segmentation_handles_identical_customers_and_empty_input(spark, count):
    schema = "cnt_calls int, sum_seconds int, sum_outcome_amount int"
    segmented = learning.segment_customers(table(spark, schema, [(1, 60, 0)] * count))
    assert collect_sorted_tuples(segmented, "segment") == [(0,)] * count


def remove_path_loops(steps: list[str]) -> list[str]:
    """Remove loops from a path by keeping each step and resuming after its last occurrence."""
    if not steps:
        return []
    return [
        steps[0],
        *remove_path_loops(steps[len(steps) - steps[::-1].index(steps[0]) :]),
    ]


def test_removes_loops_from_menu_paths(spark, data_dir):
    def compute_expected(path: str | None) -> tuple:
        steps = [step for step in (path or "").split(">") if step]
        return (
            (None, None)
            if path is None
            else (len(steps), ">".join(remove_path_loops(steps)))
        )

    paths = collect_sorted_tuples(
        run_sql(data_dir, "select recording_id, menu_path from call_recordings")
    )
    assert collect_sorted_tuples(user_scalar_menu_path(spark, data_dir)) == [
        (n, *compute_expected(p)) for n, p in paths
    ]


@given(st.lists(st.sampled_from("abcd"), max_size=30))
def test_strip_loops_is_idempotent(steps):
    stripped = user_rules.strip_loops(pd.Series([">".join(steps)]))
    assert (
        stripped[0]
        == ">".join(remove_path_loops(steps))
        == user_rules.strip_loops(stripped)[0]
    )


@given(
    st.dictionaries(
        st.integers(11, 2**31 - 1), st.integers(1, 40), min_size=1, max_size=8
    )
)
def test_histogram_trimmed_mean_matches_trimmed_mean_of_raw_values(histogram):
    values = sorted(value for value, count in histogram.items() for _ in range(count))
    trimmed = values[len(values) // 10 : len(values) - len(values) // 10]
    mean = user_rules.trimmed_mean(
        pa.array(histogram.keys()), pa.array(histogram.values())
    )
    assert mean == pytest.approx(sum(trimmed) / len(trimmed))
