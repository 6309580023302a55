from latewatch.session import create_local_dataframe
from latewatch.sources import saved_runs
from latewatch.sources.schemas import SAVED_RUNS
from tests.helpers import assert_same_rows
from tests.marketplace import NOON


def make_saved_runs(spark, *payloads):
    rows = [
        (run_id, NOON, None, None, payload, None)
        for run_id, payload in enumerate(payloads)
    ]
    return create_local_dataframe(spark, rows, SAVED_RUNS.ddl)


def test_only_valid_json_arrays_of_objects_are_parsed(spark):
    # Synthetic leaderboard payloads, each malformed in a different way.
    malformed = [
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        '[{}],"seal":"x"}',
        "{}",
        "[{},null]",
        "[{},3]",
        "[[{}]]",
        "[{},]",
    ]
    runs = make_saved_runs(
        spark,
        *malformed,
        "null",
        "[{'recall':1}]",
        '[{"recall":NaN}]',
        "",
        None,
        " [ {} ,\n{} ] ",
        "[]"
    )
    assert_same_rows(
        saved_runs.parse_saved_results(runs).select("run_id", "position"),
        [(14, 1), (14, 2)],
    )
    assert sorted(
        row.run_id for row in saved_runs.find_unreadable_runs(runs).collect()
    ) == list(range(14))


def test_type_mismatches_are_parsed_as_null(spark):
    runs = make_saved_runs(
        spark,
        '[{"model_name": 5, "recall": "0.5", "true_positive": 2.5, "threshold": true}]',
        '[{"model_name": {"a": 1}, "recall": [1], "true_positive": 1e30, "threshold": "0.3"}]',
        '[{"model_name": "M", "recall": 1, "true_positive": 9007199254740993, "threshold": 3e-1}]',
    )
    actual = saved_runs.parse_saved_results(runs).select(
        "run_id", "model_name", "recall", "true_positive", "threshold"
    )
    assert_same_rows(
        actual,
        [(0, *[None] * 4), (1, *[None] * 4), (2, "M", 1.0, 9007199254740993, 0.3)],
    )


def test_threshold_key_is_resolved_once_per_run(spark):
    runs = make_saved_runs(
        spark,
        '[{"decision_threshold": 0.4}, {"threshold": null}]',
        '[{}, {"decision_threshold": 0.4}]',
        "[{}]",
    )
    actual = saved_runs.parse_saved_results(runs).select(
        "run_id", "position", "threshold"
    )
    assert_same_rows(
        actual, [(0, 1, None), (0, 2, None), (1, 1, None), (1, 2, 0.4), (2, 1, 0.5)]
    )
