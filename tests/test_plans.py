import re

import pytest
from taskspan.plans import modelling, picks
from taskspan.plans.inputs import enriched_picks


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_on_the_jvm_and_prunes_columns(spark, small):
    # The quantiles store their narrow input first; what fills that store is a plan of its own.
    stored = enriched_picks(spark, small).select("box_type", "pick_diff_seconds")
    plan = _plan(stored)
    for part in (plan, _plan(picks.median_seconds_by_box_type(spark, small))):
        assert "BatchEvalPython" not in part and "ArrowEvalPython" not in part
    # the unnamed export column is never read
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("unnamed_11" not in s for s in schemas)


def test_no_unpartitioned_window_over_pick_rows(spark, small):
    plan = _plan(picks.pick_sequence_in_order(spark, small))
    for line in plan.splitlines():
        if "Window [" in line and "row_number()" in line:
            assert "windowspecdefinition(" in line and "los_order_id" in line


def test_joins_of_frequencies_carry_no_durations(spark, small):
    plan = enriched_picks(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join", 1)
    assert "pick_diff_seconds" in above and "pick_diff" not in below


@pytest.mark.parametrize("job", [modelling.outlier_scores_fixed_centres, modelling.article_baseline_scores])
def test_models_store_only_the_columns_they_use(spark, small, monkeypatch, job):
    frame, stored = type(spark.range(0)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args, **kwargs: stored.append(df.columns) or checkpoint(df, *args, **kwargs))
    job(spark, small)
    assert stored and not {"source_file", "exported_at", "pick_end_date", "pick_diff"} & {name for columns in stored for name in columns}
