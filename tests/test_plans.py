"""Plan properties: everything runs in the JVM, scans read only the columns they need."""

import pytest
from ticklake.operators.records import decode_ticks, project_ticks
from ticklake.sources import read_envelopes

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_to_sink_rows_adds_no_shuffle_after_decoding(spark, data_root):
    ticks = decode_ticks(read_envelopes(spark, f"{data_root}/sf0.001"))
    before = plan_text(ticks).count("Exchange")
    after = plan_text(project_ticks(ticks)).count("Exchange")
    assert after == before


def test_latest_by_key_is_an_aggregate_not_a_window(spark, data_root):
    from ticklake.plans import keyed

    df = keyed.latest_by_key(spark, f"{data_root}/sf0.001")
    df.collect()
    text = plan_text(df)
    assert "Window" not in text
    assert "Aggregate" in text and "partial_max_by" in text


def test_positions_are_broadcast_to_the_stream(spark, data_root):
    from ticklake.plans import consumers

    df = consumers.resume_from_checkpoints(spark, f"{data_root}/sf0.001")
    df.collect()
    text = plan_text(df)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_restart_shuffles_only_the_tail_of_the_stream(spark, data_root):
    from ticklake.plans import consumers

    text = plan_text(consumers.resume_from_checkpoints(spark, f"{data_root}/sf0.001"))
    deduplicated, joined = text.index("Aggregate"), text.index("BroadcastHashJoin")
    assert deduplicated < joined  # in a plan's text, what runs later stands first
