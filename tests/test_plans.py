"""Physical plans: no Python in the marts, no Cartesian products, top-k, pushdown and pruning."""

import pytest

from trackmart.plans import marts
from trackmart.plans.historic import classify_lines
from trackmart.schemas import EXPORT_LINE_SCHEMA, TRACK_SCHEMA
from trackmart.sources.files import materialize


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark):
    rows = [("t1", "A", "a1", "Ann, Bob", "al", "Al", None, 1, 1, 3.0, False, 60, "I", "u", None,
             "pop, rock", "Red", "")]
    df = spark.createDataFrame(rows, TRACK_SCHEMA)
    return materialize(df, "plan_tracks")


@pytest.mark.parametrize("name", list(marts.MART_MODELS))
def test_marts_stay_in_the_jvm(stored, name):
    plan = _plan(marts.MART_MODELS[name][1](stored))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


@pytest.mark.parametrize("model", [marts.top_labels, marts.top_artists_by_tracks])
def test_top_k_is_take_ordered(stored, model):
    assert "TakeOrderedAndProject" in _plan(model(stored))


def test_filter_and_columns_reach_the_scan(stored):
    plan = stored.sparkSession.table("plan_tracks").transform(marts.popular_historic)._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(popularity), GreaterThan(popularity,50)]" in plan
    assert "ReadSchema: struct<track_uri:string,track_name:string,popularity:int>" in plan


def test_genre_summary_aggregates_before_the_shuffle(stored):
    plan = _plan(marts.genre_summary(stored))
    assert plan.count("HashAggregate") >= 2


def test_top_k_per_group_limits_before_the_shuffle(stored):
    from trackmart.plans import reports
    plan = _plan(reports.top_tracks_by_genre(stored))
    assert plan.count("WindowGroupLimit") == 2


def test_lines_are_not_dealt_out_to_find_their_header(spark):
    lines = spark.createDataFrame([(1, "f", 1, "a,b")], EXPORT_LINE_SCHEMA)
    plan = _plan(classify_lines(lines))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
