"""Task count must scale with row count, regardless of the session's shuffle partitions, without changing results."""

import random
import uuid

import pytest

from grandstand.models.next_emoji import build_reaction_contexts
from grandstand.queries import catalog, stated_sql
from grandstand.sources.tables import read_table
from tests.awkward import generate_edge_case_tables, write_tables
from tests.compare import assert_matches_sql
from tests.conditions import override_hot_key_threshold
from tests.rows import collect_multiset, make_connection_event, make_reaction

ROWS, ROWS_PER_TASK = 1_200, 40


@pytest.fixture
def audience(tmp_path, monkeypatch):
    """Write edge-case tables with ``ROWS`` extra reactions from regular users and ``ROWS`` from one hot-key user."""
    monkeypatch.setattr("grandstand.plans.partitions.ROWS_PER_TASK", ROWS_PER_TASK)
    rng = random.Random(5)
    tables = generate_edge_case_tables(seed=3)
    users = range(1_000, 1_200)
    senders = rng.choices(users[1:], k=ROWS) + [users[0]] * ROWS
    tables["reactions"] += [
        make_reaction(user, rng.choice(["sad", "heart"]), rng.randrange(600))
        for user in senders
    ]
    tables["connection_log"] += [
        make_connection_event(f"c{user}", "connect", rng.randrange(300), user=user)
        for user in users
    ]
    with override_hot_key_threshold(ROWS // 2):
        yield write_tables(tmp_path, tables)


def get_max_stage_tasks(spark, action) -> int:
    """Run ``action`` and return the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def assert_parallel_and_correct(spark, folder: str, query_name: str) -> None:
    num_tasks = get_max_stage_tasks(
        spark,
        lambda: assert_matches_sql(
            catalog()[query_name](spark, folder), stated_sql(query_name), folder
        ),
    )
    assert num_tasks >= 2 * ROWS / ROWS_PER_TASK


def test_participation_task_count_scales_with_rows(spark, audience):
    assert_parallel_and_correct(spark, audience, "audience_participation")


@pytest.mark.parametrize(
    "senders", ["user_id > 1000", "user_id = 1000"], ids=["ordinary", "flooding"]
)
def test_reaction_ordering_task_count_scales_with_rows(
    spark, audience, monkeypatch, senders
):
    reactions_df = read_table(spark, audience, "reactions").filter(senders)
    results = []
    assert (
        get_max_stage_tasks(
            spark,
            lambda: results.append(
                collect_multiset(build_reaction_contexts(reactions_df, 5))
            ),
        )
        >= ROWS / ROWS_PER_TASK
    )
    monkeypatch.setattr("grandstand.plans.partitions.ROWS_PER_TASK", ROWS)
    with override_hot_key_threshold(ROWS * 100):
        assert results == [collect_multiset(build_reaction_contexts(reactions_df, 5))]


def test_rollup_task_count_scales_with_rows(spark, audience):
    assert_parallel_and_correct(spark, audience, "count_rollup")
