"""Collect shuffle, output and task metrics for the Spark jobs run in a block of code."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4


@contextmanager
def usage(spark):
    """Yield metrics populated on exit: ``shuffled_rows``, ``written_rows`` and ``most_tasks`` (max tasks per stage)."""
    context = spark.sparkContext
    job_group_id = uuid4().hex
    metrics = SimpleNamespace()
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.shuffled_rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.written_rows = sum(stage.outputRecords() for stage in stages)
    metrics.most_tasks = max(stage.numCompleteTasks() for stage in stages)
