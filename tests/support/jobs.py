"""Helpers for tracking Spark stages and verifying concurrent execution."""

import itertools
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from unittest import mock

from pyspark.sql import SparkSession


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage that ran in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    task_counts = []
    previous_group_id = sc.getLocalProperty("spark.jobGroup.id")
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", previous_group_id)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    task_counts += [
        info.numTasks
        for info in map(tracker.getStageInfo, sorted(stage_ids))
        if info and info.numCompletedTasks
    ]


@contextmanager
def at_the_same_time(*functions: tuple[object, str]) -> Iterator[None]:
    """Block the first call to each ``(owner, name)`` function on a barrier that times out unless all run concurrently."""
    barrier = threading.Barrier(len(functions), timeout=120)

    def wrap_with_barrier(original: Callable) -> Callable:
        call_counter = itertools.count()

        def wrapper(*args, **kwargs):
            if not next(call_counter):
                barrier.wait()
            return original(*args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for owner, name in functions:
            patches.enter_context(
                mock.patch.object(owner, name, wrap_with_barrier(getattr(owner, name)))
            )
        yield
