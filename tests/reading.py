"""Count the rows that Spark reads from files, including intermediate tables."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total input row count of all stages it triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    # Skipped stages read no rows, and long-running sessions soon evict them from the status store.
    executed_ids = [
        stage.stageId for stage in stages if stage and stage.numCompletedTasks
    ]
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in executed_ids
    )
