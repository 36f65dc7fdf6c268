"""Measure the cost of an action using metrics from Spark's status store."""

import uuid
from collections import Counter


def capture_stages(spark, action):
    """Run an action and return the status store data for its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # A full status store evicts skipped stages first, and those add no cost.
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def cost_of(spark, action):
    """Sum the input and shuffle write metrics across the stages of an action."""
    cost = Counter()
    for stage in capture_stages(spark, action):
        cost["read"] += stage.inputRecords()
        cost["shuffled"] += stage.shuffleWriteRecords()
        cost["shuffled_bytes"] += stage.shuffleWriteBytes()
    return cost


def most_rows_held(spark, action):
    """Return the maximum rows read by any task in a stage that sorts or builds a hash table."""
    store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage in capture_stages(spark, action):
        if stage.peakExecutionMemory():
            tasks = store.taskList(stage.stageId(), stage.attemptId(), stage.numTasks())
            for task_index in range(tasks.size()):
                metrics = tasks.apply(task_index).taskMetrics().get()
                sources = metrics.inputMetrics(), metrics.shuffleReadMetrics()
                max_rows = max(
                    max_rows, sum(source.recordsRead() for source in sources)
                )
    return max_rows
