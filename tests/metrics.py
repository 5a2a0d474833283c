"""Collect input and shuffle metrics from the Spark scheduler's stage counters."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of ``rows_read``, ``rows_shuffled`` and ``bytes_shuffled`` for the block's stages, populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    totals = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield totals
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(
        None,
        map(
            tracker.getJobInfo,
            range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
        ),
    )
    for stage in map(
        jvm_context.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        totals.update(
            rows_read=stage.inputRecords(),
            rows_shuffled=stage.shuffleWriteRecords(),
            bytes_shuffled=stage.shuffleWriteBytes(),
        )
