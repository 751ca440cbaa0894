"""Start, monitor and stop the streaming queries of a job as a group."""

import logging
import math
import secrets
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import chain, count, zip_longest

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnrisk.session import by_default
from txnrisk.sources.folders import Folder

log = logging.getLogger(__name__)

# Per-user or per-transaction state outgrows the heap. RocksDB keeps it on disk and checkpoints only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 0.02
# How often downstream stages are triggered while a large backlog is drained. Short runs use a shorter interval.
_FOLLOW_SECONDS = 3.0
# Grace period after cancelling a query's Spark jobs. A query that is still busy afterwards is interrupted.
_STOP_SECONDS = 10.0
# One core scores about 2 MB of compressed messages per second, so a batch of this size takes an eighth of the run.
_TASK_BYTES_PER_RUN_SECOND = 250_000
_MAX_TASK_BYTES = 2**30


class OutputFailedError(RuntimeError):
    """Raised when an output of a streaming job fails. The job's other outputs have been stopped."""

    def __init__(self, output: str):
        super().__init__(f"Output '{output}' failed")
        self.output = output


@dataclass(frozen=True)
class Output:
    """A streaming query with its own checkpoint.

    `batch_log` is the directory where the sink records its committed batches, if it keeps such a log.
    """

    name: str
    writer: DataStreamWriter
    checkpoint: str
    batch_log: str | None = None

    def has_started(self, spark: SparkSession) -> bool:
        return bool((Folder(spark, self.checkpoint) / "offsets").names())

    def check_resumable(self, spark: SparkSession) -> None:
        """Reject a new checkpoint on a non-empty sink: batch IDs would restart at 0 and be silently skipped."""
        has_batches = self.batch_log and Folder(spark, self.batch_log).names()
        if has_batches and not (Folder(spark, self.checkpoint) / "offsets").exists():
            raise ValueError(
                f"Output '{self.name}' already holds data that {self.checkpoint} knows nothing of"
            )


@dataclass(frozen=True)
class RunReport:
    """The result of a run. `finished` is False on timeout; `batches` counts the completed micro-batches observed."""

    finished: bool
    batches: int


@dataclass(frozen=True)
class StreamJob:
    """Outputs grouped into stages. Outputs within a stage run independently; later stages may read upstream output."""

    spark: SparkSession
    stages: Sequence[Sequence[Output]]
    batch_seconds: float = 0

    @classmethod
    def fan_out(cls, spark: SparkSession, *outputs: Output) -> "StreamJob":
        return cls(spark, [outputs])

    def then(self, downstream: "StreamJob") -> "StreamJob":
        return replace(self, stages=[*self.stages, *downstream.stages])

    def beside(self, other: "StreamJob") -> "StreamJob":
        stage_pairs = zip_longest(self.stages, other.stages, fillvalue=())
        return replace(self, stages=[[*left, *right] for left, right in stage_pairs])

    def every(self, seconds: float) -> "StreamJob":
        """Return a copy of the job with the given processing-time trigger interval."""
        return replace(self, batch_seconds=seconds)

    def is_new(self) -> bool:
        """Return True if no output in the first stage has checkpointed offsets yet."""
        return not any(output.has_started(self.spark) for output in self.stages[0])

    @contextmanager
    def started(self) -> Iterator[list[StreamingQuery]]:
        """Start the queries, yield them in stage order, and stop them on exit."""
        with _Run(self, run_seconds=None) as run:
            yield [run.start(output) for output in chain(*self.stages)]
            run.raise_any_failure()

    def run(
        self,
        run_seconds: float | None = None,
        until: Callable[[StreamingQuery], bool] = lambda query: False,
    ) -> RunReport:
        """Process input as it arrives: indefinitely, for `run_seconds`, or until every query satisfies `until`."""
        with _Run(self, run_seconds) as run:
            queries = [run.start(output) for output in chain(*self.stages)]
            return run.report(run.wait(queries, until))

    def drain(self, run_seconds: float | None = None) -> RunReport:
        """Process all currently available input and stop, timing out after `run_seconds`."""
        with _Run(self, run_seconds) as run:
            for index, stage in enumerate(self.stages):
                if stage and not run.finish(
                    stage, followers=list(chain(*self.stages[index + 1 :]))
                ):
                    return run.report(finished=False)
            return run.report(finished=True)


class _Run:
    """Context manager for the queries of one run, which share a deadline. Always stops all queries on exit."""

    def __init__(self, job: StreamJob, run_seconds: float | None):
        self._spark = job.spark
        self._interval = f"{round(1000 * job.batch_seconds)} milliseconds"
        self._deadline = (
            math.inf if run_seconds is None else time.monotonic() + run_seconds
        )
        self._follow_seconds = min(_FOLLOW_SECONDS, (run_seconds or math.inf) / 3)
        self._started: list[tuple[Output, StreamingQuery]] = []
        self._batches_of_ended = 0
        for output in chain(*job.stages):
            output.check_resumable(job.spark)

    def __enter__(self) -> "_Run":
        return self

    def __exit__(self, *_: object) -> None:
        """Cancel the Spark jobs of busy queries, and stop each query once it has terminated or is between batches.

        `stop` alone can interrupt a query mid-write, and a partially written log can permanently prevent a restart.
        """
        stop_deadline = time.monotonic() + _STOP_SECONDS
        remaining = [query for _, query in self._started]
        while remaining:
            for query in list(remaining):
                if (
                    query.isActive
                    and query.status["isTriggerActive"]
                    and time.monotonic() < stop_deadline
                ):
                    self._spark.sparkContext.cancelJobGroup(query.runId)
                else:
                    query.stop()
                    remaining.remove(query)
            time.sleep(_POLL_SECONDS)

    def start(self, output: Output, available_now: bool = False) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if available_now
            else {"processingTime": self._interval}
        )
        with by_default(self._spark, STATE_SETTINGS):
            query = (
                output.writer.option("checkpointLocation", output.checkpoint)
                .trigger(**trigger)
                .start()
            )
        self._started.append((output, query))
        return query

    def finish(self, stage: Sequence[Output], followers: Sequence[Output]) -> bool:
        """Process all available input for a stage. Return False if the deadline is reached first."""
        # A pass that started while upstream stages were still writing has not seen all of the input.
        if not self.wait(self._active(stage)) or self._overdue():
            return False
        final_queries = [self.start(output, available_now=True) for output in stage]
        while not self.wait(final_queries, seconds=self._follow_seconds):
            if self._overdue():
                return False
            for downstream in followers:
                if not self._active([downstream]):
                    self.start(downstream, available_now=True)
        return True

    def wait(
        self,
        queries: Sequence[StreamingQuery],
        until: Callable[[StreamingQuery], bool] = lambda query: False,
        seconds: float = math.inf,
    ) -> bool:
        """Return True once `queries` are done, or False on timeout. Raise if any query in the run fails."""
        wait_deadline = min(self._deadline, time.monotonic() + seconds)
        while True:
            done = all(not query.isActive or until(query) for query in queries)
            self.raise_any_failure()
            if done or time.monotonic() >= wait_deadline:
                return done
            time.sleep(_POLL_SECONDS)

    def report(self, finished: bool) -> RunReport:
        return RunReport(
            finished,
            self._batches_of_ended
            + sum(_count_completed_batches(query) for _, query in self._started),
        )

    def raise_any_failure(self) -> None:
        for output, query in [
            (output, query) for output, query in self._started if not query.isActive
        ]:
            if error := query.exception():
                raise OutputFailedError(output.name) from error
            self._batches_of_ended += _count_completed_batches(query)
            self._started.remove((output, query))

    def _active(self, outputs: Sequence[Output]) -> list[StreamingQuery]:
        return [
            query
            for output, query in self._started
            if output in outputs and query.isActive
        ]

    def _overdue(self) -> bool:
        return time.monotonic() >= self._deadline


def _count_completed_batches(query: StreamingQuery) -> int:
    return sum("addBatch" in progress.durationMs for progress in query.recentProgress)


def run_until_drained(
    job_factory: Callable[[int], StreamJob], run_seconds: float
) -> int:
    """Repeat time-boxed runs, numbered from 1, until the input is drained, and return the last run number.

    Every run has the same time limit, so the job must size its batches to fit, e.g. with `max_batch_bytes_for_run`.
    """
    if run_seconds <= 0:
        raise ValueError(f"run_seconds must be above 0, not {run_seconds}")
    for run_number in count(1):
        report = job_factory(run_number).drain(run_seconds)
        if report.finished:
            break
        if not report.batches:
            log.warning(
                "Run %d completed no batch in %g seconds; the next repeats it",
                run_number,
                run_seconds,
            )
    return run_number


def max_task_bytes_for_run(run_seconds: float) -> int:
    """Return the maximum on-disk input bytes per task, sized so that several batches fit within `run_seconds`."""
    return math.ceil(min(run_seconds * _TASK_BYTES_PER_RUN_SECOND, _MAX_TASK_BYTES))


def max_batch_bytes_for_run(spark: SparkSession, run_seconds: float) -> int:
    return spark.sparkContext.defaultParallelism * max_task_bytes_for_run(run_seconds)


def new_run_id() -> str:
    """Generate a run ID made of epoch seconds, a hyphen and six random hex digits."""
    return f"{int(time.time())}-{secrets.token_hex(3)}"
