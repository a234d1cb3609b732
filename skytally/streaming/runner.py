"""Run a streaming query until all available data is processed or the process receives a stop signal."""

import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

ProgressHandler = Callable[[StreamingQueryProgress], None]

STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)

_PROGRESS_INTERVAL_SECONDS = 1
_POLL_SECONDS = 0.02


def run_stream(
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
    on_progress: ProgressHandler | None = None,
) -> None:
    """Resume from `checkpoint`, process all available data, then return.

    With a trigger `interval`, such as "5 seconds", first run until Ctrl-C or SIGTERM. Data received up to that point
    is still processed, including the last partial batch. `on_progress` is called for every non-empty batch.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if interval:
        with _catch_stop_signals() as stop_event:
            _monitor_query(
                writer.trigger(processingTime=interval).start(),
                on_progress,
                stop_event.is_set,
            )
    _monitor_query(
        writer.trigger(availableNow=True).start(),
        on_progress,
        should_stop=lambda: False,
    )


@contextmanager
def _catch_stop_signals() -> Iterator[threading.Event]:
    """Set an event on a stop signal instead of interrupting the batch. Only the main thread receives signals."""
    stop_event = threading.Event()
    signals = (
        STOP_SIGNALS if threading.current_thread() is threading.main_thread() else ()
    )
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _monitor_query(
    query: StreamingQuery,
    on_progress: ProgressHandler | None,
    should_stop: Callable[[], bool],
) -> None:
    last_reported_id = -1

    def report_progress() -> None:
        nonlocal last_reported_id
        for progress in query.recentProgress if on_progress else ():
            if progress.batchId > last_reported_id and progress.numInputRows:
                last_reported_id = progress.batchId
                on_progress(progress)

    try:
        while not query.awaitTermination(_PROGRESS_INTERVAL_SECONDS):
            report_progress()
            if should_stop():
                _wait_for_running_batch(query)
                break
    finally:
        query.stop()
    report_progress()


def _wait_for_running_batch(query: StreamingQuery) -> None:
    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return None if progress is None else progress.batchId

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        time.sleep(_POLL_SECONDS)
