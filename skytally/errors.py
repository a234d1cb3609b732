"""Job error handling: a one-line message naming the failed action, with the Spark error chained as the cause."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class JobError(RuntimeError):
    """Raised when a job cannot read an input, cannot write an output, or receives an unsupported request."""


@contextmanager
def failing_as(action: str) -> Iterator[None]:
    """Wrap Spark errors in a `JobError` whose message starts with "Cannot <action>"."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        first_line = cause.strip().partition("\n")[0]
        raise JobError(f"Cannot {action}: {first_line}") from error
