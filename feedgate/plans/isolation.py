"""Exception types and error formatting for Spark job failures."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

JOB_FAILURES = (PySparkException, Py4JJavaError)


def format_failure_message(error: Exception) -> str:
    """Format an error as one line per exception, root cause first, without stack traces.

    Reports group failures by the first line, so it must not be Spark's generic wrapper exception.
    """
    if not isinstance(error, Py4JJavaError):
        return (
            str(error).partition("\nJVM stacktrace:")[0].strip() or type(error).__name__
        )
    messages, cause = [], error.java_exception
    while cause is not None:
        messages.append(cause.toString().partition("\n")[0])
        cause = cause.getCause()
    return "\n".join(dict.fromkeys(reversed(messages)))
