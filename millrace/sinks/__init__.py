"""Output sinks.

A sink is a callable that takes a DataFrame and its batch label. Delivery is at-least-once: a batch
may be redelivered after a failure, always with the same label.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

Sink = Callable[[DataFrame, str], None]

BATCH_COLUMN = "batch_label"
