"""Print records to the console."""

from pyspark.sql import DataFrame

from millrace.operators.records import POSITION_COLUMNS, format_record_line
from millrace.sinks import Sink
from millrace.sinks.folders import batch_folder, folder_sink, read_folder


def console_sink(path: str, max_lines: int = 20) -> Sink:
    """Return a sink that saves a ``printed_line`` per record and prints each batch's first lines."""
    file_sink = folder_sink(path)

    def write(records: DataFrame, batch_id: str) -> None:
        position_cols = [name for name in POSITION_COLUMNS if name in records.columns]
        file_sink(
            records.select(
                *position_cols, format_record_line(records).alias("printed_line")
            ),
            batch_id,
        )
        folder = batch_folder(path, batch_id)
        lines = read_folder(records.sparkSession, folder, "printed_line string").take(
            max_lines + 1
        )
        for (line,) in lines[:max_lines]:
            print(line)
        if len(lines) > max_lines:
            print(f"... all lines of this batch are in {folder}")

    return write
