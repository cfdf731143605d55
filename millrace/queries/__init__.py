"""Jobs and reports, exposed as functions that take a SparkSession and a directory of tables.

The input tables are defined in ``millrace.sources.tables``. Queries that write output use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it.

A ``.sql`` file next to a query, with the same name, defines its expected result in DuckDB SQL.
The tests compare the two; see ``millrace.queries.expected``.
"""
