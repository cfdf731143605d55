"""Event processing and change data capture (CDC) jobs on Apache Spark.

``functions`` provides column expressions and ``operators`` the DataFrame transformations built on
them. ``sources``, ``sinks`` and ``streaming`` connect these to external systems, ``plans`` chains
them from a configuration file, ``cdc`` implements change data capture, ``insights`` helps size and
tune the jobs, and ``queries`` runs each job against a directory of tables.
"""

__version__ = "0.1.0"
