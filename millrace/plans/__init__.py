"""Config-driven jobs, each with one source, a chain of processors, and sinks."""
