"""Sources and sinks: paged feed captures, landed NDJSON, partitioned tables."""
