"""End-to-end load jobs and reports built from sources, operators and sinks."""
