"""DataFrame-to-DataFrame operators: flattening, incremental cursors, de-duplication, quarantines."""
