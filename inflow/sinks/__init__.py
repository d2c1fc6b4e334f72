"""Table writers, CSV export and archiving of loaded files."""
