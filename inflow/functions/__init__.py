"""Column-level helpers: name standardization, schemas and JSON payload decoding."""
