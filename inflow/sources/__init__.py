"""Readers for files, JDBC databases, REST APIs and message logs."""
