"""Readers: tables by name, JDBC databases and message streams."""
