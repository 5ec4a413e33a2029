"""Readers for stored tables, capture files, profile documents and JDBC."""
