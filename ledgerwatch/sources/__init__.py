"""Readers: extract tables, headed CSV files and JDBC databases."""
