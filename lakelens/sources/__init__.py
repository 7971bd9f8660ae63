"""Readers: files, JDBC tables, document collections, raw CSV upload lines."""
