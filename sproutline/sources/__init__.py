"""Readers and writers for tables, documents, workbooks, curve files and reports."""
