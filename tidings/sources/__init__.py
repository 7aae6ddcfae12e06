"""Typed readers for landed tables, message logs and labelled text files."""
