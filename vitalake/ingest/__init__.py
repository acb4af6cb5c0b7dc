"""Ingestion of source files into raw tables. Values land unchanged, with source file and load time."""
