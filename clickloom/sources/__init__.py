"""Readers and writers for the tables, text formats and directories shared between jobs."""
