"""Readers and writers of stored tables, message topics, request files and result sinks."""
