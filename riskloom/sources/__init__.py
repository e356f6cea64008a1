"""Readers and writers for the tables, files and models that the jobs exchange."""
