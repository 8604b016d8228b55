"""Readers and writers for landed files, input tables and the warehouse."""
