"""Shared storage utilities: basic file operations, run-scoped directories and scratch space."""
