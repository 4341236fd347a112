"""Command-line interface that exposes each job as a command a scheduler can call."""
