"""Multi-step pipelines from source to stored output, run by a scheduler directly or through their CLI commands."""
