"""Restartable multi-step jobs that persist their results to an output directory."""
