"""Readers and writers for input files, output directories and stored tables."""
