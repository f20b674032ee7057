"""Score and apply Horn rules over large knowledge graphs with Spark."""

__version__ = "0.1.0"
