"""Utilities for scalable query plans: materialized tables, skew-aware joins and row numbering."""
