"""Reusable DataFrame operators: relational, dimensional, incremental, history and quality."""
