"""Reusable DataFrame operators: numbering, audits, sketches, graphs, models."""
