"""Structured Streaming versions of the weak-points job and the export totals."""
