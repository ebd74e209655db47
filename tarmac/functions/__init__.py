"""Scalar and aggregate building blocks, as SQL text or Columns."""
