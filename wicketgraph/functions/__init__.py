"""Scalar column functions: scores, identifiers, display formats and variant helpers."""
