"""Operators for preparing text collections at scale, one module each."""
