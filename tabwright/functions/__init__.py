"""Expressions and reshaping helpers that the operators are built from."""
