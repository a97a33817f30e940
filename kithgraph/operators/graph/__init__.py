"""Operators on a static, undirected graph."""
