"""Composed jobs: the forecast pipeline and the queries built on it."""
