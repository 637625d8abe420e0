"""Composed batch jobs and the reports built on them."""
