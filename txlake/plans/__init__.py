"""Composed jobs: the medallion plan, the history reports and the strict validator."""
