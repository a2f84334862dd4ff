"""Whole jobs: the application's lifecycle and one job per query over a folder of tables."""
