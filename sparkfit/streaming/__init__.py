"""Incremental versions of jobs that keep their results current as input arrives."""
