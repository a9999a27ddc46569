"""Summaries kept current while the log arrives as a stream."""
