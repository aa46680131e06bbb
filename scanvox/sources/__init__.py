"""Readers: stored tables, PLY files, JSON lines and message streams."""
