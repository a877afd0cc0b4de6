"""Readers of stored tables and uploaded contract files, and the typing of uploaded lines."""
