"""Readers for the stored tables and the topic archives."""
