"""Readers and writers of the request log, saved responses, bar store and databases."""
