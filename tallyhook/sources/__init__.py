"""Readers and writers of the event tables."""
