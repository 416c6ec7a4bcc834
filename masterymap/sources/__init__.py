"""Readers and writers: question catalogs, activity exports and the keyed store."""
