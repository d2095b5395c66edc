"""Readers and writers: the given tables, landing folders and the written silver/gold tables."""
