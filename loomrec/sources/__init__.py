"""Readers and writers: raw feed tables, ratings text files and stored tables."""
