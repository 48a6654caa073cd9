"""Readers and writers: input tables, CSV and text files, stored tables and scratch space."""
