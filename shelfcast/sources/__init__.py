"""Readers and writers: input tables, landed CSV files and the lake folders."""
