"""Readers and writers: input tables, export folders, output tables and the model registry."""
