"""Batch job entry points. Each takes its inputs and an output folder, writes its results and returns the main one."""
