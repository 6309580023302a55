"""Batch jobs that read from an input folder and write to an output folder."""
