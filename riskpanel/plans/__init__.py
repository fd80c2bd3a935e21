"""Batch jobs that read from input paths and write to output paths, run by a scheduler or from the command line."""
