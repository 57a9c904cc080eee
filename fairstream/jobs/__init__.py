"""End-to-end batch jobs that read input files and produce a report or a saved result."""
