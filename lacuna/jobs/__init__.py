"""End-to-end jobs that read from an input location and write to an output folder. Run with ``python -m lacuna``."""
