"""End-to-end jobs that compose operators and persist their output tables."""
