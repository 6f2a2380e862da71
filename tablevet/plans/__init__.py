"""End-to-end jobs that compose operators and decide which results are computed once and reused."""
