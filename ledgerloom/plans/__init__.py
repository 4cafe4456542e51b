"""The named jobs: each combines operators into one whole result."""
