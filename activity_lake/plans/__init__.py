"""End-to-end jobs: normal load, recovery load and publishing."""
