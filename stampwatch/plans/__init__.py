"""End-to-end jobs that compose operators and write to the stored state in a safe order."""
