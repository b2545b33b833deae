"""Readers for watched tables and their captures."""
