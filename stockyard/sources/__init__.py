"""Scans of the provider landings and reads/writes of the bronze tables."""
