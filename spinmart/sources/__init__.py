"""Readers for raw files under a prefix, archives of those files, and their JSON records."""
