"""Readers and writers for landed feeds, networks, boundaries and exports."""
