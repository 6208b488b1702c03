"""Readers and writers for tables, the landing folder, archives and scratch space."""
