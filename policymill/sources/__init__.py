"""Readers and writers for catalog tables, CSV folders, the change log and scratch space."""
