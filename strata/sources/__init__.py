"""Readers and writers: raw tables, delivered extract lines and staged table writes."""
