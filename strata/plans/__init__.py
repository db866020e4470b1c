"""Warehouse builds composed from the operators: silver, gold, marts and loads."""
