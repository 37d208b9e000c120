"""Execution strategies that distribute ordered computations so no group has to fit in one task."""
