"""Shared utilities for the operators."""
