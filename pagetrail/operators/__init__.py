"""Reusable transformations that apply the page's logic across many visitors or documents."""
