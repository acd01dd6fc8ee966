"""Reusable DataFrame steps with real logic: rankings and per-key counts."""
