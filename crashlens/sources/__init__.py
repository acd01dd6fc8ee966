"""Readers, writers and storage helpers for the crash extracts."""
