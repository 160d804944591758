"""Distributed primitives that keep per-task work bounded regardless of table size or data skew."""
