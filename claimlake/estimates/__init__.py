"""Sketch-based approximations for queries that would need a full shuffle to compute exactly."""
