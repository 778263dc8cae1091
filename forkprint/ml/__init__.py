"""Footprint models: two regression tasks and country clustering."""
