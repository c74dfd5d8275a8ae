"""Spatial analysis of area boundaries and search locations."""
