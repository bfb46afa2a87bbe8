"""Geospatial jobs for networks: map layers, shapes, neighbours and premises."""
