"""Generic DataFrame operators, independent of practices, networks and suppliers."""
