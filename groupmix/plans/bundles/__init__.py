"""Transform bundles of raw source files into tables, reports and maps."""
