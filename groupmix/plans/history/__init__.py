"""Historical analysis of supplier and network changes."""
