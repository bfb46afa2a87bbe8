"""Reports on current supplier usage by network, by area and overall."""
