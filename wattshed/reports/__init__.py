"""Reports on energy, revenue, occupancy, outages and access, computed from the feeds."""
