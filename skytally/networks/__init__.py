"""Graph analysis of traffic data: flows, airfields, corridors and fleets."""
