"""Neighbour search that partitions space into cells and routes each point only to cells within its search radius."""
