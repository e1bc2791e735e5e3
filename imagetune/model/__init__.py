"""Networks, their weights and the optimiser."""
