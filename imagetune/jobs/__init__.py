"""Job entry points that read inputs, run transformations and write results."""
