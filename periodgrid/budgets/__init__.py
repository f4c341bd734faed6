"""Jobs that load, version, phase and rebalance the budget."""
