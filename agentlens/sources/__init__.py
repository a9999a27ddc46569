"""Reading the agent log and the price list, and storing derived tables."""
