"""Build the profit-and-loss mart from the typed tables: attribution, pricing, staging, the mart and its variants."""
