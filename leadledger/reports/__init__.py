"""Performance reports on partners, campaigns, message flows and individual customers."""
