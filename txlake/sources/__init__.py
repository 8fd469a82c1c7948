"""Sources: recorded topics, live topics and lake layers."""
