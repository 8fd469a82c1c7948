"""Sinks: lake layers, topics (Kafka or a folder standing in for one) and Delta tables."""
