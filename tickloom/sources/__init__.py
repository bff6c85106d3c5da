"""Data sources and sinks: tables, topics, the price feed and the language model."""
