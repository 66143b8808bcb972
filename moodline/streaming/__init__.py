"""Streaming jobs: the producer, the analyzer and the live tables maintained alongside them."""
