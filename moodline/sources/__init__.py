"""Readers for topics, the raw feed, the archive tables, word lists and tracked keywords."""
