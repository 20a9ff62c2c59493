"""Readers for input tables with explicit schemas, and writers for results and forecasters."""
