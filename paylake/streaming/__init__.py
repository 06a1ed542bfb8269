"""Structured Streaming jobs over raw payments and CSV landings."""
