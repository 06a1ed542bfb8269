"""Input tables, CSV landings, and writers of stored tables."""
