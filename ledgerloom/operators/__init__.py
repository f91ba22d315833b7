"""Reusable DataFrame operators: cleansing, quality, upsert, ranking, sequences, trees, components."""
