"""Preparation of training text for language models: filtering, scoring, deduplication, mixing and packing."""
