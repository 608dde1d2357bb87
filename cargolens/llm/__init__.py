"""Preparing training data for language models: cleaning, deduplication, mixing, packing and scoring."""
