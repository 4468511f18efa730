"""Preparing text for training language models: cleaning, dedup, mixing, packing and search."""
