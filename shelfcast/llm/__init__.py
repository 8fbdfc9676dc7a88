"""Preparation of training text: quality and toxicity scoring, duplicate
removal, sharding, source mixing and sequence packing over a table of
documents.  Each module holds one operator."""
