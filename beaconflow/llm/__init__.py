"""Jobs that prepare text and embedding tables for training language models."""
