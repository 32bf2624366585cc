"""Operators that prepare text for training language models: each module holds one operator and its job."""
