"""Operators for preparing text corpora: archive, score, de-duplicate, search, pack, shard."""
