"""Preparing training corpora: de-duplication, filtering, mixing, tokens, shards and vector search."""
