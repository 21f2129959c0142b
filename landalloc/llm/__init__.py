"""Jobs that prepare text for training language models: extraction, cleaning, deduplication, formatting, tokenizing."""
