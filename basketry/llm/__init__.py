"""Operators that prepare text for training language models: cleaning, filtering, de-duplicating,
archiving, formatting and tokenizing. Nothing else in the library depends on this subpackage."""
