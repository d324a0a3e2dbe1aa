"""Feature encoding, binary classifiers and their evaluation."""
