"""Readers and writers: CSV history, the interaction and model stores, exports."""
