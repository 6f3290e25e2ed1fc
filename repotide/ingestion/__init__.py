"""Transform landed crawler responses into a batch of raw repository rows."""
