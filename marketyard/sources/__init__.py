"""Input readers, and warehouse readers and writers."""
