"""Atomic writers: output becomes visible only once it is complete."""
