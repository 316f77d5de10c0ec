"""Readers and writers: tables, the keyed log, sinks and the forward to the next tier."""
