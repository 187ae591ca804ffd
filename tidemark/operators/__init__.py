"""DataFrame-to-DataFrame operators for keyed event data."""
