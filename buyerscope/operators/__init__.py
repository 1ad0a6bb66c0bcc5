"""DataFrame-to-DataFrame analytics. Operators never read or write the caller's directories."""
