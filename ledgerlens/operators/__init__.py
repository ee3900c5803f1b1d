"""DataFrame-to-DataFrame operators of the payments engine, grouped by concern."""
