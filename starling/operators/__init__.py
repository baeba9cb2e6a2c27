"""DataFrame-to-DataFrame operators of both job families."""
