"""DataFrame-to-DataFrame operators: block linking, reports, offline events, stake model."""
