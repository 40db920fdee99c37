"""DataFrame-to-DataFrame operators over long tables keyed by (ticker, date)."""
