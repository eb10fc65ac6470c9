"""DataFrame-to-DataFrame jobs of the ledger: normalise, validate, merge, report."""
