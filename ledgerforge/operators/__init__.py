"""DataFrame-to-DataFrame operators of the ledger conversion and publishing."""
