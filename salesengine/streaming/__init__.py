"""Incremental and streaming maintenance of the current ledger and its reports."""
