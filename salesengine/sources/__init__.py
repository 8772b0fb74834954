"""Readers and writers for the ledger, till exports, posted messages and reports."""
