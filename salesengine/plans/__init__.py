"""Composite reports built from the operators, each computing shared inputs once."""
