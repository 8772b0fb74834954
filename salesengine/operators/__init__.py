"""DataFrame operators over the conformed sales table.

``sales`` below always means the output of ``sources.ledger.prepare_sales``:
``txn_id`` plus the seven sale columns, NaN amounts already NULL.
"""
