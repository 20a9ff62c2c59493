"""Panel stores that are updated by incremental *loads* of complete periods.

Each load is atomic and idempotent, and does not read previously loaded rows.
"""
