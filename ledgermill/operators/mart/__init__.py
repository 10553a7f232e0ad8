"""The star schema: dimensions, product allocation, the fact table and the signed ledger."""
