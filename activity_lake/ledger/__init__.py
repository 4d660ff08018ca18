"""The append-only ledger of load outcomes."""
