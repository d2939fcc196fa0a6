"""Analytics and batch jobs for a business that rents sports venues by time slot.

The package works on twelve tables (accounts, venues, slots, price rules, offers,
bookings, payment attempts, wallets, the wallet ledger, top-ups and reviews) with
Spark DataFrames: reports, data-quality checks, lookups, replay pipelines that apply
the business rules to whole batches, and Structured Streaming versions of them.
"""

from slotledger.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
