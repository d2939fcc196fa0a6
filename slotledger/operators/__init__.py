"""Reusable Spark building blocks: de-duplicated facts, pricing, offers, ids, graph loops."""
