"""What a run of wallet events makes of any balance it may start from.

A wallet payment above the balance is refused and changes nothing, so what a later event does
depends on all before it. Following one balance takes the events one after the other, but many
opening balances can be followed at once, and most of them soon meet: an account that keeps
running low forgets where it started. The result is a table from opening to closing state, and
runs whose tables are known can be strung together without looking at their events again.
"""

from __future__ import annotations

import zlib

import numpy as np

#: The opening balances that are followed, in whole units.
LOWEST, HIGHEST = -1_000, 15_000
#: Events between two searches for balances that have met.
MEET_EVERY = 16
#: Confirmed bookings are counted up to this.
SEVERAL = 2


def whole_units(cents: np.ndarray) -> np.ndarray:
    """Whole units from cents, rounding half away from zero."""
    return np.sign(cents) * ((np.abs(cents) + 50) // 100)


class Ways:
    """States of one account after some events, for every opening balance and no booking confirmed yet."""

    def __init__(self):
        self.way = np.arange(HIGHEST - LOWEST)
        self.balance = np.arange(LOWEST, HIGHEST)
        self.confirmed, self.booking = np.zeros_like(self.balance), np.zeros_like(self.balance)
        self.events = 0

    def credit(self, cents: int) -> None:
        self.balance = whole_units(self.balance * 100 + cents)
        self._met()

    def pay(self, booking: int, cents: int | None) -> None:
        """A payment for ``booking``; ``cents`` only if it comes from the wallet."""
        accepted = np.ones(len(self.balance), bool) if cents is None else self.balance * 100 >= cents
        another = accepted & (self.confirmed == 1) & (self.booking != booking)
        first = accepted & (self.confirmed == 0)
        self.confirmed[first], self.booking[first] = 1, booking
        self.confirmed[another], self.booking[another] = SEVERAL, 0
        if cents is not None:
            self.balance = np.where(accepted, whole_units(self.balance * 100 - cents), self.balance)
        self._met()

    def _met(self, every: int = MEET_EVERY) -> None:
        self.events += 1
        if self.events % every == 0 and len(self.balance) > 1:
            states = np.stack((self.balance, self.confirmed, self.booking))
            order = np.lexsort(states)
            new = np.append(True, (np.diff(states[:, order], axis=1) != 0).any(axis=0))
            place = np.empty(len(order), np.int64)
            place[order] = np.cumsum(new) - 1
            self.way = place[self.way]
            self.balance, self.confirmed, self.booking = states[:, order[new]]

    def packed(self) -> bytes:
        """The table as a few kilobytes: neighbours differ by little, mostly by the same."""
        self._met(1)
        table = np.concatenate((self.way, self.balance, self.confirmed, self.booking))
        return zlib.compress(np.diff(table, prepend=0).tobytes(), 1)


def closing_state(packed: bytes, balance: int) -> tuple[int, int, int] | None:
    """Balance, confirmed bookings and the first of them at the end; None for a balance that wasn't followed."""
    if not LOWEST <= balance < HIGHEST:
        return None
    table = np.cumsum(np.frombuffer(zlib.decompress(packed), np.int64))
    ways = HIGHEST - LOWEST
    return tuple(table[ways:].reshape(3, -1)[:, table[balance - LOWEST]].tolist())
