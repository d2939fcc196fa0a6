"""The rebuilt business against its stages run one after the other on plain models."""

import pandas as pd
import pytest
from serial_models import register_serial, settle_serial
from support import data_dir, duck_rows

from slotledger.plans import intake, rebuild
from slotledger.sources.schema import TABLE_NAMES
from slotledger.sources.snapshot import has_marker


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebuild_equals_its_stages_in_turn(spark, folder, tmp_path):
    path, stage = data_dir(folder), tmp_path / "stage"
    stage.mkdir()
    raw = {name: pd.read_parquet(f"{path}/{name}.parquet") for name in TABLE_NAMES}
    signed = register_serial(raw["users"], raw["roles"])
    users = raw["users"][[signed[int(u)][0] for u in raw["users"]["user_id"]]]
    bookings = raw["bookings"].drop_duplicates("booking_id").assign(status="pending")
    for name, frame in (raw | {"users": users, "bookings": bookings}).items():
        frame.to_parquet(stage / f"{name}.parquet")
    placed = {r[0]: r for r in duck_rows(str(stage), intake.CREATE_BOOKINGS_SQL)}
    stored = bookings[[placed[int(b)][1] for b in bookings["booking_id"]]]
    opened = [(i, u, int(s[4])) for i, (u, s) in enumerate(signed.items()) if s[3]]
    paid = settle_serial(raw["payments"], raw["topups"], stored, users, pd.DataFrame(opened, columns=["wallet_id", "user_id", "amount"]))
    accepted = {p for p, outcome in paid.items() if outcome[0]}
    confirmed = set(raw["payments"][raw["payments"]["payment_id"].isin(accepted)]["booking_id"])
    cutoff = pd.Timestamp("2026-06-30 17:50:00", tz="UTC")
    made = {int(b): pd.Timestamp(c).tz_localize("UTC") if c.tzinfo is None else c for b, c in zip(bookings["booking_id"], bookings["created_at"])}

    def want(booking):
        _, ok, reason, _, price, offer, _ = placed[booking]
        if not ok:
            return False, reason, None, None, None
        status = "confirmed" if booking in confirmed else "cancelled" if made[booking] < cutoff else "pending"
        return True, None, price, offer, status

    got = {r.booking_id: (r.accepted, r.reason, None if r.final_price is None else float(r.final_price), r.offer_id, r.status)
           for r in rebuild.rebuild_business(spark, path, out_root=str(tmp_path / "out")).collect()}
    assert got == {b: want(b) for b in placed}
    version = next((tmp_path / "out" / "rebuild_business").glob("run-*/v-*"))
    assert has_marker(spark, str(version))
    referrals = spark.read.parquet(f"{version}/referrals.parquet").collect()
    assert len(referrals) == sum(s[4] > 0 for s in signed.values())
    assert spark.read.parquet(f"{version}/payments.parquet").where("accepted").count() == len(accepted)
