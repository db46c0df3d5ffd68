"""Small invented bank, holdings and graph tables with answers worked out by hand."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tellerframe.operators import activity, cohorts, geography, history, profiling, quality
from tellerframe.schemas import EVENT_SCHEMA, HOLDINGS_FLAGS, PROFILE_SCHEMA
from tellerframe.sources.holdings import clean_holdings, drop_header, field_widths, header_line, rejected_holdings

T1, T2 = 3696969600, 3699475200

# Invented customers: id, snapshot, gender, region, code, aum, profit, flags (card, loan, deposit, wealth).
PROFILE_ROWS = [
    ("c1", T1, "M", "A", "100", 10.0, 1.0, "NNYN"),
    ("c2", T1, "F", "A", "101", 20.0, 5.0, "YNYN"),
    ("c3", T1, "M", "B", "200", 30.0, 5.0, "YYNN"),
    ("c4", T1, "F", "J", "200", 40.0, 7.0, "NNYY"),
    ("c1", T2, "M", "A", "100", 12.0, 2.0, "YNYN"),
    ("c2", T2, "F", "B", "200", 22.0, 4.0, "YNNN"),
    ("c3", T2, "M", "B", "200", 31.0, 6.0, "YYNN"),
]

# Invented events: actor, theme, channel, zip, account, transaction type, card level.
EVENT_ROWS = [
    ("c1", "atm", "m1", "100", "x", "withdraw", None),
    ("c1", "atm", "m1", "100", "y", "transfer", None),
    ("c1", "atm", "m2", "200", "x", "transfer", None),
    ("c2", "atm", "m2", "200", "x", "withdraw", None),
    ("c4", "atm", "m3", "999", "z", "withdraw", None),
    ("c1", "cc_txn", "k1", None, None, None, "gold"),
    ("c2", "cc_txn", "k2", None, None, None, "gold"),
    ("c2", "cc_txn", "k3", None, None, None, None),
    ("c3", "cc_txn", "k4", None, None, None, "basic"),
    ("c1", "cti", "p1", None, None, None, None),
    ("c1", "mybank", "w1", None, None, None, None),
    ("c3", "mybank", "w1", None, None, None, None),
]


def _payload(zipcode, account, trans_type, card_level, wrap):
    obj = {"action": {"trans_type": trans_type}, "object": {"target_acct_nbr": account},
           "channel": {"address_zipcode": zipcode, "card_level": card_level}}
    text = json.dumps(obj)
    return json.dumps(text) if wrap else text


@pytest.fixture(scope="module")
def bank(spark):
    prof = [(cid, None, g, loc, code, None, None, None, aum, np_, f[0], f[1], f[2], f[3], t)
            for cid, t, g, loc, code, aum, np_, f in PROFILE_ROWS]
    profiles = spark.createDataFrame(prof, PROFILE_SCHEMA)
    ev = [("cust", a, "act", T1 + i, "obj", f"o{i}", th, ch, _payload(z, acct, tt, cl, i % 2 == 0), th, T1)
          for i, (a, th, ch, z, acct, tt, cl) in enumerate(EVENT_ROWS)]
    events = spark.createDataFrame(ev, EVENT_SCHEMA)
    overrides = spark.createDataFrame([("200", "J")], "contact_code string, contact_loc string")
    return profiles, events, overrides


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cardinalities_and_counts(bank):
    profiles, _, _ = bank
    card = profiling.cardinalities(profiles, regions="contact_loc", codes="contact_code",
                                   pairs=["contact_loc", "contact_code"]).first()
    assert (card["regions"], card["codes"], card["pairs"]) == (3, 3, 4)
    assert rows(profiling.count_by(profiles, "contact_loc"), "contact_loc", "count") == \
        [("A", 3), ("B", 3), ("J", 1)]
    sets = profiling.group_set(profiles, "contact_loc", "contact_code", "codes", "n")
    assert rows(sets, "contact_loc", "codes") == [("A", ["100", "101"]), ("B", ["200"]), ("J", ["200"])]


def test_activity_counts_and_status(bank):
    profiles, events, _ = bank
    counts = activity.activity_counts(events)
    assert rows(counts, "actor_id", "cc_txn", "atm", "cti", "mybank") == [
        ("c1", 1, 3, 1, 1), ("c2", 2, 1, None, None), ("c3", 1, None, None, 1), ("c4", None, 1, None, None)]
    start, end = activity.snapshot_pair(profiles)
    status = activity.actor_status(counts, start, end)
    assert [r[0] for r in rows(status, "actor_id")] == ["c1", "c2", "c3"]
    c2 = status.where("actor_id = 'c2'").first()
    assert (c2["start_cc"], c2["end_deposit"]) == ("Y", "N")


def test_dependency_checks(bank):
    profiles, events, _ = bank
    atm = geography.atm_rows(events)
    code_region = quality.dependency_violations(profiles, "contact_code", "contact_loc", "v", "n")
    assert rows(code_region, "contact_code", "v") == [("200", ["B", "J"])]
    zip_acct = quality.dependency_violations(atm, "address_zipcode", "target_acct_nbr", "v", "n")
    assert rows(zip_acct, "address_zipcode", "v") == [("100", ["x", "y"])]
    acct_zip = quality.dependency_violations(atm, "target_acct_nbr", "address_zipcode", "v", "n")
    assert rows(acct_zip, "target_acct_nbr", "v") == [("x", ["100", "200"])]
    assert quality.dependency_violations(atm, "channel_id", "address_zipcode", "v", "n").count() == 0


def test_region_map_and_coverage(bank):
    profiles, events, overrides = bank
    atm = geography.atm_rows(events)
    mapping = geography.resolve_mapping(geography.profile_pairs(profiles), overrides)
    rmap = geography.region_machines(geography.machine_pairs(atm), mapping)
    assert rows(rmap, "region", "machines") == [("A", ["m1"]), ("J", ["m2"]), ("O", ["m3"])]
    cov = geography.key_coverage(atm, profiles, "address_zipcode", "contact_code").first()
    assert (cov["matched"], cov["unmatched"], cov["total"]) == (2, 1, 3)


def test_card_levels_usage_and_shared(bank):
    _, events, _ = bank
    card = geography.with_payload(geography.feed_rows(events, "cc_txn"))
    levels = profiling.count_by(card.where(F.col("card_level").isNotNull()), "card_level")
    assert rows(levels, "card_level", "count") == [("basic", 1), ("gold", 2)]
    atm = geography.feed_rows(events, "atm")
    assert rows(geography.usage_edges(atm), "actor_id", "channel_id", "events") == [
        ("c1", "m1", 2), ("c1", "m2", 1), ("c2", "m2", 1), ("c4", "m3", 1)]
    assert rows(geography.shared_customers(atm), "machine_a", "machine_b", "shared") == [("m1", "m2", 1)]
    inverted = profiling.invert_mapping(geography.customer_machines(atm), "actor_id", "machines",
                                        "channel_id", "customers", "customer_count")
    assert rows(inverted, "channel_id", "customers") == rows(geography.machine_customers(atm),
                                                             "channel_id", "customers")


def test_location_moves(bank):
    profiles, _, _ = bank
    assert rows(history.location_moves(profiles), "customer_id", "old_loc", "new_loc") == [("c2", "A", "B")]


# Invented holdings file: header, padding, NA and empty flags, a 49-field line,
# a repeated header and lines that must be rejected.
HEADER = ",".join(["fecha_dato", "ncodpers"] + [f"attr{i}" for i in range(2, 6)] + ["fecha_alta"]
                  + [f"attr{i}" for i in range(7, 24)] + HOLDINGS_FLAGS)


def _line(date, cust, joined, flags, extra_comma=False, drop_field=False):
    middle = [f"v{i}" for i in range(2, 6)] + [joined] + [f"v{i}" for i in range(7, 24)]
    if extra_comma:
        middle[13] = '"PROV, X"'
    if drop_field:
        middle = middle[:-1]
    return ",".join([date, f"   {cust}"] + middle + flags)


def _flags(first="0", last="0"):
    return [first] + ["0"] * 20 + ["NA", ""] + [last]


HOLDINGS_LINES = [
    HEADER,
    _line("2015-01-28", "10", "2014-05-01", _flags("1")),
    _line("2015-02-28", "10", "2014-05-01", _flags("1", "")),
    _line("2015-03-28", "10", "2014-05-01", _flags("0", "1"), extra_comma=True),
    _line("2015-01-28", "9", "2015-01-28", _flags()),
    HEADER,
    _line("2015-02-28", "11", "2015-02-10", _flags()),
    _line("2015-02-28", "12", "", _flags()),
    _line("2015-02-28", "13", "2015-01-01", _flags(), drop_field=True),
    _line("2015-02-28", "14", "2015-01-01", _flags("x")),
    "",
]


@pytest.fixture(scope="module")
def holdings_lines(spark):
    data = [(i, line) for i, line in enumerate(HOLDINGS_LINES)]
    lines = spark.createDataFrame(data, "line_no bigint, line string")
    return drop_header(lines, header_line(lines))


def test_holdings_cleaning(holdings_lines):
    clean = clean_holdings(holdings_lines, with_tenure=True)
    assert clean.count() == 6
    ten = clean.where("ncodpers = '10'").orderBy("fecha_dato").collect()
    assert [r["ind_ahor_fin_ult1"] for r in ten] == [1, 1, 0]
    assert [r["ind_recibo_ult1"] for r in ten] == [0, 0, 1]
    rejected = rejected_holdings(holdings_lines)
    assert sorted(r["line_no"] for r in rejected.collect()) == [8, 9, 10]
    widths = rows(field_widths(holdings_lines), "width", "lines")
    assert widths == [(1, 1), (47, 1), (48, 6), (49, 1)]


def test_cohorts_members_balance(holdings_lines):
    clean = clean_holdings(holdings_lines, with_tenure=True)
    cohort = cohorts.cohort_at(clean, "2015-01-28")
    assert cohort.count() == 2
    history_rows = cohorts.cohort_history(cohort, clean).orderBy("ncodpers").collect()
    assert [r["ncodpers"] for r in history_rows] == ["10", "10", "10", "9"]
    members = cohorts.existing_members(clean, "2015-01-28")
    assert members.count() == 5
    assert members.where("fecha_dato <> '2015-01-28'").count() == 3
    balance = cohorts.panel_balance(clean, "2015-01-28").first()
    assert (balance["existing"], balance["cohort"], balance["remainder"]) == (5, 2, 1)


def test_product_changes(holdings_lines):
    clean = clean_holdings(holdings_lines)
    changes = cohorts.product_changes(clean)
    assert rows(changes, "ncodpers", "fecha_dato", "added", "dropped") == [
        ("10", "2015-03-28", ["ind_recibo_ult1"], ["ind_ahor_fin_ult1"])]


def test_shared_customers_split_hot_customers(spark):
    # Made-up usage: one customer with many machines, others with few.
    rows = [("hot", f"m{i:02d}") for i in range(40)] + [("c1", "m01"), ("c1", "m02"), ("c2", "m02"), ("c2", "m39")]
    events = spark.createDataFrame(
        [("cust", a, "x", 1, "o", "o", "atm", ch, "{}", "atm", 1) for a, ch in rows + rows[:5]], EVENT_SCHEMA)
    whole = {(r[0], r[1]): r[2] for r in geography.shared_customers(events).collect()}
    split = {(r[0], r[1]): r[2] for r in geography.shared_customers(events, chunk=7).collect()}
    assert whole == split
    assert len(whole) == 40 * 39 // 2
    assert whole[("m01", "m02")] == 2 and whole[("m02", "m39")] == 2
