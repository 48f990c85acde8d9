"""Customers linked by shared contacts, against groups found by walking from one to the next."""

import random
import re
from collections import defaultdict

from starmart.plans import dimensions
from starmart.plans.links import link_customer_records
from starmart.sources import read_sources


def expected_groups(rows):
    members = defaultdict(set)
    for nif, email, phone in rows:
        address, digits = (email or "").strip(" ").lower(), re.sub("[^0-9]", "", phone or "")
        if address:
            members["@" + address].add(nif)
        if len(digits) >= 9:
            members["#" + digits[-9:]].add(nif)
    near = defaultdict(set)
    for nifs in members.values():
        for nif in nifs:
            near[nif] |= nifs
    out, seen = set(), set()
    for nif in sorted(near):
        group, todo = set(), {nif} - seen
        while todo:
            group |= todo
            todo = set().union(*(near[n] for n in todo)) - group
        seen |= group
        out |= {(n, nif, len(group)) for n in group} if len(group) > 1 else set()
    return out


def test_groups_of_made_up_contacts(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, "", "  ", f"p{rng.randrange(150)}@x.pt"]), rng.choice([None, "12345678", f"9{rng.randrange(10**8):08}"])) for i in range(400)]
    rows += [(1000 + i, f"{'C' if i % 2 else 'c'}hain{i // 2}@x.pt ", f"+351 {912000000 + (i + 1) // 2}") for i in range(40)]  # a long chain
    rows += [(2000 + i, "shop@x.pt", None) for i in range(300)] + [(3000, "JOÃO@x.pt", None), (3001, "joão@X.pt", "x"), (3002, "joao@x.pt", "")]
    rng.shuffle(rows)
    customers = spark.createDataFrame(rows, "nif bigint, email string, phone string")
    found = [tuple(r) for r in link_customer_records(customers).collect()]
    assert set(found) == expected_groups(rows) and len(found) == len(set(found))
    assert link_customer_records(customers.limit(0)).count() == 0


def test_groups_of_the_customers_of_all_stores(spark, data_dir):
    winners = dimensions.customer_winners(read_sources(spark, f"{data_dir}/sf0.01"))
    rows = [(r["nif"], r["email"], r["phone"]) for r in winners.collect()]
    want = expected_groups(rows)
    assert want and {tuple(r) for r in link_customer_records(winners).collect()} == want
