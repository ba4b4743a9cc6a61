"""Records resolved as they land, against runs over the same deliveries.
People, identifiers and addresses are made up for the test."""

import random
from datetime import date, timedelta

from kinship.domains.patient import PATIENT_RULES
from kinship.jobs.resolution import delivered_domain_run
from kinship.jobs.streams import landing_stream
from kinship.operators.master import empty_master
from kinship.plans.daily_run import empty_links
from kinship.sources.deliveries import Deliveries
from kinship.streaming.identity_stream import read_identities, start_identity_stream
from tests.test_delivery_run import START, VIEWS, land, rows
from tests.test_resolution import source


def test_equals_runs_over_the_same_deliveries(spark, tmp_path):
    rng = random.Random(3)
    pick = lambda *values: rng.choice(values)

    def record(uid, n):
        return (uid, pick(None, None, 1, 2, 3), pick("Ann", "Bob", None), pick("Lee", "Ray", None), pick(date(1980, 1, 1), None),
                pick("P1", "P2", None), pick("x@x", "y@x", None), START + timedelta(hours=n))

    sources = [source(1, "a"), source(2, "b")]
    start = empty_links(spark), empty_master(spark)
    out = str(tmp_path / "out")
    # Some records come later than newer versions of theirs.
    hours = iter([*range(10, 22), 3, 30, 4, 31, 5, 32])
    for n in range(2):
        for table in ("a", "b") if n != 1 else ("a",):
            delivery = [record(f"{table}{i}", next(hours)) for i in rng.sample(range(12), 6)]
            land(spark, tmp_path / "in", table, n, delivery).coalesce(1).write.mode("append").parquet(f"{tmp_path}/land/{table}.parquet")
        expected = delivered_domain_run(Deliveries(spark, str(tmp_path / "in")), sources, str(tmp_path / "state"), VIEWS)
        streams = {t: landing_stream(spark, f"{tmp_path}/land", t) for t in ("a", "b")}
        start_identity_stream(streams, sources, VIEWS, PATIENT_RULES, *start, out, str(tmp_path / "checkpoint"), whole_every=2)
        links, master = read_identities(spark, out, *start)
        assert rows(links) == rows(expected.links.select(*links.columns))
        assert rows(master) == rows(expected.master.select(*master.columns))
    # The second batch wrote its tables whole; the others wrote changes only.
    assert [p.parent.name for p in sorted((tmp_path / "out/state").glob("*/whole"))] == ["batch_id=1"]
