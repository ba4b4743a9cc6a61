"""Tables read as a base with changed rows over it."""

from kinship.operators import layers
from kinship.plans.daily_run import first_load
from kinship.domains.patient import PATIENT_RULES
from kinship.jobs.context import open_domain


def test_newest_version_of_each_row(spark, monkeypatch):
    monkeypatch.setattr(layers, "_MOST_LAYERS", 2)
    expected = {i: "base" for i in range(5)}
    table = layers.LayeredTable(spark.createDataFrame(list(expected.items()), "id long, v string"))
    for step, ids in enumerate([(1, 7), (1, 2), (), (7, 8), (0, 8, 9)]):
        changed = {i: f"step {step}" for i in ids}
        expected |= changed
        table = table.with_changes(spark.createDataFrame([(v, i) for i, v in changed.items()], "v string, id long"))
        assert dict(map(tuple, table.table().collect())) == expected
        assert len(table.layers) <= 2


def test_a_run_writes_each_table_in_full_once(spark, small_dir, tmp_path, monkeypatch):
    d = open_domain(spark, small_dir)
    first = first_load(d.views, d.sources, PATIENT_RULES, str(tmp_path / "first"))
    written = {}

    def counted(changes, name="stage"):
        written.setdefault(name, []).append(changes.count())
        return cut(changes, name)

    cut = layers.cut_lineage
    monkeypatch.setattr(layers, "cut_lineage", counted)
    from kinship.plans.daily_run import run_domain
    second = run_domain(d.views, d.sources, first.master, first.links, PATIENT_RULES, str(tmp_path / "second"))
    assert sorted(p.name for p in (tmp_path / "second").iterdir()) == ["patient_link", "patient_master"]
    assert sum(written["changed-masters"]) < second.master.count() / 4 and sum(written["refreshed-links"]) == 0
