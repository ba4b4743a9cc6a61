"""The metadata step of a run reads the links that the run has saved."""

from kinship.operators.master import empty_master
from kinship.plans import daily_run


def test_metadata_reads_the_saved_links(spark, tmp_path, monkeypatch):
    links = spark.createDataFrame([(1, 7, 1, "a", None, None)], daily_run.empty_links(spark).schema)
    read = []

    def per_source_rows(master, links, *_):
        read.extend(links.inputFiles())
        return spark.createDataFrame([], "source_id bigint, patient_id bigint, uid string")

    monkeypatch.setattr(daily_run, "link_changes", lambda links, *_: links)
    monkeypatch.setattr(daily_run, "resolve_domain", lambda *_: (empty_master(spark), links))
    monkeypatch.setattr(daily_run, "per_source_rows", per_source_rows)
    monkeypatch.setattr(daily_run, "stored_rollups", lambda *_: {})
    monkeypatch.setattr(daily_run.md, "metadata_union", lambda *_: None)
    monkeypatch.setattr(daily_run.md, "metadata_apply", lambda master, *_: master)
    config = type("Config", (), {"calcs": [1], "field_names": lambda self: []})()
    result = daily_run.run_domain(None, [], empty_master(spark), links, (), str(tmp_path), [], config)
    assert read and all("/patient_link/" in file for file in read)
    assert result.links.count() == 1
