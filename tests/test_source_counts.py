"""Count mode of the join graph against a brute-force count in DuckDB."""

import json
import os

import duckdb

from kinship.jobs.metadata import source_counts

CURRENT = ("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, "
           "last_modified DESC NULLS LAST) AS rn FROM read_parquet('{}')) WHERE rn = 1")


def test_source_counts_match_brute_force(spark, small_dir):
    got = {(r["source_id"], r["patient_id"], r["uid"]): (r["joined_rows"], json.loads(r["edge_counts"]))
           for r in source_counts(spark, small_dir).collect()}
    def p(table):
        return os.path.join(small_dir, f"{table}.parquet")

    sql = f"""
    WITH cp AS ({CURRENT.format(p('patient'))}), ca AS ({CURRENT.format(p('appointment'))}),
         cs AS ({CURRENT.format(p('assessment'))}), ct AS ({CURRENT.format(p('assessment_type'))}),
         m AS (SELECT id FROM read_parquet('{p('patient_master')}')),
         l AS (SELECT * FROM read_parquet('{p('patient_link')}') WHERE patient_id IN (SELECT id FROM m))
    SELECT 1 AS s, l.patient_id, l.uid, count(*) AS n, count(ca.patient_id), count(cs.appointment_id), count(ct.id)
    FROM l JOIN cp ON CAST(cp.id AS VARCHAR) = l.uid LEFT JOIN ca ON ca.patient_id = cp.id
    LEFT JOIN cs ON cs.appointment_id = ca.id LEFT JOIN ct ON ct.id = cs.assessment_type_id
    WHERE l.source_id = 1 GROUP BY ALL
    UNION ALL
    SELECT 2, l.patient_id, l.uid, count(*), NULL, NULL, NULL
    FROM l JOIN read_parquet('{p('private_client')}') pc ON CAST(pc.client_id AS VARCHAR) = l.uid
    WHERE l.source_id = 2 GROUP BY ALL
    """
    exp = {}
    for s, pid, uid, n, a, b, c in duckdb.sql(sql).fetchall():
        edges = {} if s == 2 else {"current_appointment$patient_id": a, "current_assessment$appointment_id": b,
                                   "current_assessment_type$id": c}
        exp[(s, pid, uid)] = (n, edges)
    assert got == exp
