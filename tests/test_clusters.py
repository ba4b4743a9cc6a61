from kinship.domains.patient import PATIENT_RULES
from kinship.operators.clusters import duplicate_clusters

MASTER = "id bigint, nhs_number bigint, first_name string, last_name string, dob date, post_code string, email_address string"
LINKS = "id bigint, patient_id bigint, source_id bigint, uid string"


def brute_force(masters, links):
    """Union-find over all pairs: the definition, for small inputs."""
    parent = {m[0]: m[0] for m in masters}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def same(a, b):
        if a[1] is not None and a[1] == b[1]:
            return True
        if all(v is not None for v in a[2:6]) and a[2:6] == b[2:6]:
            return True
        return a[6] is not None and a[4] is not None and (a[6], a[4]) == (b[6], b[4])

    for i, a in enumerate(masters):
        for b in masters[i + 1:]:
            if same(a, b):
                parent[find(a[0])] = find(b[0])
    by_key = {}
    for _, pid, sid, uid in links:
        if pid is not None and uid is not None and pid in parent:
            by_key.setdefault((sid, uid), []).append(pid)
    for ids in by_key.values():
        for x in ids[1:]:
            parent[find(x)] = find(ids[0])
    groups = {}
    for m in masters:
        groups.setdefault(find(m[0]), []).append(m[0])
    return {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}


def test_components_match_brute_force(spark):
    # Identifiers, names and emails here are made up for the test.
    from datetime import date
    d1, d2 = date(1980, 1, 1), date(1990, 1, 1)
    masters = [
        (1, 111, "A", "B", d1, "P", "a@x"), (2, 111, None, None, None, None, None),      # shared identifier
        (3, None, "A", "B", d1, "P", None),                                              # chains to 1 by name
        (4, None, None, None, d2, None, "z@x"), (5, None, "Q", None, d2, None, "z@x"),   # email + dob
        (6, None, None, None, None, None, "z@x"),                                        # email alone: no link
        (7, 999, None, None, None, None, None), (8, None, None, None, None, None, None),  # split link below
        (9, None, "A", "B", d1, None, None),                                              # partial key: alone
    ]
    links = [(1, 7, 2, "u1"), (2, 8, 2, "u1"), (3, 6, 1, "u2"), (4, None, 1, "u2"), (5, 42, 1, "u9")]
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in
           duplicate_clusters(spark.createDataFrame(masters, MASTER), spark.createDataFrame(links, LINKS),
                              PATIENT_RULES).collect()}
    assert got == brute_force(masters, links)
