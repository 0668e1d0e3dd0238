"""Data-quality checks against their SQL definitions, on clean and odd data."""

from __future__ import annotations

import pytest

from playmart.plans import quality as Q
from tests.conftest import duck_for
from tests.frames import assert_same_rows

CASES = [
    (Q.duplicate_log_lines, Q.DUPLICATE_LINES_SQL),
    (Q.redelivered_events, Q.REDELIVERED_SQL),
    (Q.late_log_lines, Q.LATE_LINES_SQL),
    (Q.log_file_inventory, Q.FILE_INVENTORY_SQL),
    (Q.user_attribute_conflicts, Q.ATTRIBUTE_CONFLICTS_SQL),
    (Q.session_id_collisions, Q.SESSION_COLLISIONS_SQL),
    (Q.log_null_profile, Q.LOG_NULL_PROFILE_SQL),
    (Q.catalog_null_profile, Q.CATALOG_NULL_PROFILE_SQL),
    (Q.page_spelling_variants, Q.PAGE_VARIANTS_SQL),
    (Q.conflicting_song_records, Q.CONFLICTING_SONGS_SQL),
    (Q.shared_song_titles, Q.SHARED_TITLES_SQL),
    (Q.artist_name_collisions, Q.NAME_COLLISIONS_SQL),
    (Q.songs_by_release_year, Q.RELEASE_YEAR_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, run, sql):
    tables_dir = request.getfixturevalue(which)
    expected = duck_for(tables_dir).execute(sql).df()
    assert_same_rows(run(spark, tables_dir), expected)


def _components_brute_force(pairs):
    """Union-find over (artist_id, name) pairs: the plain in-memory answer."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for a, n in pairs:
        parent.setdefault(a, a)
        if n is not None:
            by_name.setdefault(n, []).append(a)
    for ids in by_name.values():
        for other in ids[1:]:
            ra, rb = find(ids[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    return {a: (min(g), len(g)) for g in groups.values() for a in g}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_alias_clusters_equal_union_find(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    pairs = duck_for(tables_dir).execute(
        "SELECT DISTINCT artist_id, artist_name FROM song_records WHERE artist_id IS NOT NULL"
    ).fetchall()
    expected = _components_brute_force(pairs)
    got = {r["artist_id"]: (r["cluster_id"], r["cluster_size"])
           for r in Q.artist_alias_clusters(spark, tables_dir).collect()}
    assert got == expected


def test_alias_chain_is_transitive(spark):
    # Made-up catalog rows: A-B share "x", B-C share "y", D stands alone.
    rows = [("A", "x"), ("B", "x"), ("B", "y"), ("C", "y"), ("D", "z"), ("E", None)]
    links = spark.createDataFrame([r for r in rows if r[1] is not None], "artist_id string, artist_name string")
    from playmart.operators.components import connected_components

    got = {r["artist_id"]: r["c"] for r in connected_components(links, "artist_id", "artist_name", "c").collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "D"}
