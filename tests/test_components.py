"""Connected components of a table of edges."""

from loomrec.operators.components import components


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (203, 202), (202, 201)]
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, **{i: 201 for i in (201, 202, 203)}}


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
