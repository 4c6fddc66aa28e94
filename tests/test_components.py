"""Connected components against a brute-force union-find."""

from batchwise.operators.graph import component_sizes, connected_components


def brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {n: find(n) for n in nodes}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (c, sizes[c]) for n, c in comp.items()}


def test_components_match_union_find(spark):
    # A long chain, a star, a self loop, a repeated edge and a separate pair.
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, j) for j in range(101, 110)]
    edges += [(5, 5), (200, 201), (201, 200), (39, 3)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: (r.component, r.size) for r in component_sizes(connected_components(df)).collect()}
    expect = brute([e for e in edges if e[0] != e[1]])
    assert got == expect
