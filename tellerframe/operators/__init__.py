"""DataFrame-to-DataFrame building blocks, one module per subject.

- ``activity``: feed counts, snapshots, product status, log scores.
- ``profiling``: sizes, distinct values, cardinalities, grouped lists.
- ``quality``: dependency checks, reconciliations, audits.
- ``geography``: postal-code regions, ATM maps and usage graphs.
- ``cohorts``: holdings cohorts, members and product changes.
- ``graph``: property-graph motifs, subgraphs and breadth-first search.
- ``stats``: group means with intervals, least-squares lines.
- ``segments``: standardisation, k-means segments, 2-D projection.
- ``history``: ages, region moves and the current-profile upsert.
"""
