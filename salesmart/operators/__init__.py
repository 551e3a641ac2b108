"""DataFrame operators the jobs compose: snapshots, upserts, top-k, graph and itemset steps."""
