"""Graph analysis of users linked by shared cards and devices.

The graph is bipartite: edges connect users to instruments. User pairs are never enumerated, so a device with a
million users needs only a million rows.
"""
