"""DataFrame-to-DataFrame operators with column names as parameters.

``market`` (baselines, volume ratios, sector spread and turnover), ``aggregates`` (skew-safe sums and distinct
counts), ``joins`` (measured broadcasts and the salted keyed join), ``levels`` (tumbling-window price levels),
``relational`` (projections, filters, look-backs, views, sorts), ``calendar`` and ``messages``.
"""
