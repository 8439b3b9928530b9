"""DataFrame -> DataFrame building blocks.

- ``staging``: raw rows to the staging, daily-sink and card-staging shapes; registry filtering.
- ``production``: price history, current listings, upserts and merge counts.
- ``dashboard``: serving snapshot, price gaps, dense band matrices, rankings, menus.
- ``maintenance``: recent-listings registry, image table, orphans, image groups, stale rows.
- ``quality``: declared rules, reports, quarantine, column profiles.
- ``audit``: the append-only batch log and its current state.
- ``market``: listing histories, supply trends, price statistics, sketches, samples.
- ``pricing``: the learned fair price and deal candidates.
- ``extract`` and ``cards``: stored pages to listing observations.
- ``ordered``: skew-safe numbering, running sums and previous values within groups.
"""
