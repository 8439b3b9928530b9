-- Dealer, private and other sellers per state from each listing's newest observation.
WITH r AS (
    SELECT state, seller, row_number() OVER (PARTITION BY listing_id
           ORDER BY extracted_date DESC NULLS LAST, run_date DESC, seller NULLS FIRST, state NULLS FIRST) AS rn
    FROM raw_listings WHERE state IS NOT NULL AND listing_id IS NOT NULL
),
c AS (
    SELECT state, count(*) FILTER (WHERE seller = 'AutoDealer') AS n_dealer,
           count(*) FILTER (WHERE seller = 'Person') AS n_private,
           count(*) FILTER (WHERE seller IS NULL OR seller NOT IN ('AutoDealer', 'Person')) AS n_other
    FROM r WHERE rn = 1 GROUP BY state
)
SELECT *, n_dealer / (n_dealer + n_private + n_other) AS dealer_share FROM c
