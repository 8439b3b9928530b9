-- Raw rows whose model differs from the model named in the listing URL.
WITH r AS (
    SELECT model,
           CASE WHEN contains(lower(url), 'myvi') THEN 'myvi' WHEN contains(lower(url), 'city') THEN 'city'
                WHEN contains(lower(url), 'vios') THEN 'vios' ELSE 'unknown' END AS url_model
    FROM raw_listings WHERE url IS NOT NULL AND model IS NOT NULL
)
SELECT url_model, model, count(*) AS n FROM r WHERE url_model <> lower(model) GROUP BY url_model, model
