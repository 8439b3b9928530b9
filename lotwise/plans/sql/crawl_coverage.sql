-- Expected index pages 1 to 133 of each model per crawl day, with fetches and success.
WITH f AS (SELECT CAST(fetched_at AS DATE) AS day, url, status FROM index_pages),
days AS (SELECT DISTINCT day FROM f),
e AS (
    SELECT d.day, m.model_key, CAST(p.n AS INTEGER) AS page_number,
           'https://www.autolist.example/cars-for-sale/' || m.model_key || '/all?page_number=' || CAST(p.n AS VARCHAR)
           || '&page_size=25&sort=modification_date_search.desc' AS url
    FROM days d, (VALUES ('myvi'), ('city'), ('vios')) m(model_key), range(1, 134) p(n)
),
c AS (SELECT day, url, count(*) AS n, bool_or(status = 200) AS ok FROM f GROUP BY day, url)
SELECT e.day, e.model_key, e.page_number, e.url, CAST(coalesce(c.n, 0) AS BIGINT) AS n_fetches,
       coalesce(c.ok, false) AS ok
FROM e LEFT JOIN c ON c.day = e.day AND c.url = e.url
