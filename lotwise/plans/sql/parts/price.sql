CAST(round(TRY_CAST(trim(replace(CASE WHEN starts_with(price, 'RM ') THEN substr(price, 4) ELSE price END,
                ',', '')) AS DECIMAL(38, 18)), 0) AS DECIMAL(18, 0))
