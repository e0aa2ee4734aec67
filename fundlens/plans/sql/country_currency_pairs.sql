-- Rows per raw (country, currency) pair.
SELECT country, currency, CAST(count(*) AS BIGINT) AS count FROM campaigns GROUP BY country, currency
