-- Rows per raw currency and whether it passes the three-character check.
SELECT currency, length(currency) = 3 AS is_valid, CAST(count(*) AS BIGINT) AS count FROM campaigns GROUP BY currency
