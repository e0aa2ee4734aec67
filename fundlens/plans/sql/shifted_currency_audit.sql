-- Raw currency values on shifted rows.
SELECT currency, CAST(count(*) AS BIGINT) AS count FROM campaigns WHERE country = 'False' GROUP BY currency
