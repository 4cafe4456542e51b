-- Sparse date dimension of all posting days with calendar parts and surrogate keys.
WITH d AS (SELECT DISTINCT CAST(dateacct AS DATE) AS date FROM fact_acct)
SELECT CAST(999999 + row_number() OVER (ORDER BY date) AS BIGINT) AS datedimension_id, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(dayofweek(date) AS INTEGER) AS dow, CAST(dayofyear(date) AS INTEGER) AS doy,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(weekofyear(date) AS INTEGER) AS week,
       CAST(isoyear(date) AS INTEGER) AS iso_year
FROM d
