-- Fiscal calendar members: year, then period numbered by start date.
SELECT c_period_id, c_year_id, fiscalyear AS year_label, name AS period_label, CAST(startdate AS DATE) AS startdate,
       CAST(row_number() OVER (PARTITION BY c_year_id ORDER BY startdate, c_period_id) AS INTEGER) AS position
FROM c_period
