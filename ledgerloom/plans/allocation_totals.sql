-- Measures per allocation line and per allocation header.
-- uses: facts
, j AS (
    SELECT l.c_allocationhdr_id, l.c_allocationline_id, f.amtacctcr, f.amtacctdr
    FROM facts f JOIN c_allocationline l ON l.c_allocationline_id = f.c_allocationline_id
)
SELECT 'line' AS level, c_allocationhdr_id, c_allocationline_id, CAST(c_allocationline_id AS VARCHAR) AS label,
       sum(amtacctcr) AS credit, sum(amtacctdr) AS debit, sum(amtacctcr) - sum(amtacctdr) AS balance
FROM j GROUP BY c_allocationhdr_id, c_allocationline_id
UNION ALL
SELECT 'header', c_allocationhdr_id, NULL, CAST(c_allocationhdr_id AS VARCHAR), sum(amtacctcr), sum(amtacctdr),
       sum(amtacctcr) - sum(amtacctdr)
FROM j GROUP BY c_allocationhdr_id
