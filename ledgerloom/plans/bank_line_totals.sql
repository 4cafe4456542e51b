-- Measures per bank statement line and per statement.
-- uses: facts
, j AS (
    SELECT l.c_bankstatement_id, l.c_bankstatementline_id, l.line, f.amtacctcr, f.amtacctdr
    FROM facts f JOIN c_bankstatementline l ON l.c_bankstatementline_id = f.c_bankstatementline_id
)
SELECT 'line' AS level, c_bankstatement_id, c_bankstatementline_id, max(line) AS line,
       sum(amtacctcr) AS credit, sum(amtacctdr) AS debit, sum(amtacctcr) - sum(amtacctdr) AS balance
FROM j GROUP BY c_bankstatement_id, c_bankstatementline_id
UNION ALL
SELECT 'statement', c_bankstatement_id, NULL, NULL, sum(amtacctcr), sum(amtacctdr), sum(amtacctcr) - sum(amtacctdr)
FROM j GROUP BY c_bankstatement_id
