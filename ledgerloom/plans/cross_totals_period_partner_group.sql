-- Fiscal level (all, year, period) crossed with partner level (all, group).
WITH f AS (
    SELECT DISTINCT fact_acct_id, c_period_id, coalesce(c_bpartner_id, 100) AS bp, amtacctcr, amtacctdr
    FROM fact_acct
),
j AS (
    SELECT f.amtacctcr AS cr, f.amtacctdr AS dr, p.c_year_id, p.c_period_id AS pid, b.c_bp_group_id
    FROM f
    LEFT JOIN c_period p ON p.c_period_id = f.c_period_id
    LEFT JOIN c_bpartner b ON b.c_bpartner_id = f.bp
)
SELECT 'all' AS period_level, 'all' AS partner_level, NULL::BIGINT AS c_year_id, NULL::BIGINT AS c_period_id,
       NULL::BIGINT AS c_bp_group_id, sum(cr) AS credit, sum(dr) AS debit, sum(cr) - sum(dr) AS balance FROM j
UNION ALL
SELECT 'all', 'group', NULL, NULL, c_bp_group_id, sum(cr), sum(dr), sum(cr) - sum(dr)
FROM j WHERE c_bp_group_id IS NOT NULL GROUP BY c_bp_group_id
UNION ALL
SELECT 'year', 'all', c_year_id, NULL, NULL, sum(cr), sum(dr), sum(cr) - sum(dr)
FROM j WHERE c_year_id IS NOT NULL GROUP BY c_year_id
UNION ALL
SELECT 'year', 'group', c_year_id, NULL, c_bp_group_id, sum(cr), sum(dr), sum(cr) - sum(dr)
FROM j WHERE c_year_id IS NOT NULL AND c_bp_group_id IS NOT NULL GROUP BY c_year_id, c_bp_group_id
UNION ALL
SELECT 'period', 'all', c_year_id, pid, NULL, sum(cr), sum(dr), sum(cr) - sum(dr)
FROM j WHERE pid IS NOT NULL GROUP BY c_year_id, pid
UNION ALL
SELECT 'period', 'group', c_year_id, pid, c_bp_group_id, sum(cr), sum(dr), sum(cr) - sum(dr)
FROM j WHERE pid IS NOT NULL AND c_bp_group_id IS NOT NULL GROUP BY c_year_id, pid, c_bp_group_id
