-- Partner hierarchy drill-down: per partner, per partner group and in total.
WITH f AS (
    SELECT DISTINCT fact_acct_id, coalesce(c_bpartner_id, 100) AS bp, amtacctcr, amtacctdr FROM fact_acct
),
j AS (
    SELECT f.*, p.c_bpartner_id AS pid, p.c_bp_group_id, p.group_name, p.name || '_' || p.value AS plabel
    FROM f LEFT JOIN c_bpartner p ON p.c_bpartner_id = f.bp
)
SELECT 'partner' AS level, c_bp_group_id, pid AS c_bpartner_id, max(plabel) AS label,
       sum(amtacctcr) AS credit, sum(amtacctdr) AS debit, sum(amtacctcr) - sum(amtacctdr) AS balance
FROM j WHERE pid IS NOT NULL GROUP BY c_bp_group_id, pid
UNION ALL
SELECT 'group', c_bp_group_id, NULL, max(group_name), sum(amtacctcr), sum(amtacctdr), sum(amtacctcr) - sum(amtacctdr)
FROM j WHERE pid IS NOT NULL GROUP BY c_bp_group_id
UNION ALL
SELECT 'all', NULL, NULL, 'All', sum(amtacctcr), sum(amtacctdr), sum(amtacctcr) - sum(amtacctdr) FROM f
