-- Account subtree balances with fiscal years as columns.
WITH RECURSIVE nodes AS (
    SELECT c_elementvalue_id AS id, value || ' ' || name AS label,
           CASE WHEN parent_id IN (SELECT c_elementvalue_id FROM c_elementvalue) THEN parent_id END AS parent
    FROM c_elementvalue
),
up(ancestor_id, node_id, distance) AS (
    SELECT id, id, 0 FROM nodes
    UNION ALL
    SELECT n.parent, u.node_id, u.distance + 1 FROM up u JOIN nodes n ON n.id = u.ancestor_id
    WHERE n.parent IS NOT NULL
),
f AS (
    SELECT DISTINCT fact_acct_id, account_id, c_period_id, amtacctcr AS cr, amtacctdr AS dr FROM fact_acct
),
c AS (
    SELECT f.account_id, p.fiscalyear AS fy, f.cr, f.dr FROM f JOIN c_period p ON p.c_period_id = f.c_period_id
)
SELECT u.ancestor_id AS account_id, max(n.label) AS label,
       sum(cr - dr) FILTER (WHERE fy = '2020') AS y2020,
       sum(cr - dr) FILTER (WHERE fy = '2021') AS y2021,
       sum(cr - dr) FILTER (WHERE fy = '2022') AS y2022,
       sum(cr - dr) FILTER (WHERE fy = '2023') AS y2023,
       sum(cr - dr) FILTER (WHERE fy = '2024') AS y2024,
       sum(cr - dr) FILTER (WHERE fy = '2025') AS y2025,
       sum(cr - dr) FILTER (WHERE fy = '2026') AS y2026,
       sum(cr - dr) FILTER (WHERE fy = '2027') AS y2027,
       sum(cr - dr) AS total
FROM c JOIN up u ON u.node_id = c.account_id JOIN nodes n ON n.id = u.ancestor_id
GROUP BY u.ancestor_id
