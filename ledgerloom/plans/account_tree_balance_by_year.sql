-- Credit, debit and balance per calendar year at every account node, subtree included.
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
    SELECT DISTINCT fact_acct_id, account_id, year(dateacct) AS y, amtacctcr, amtacctdr FROM fact_acct
)
SELECT u.ancestor_id AS account_id, max(n.label) AS label, CAST(f.y AS INTEGER) AS year,
       sum(amtacctcr) AS credit, sum(amtacctdr) AS debit, sum(amtacctcr) - sum(amtacctdr) AS balance,
       nullif(sum(amtacctcr) - sum(amtacctdr), 0) AS open_balance
FROM f JOIN up u ON u.node_id = f.account_id JOIN nodes n ON n.id = u.ancestor_id
GROUP BY u.ancestor_id, f.y
