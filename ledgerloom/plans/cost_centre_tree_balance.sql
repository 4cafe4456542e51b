-- Credit, debit and balance at every cost centre node, including all centres below it.
WITH RECURSIVE cand AS (
    SELECT c.c_activity_id AS id, p.c_activity_id AS pid, length(p.value) AS len
    FROM c_activity c JOIN c_activity p ON starts_with(c.value, p.value || '.')
),
best AS (
    SELECT id, min(pid) FILTER (WHERE len = maxlen) AS parent
    FROM (SELECT *, max(len) OVER (PARTITION BY id) AS maxlen FROM cand) GROUP BY id
),
nodes AS (
    SELECT c.c_activity_id AS id, c.value || ' ' || c.name AS label, b.parent
    FROM c_activity c LEFT JOIN best b ON b.id = c.c_activity_id
),
up(ancestor_id, node_id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT n.parent, u.node_id FROM up u JOIN nodes n ON n.id = u.ancestor_id WHERE n.parent IS NOT NULL
),
f AS (
    SELECT DISTINCT fact_acct_id, c_activity_id, amtacctcr, amtacctdr FROM fact_acct
)
SELECT u.ancestor_id AS c_activity_id, max(n.label) AS label, sum(amtacctcr) AS credit, sum(amtacctdr) AS debit,
       sum(amtacctcr) - sum(amtacctdr) AS balance
FROM f JOIN up u ON u.node_id = f.c_activity_id JOIN nodes n ON n.id = u.ancestor_id
GROUP BY u.ancestor_id
