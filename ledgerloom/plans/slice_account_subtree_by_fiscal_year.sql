-- Facts on the subtree of account '1' (chart 1000021) per fiscal year.
WITH RECURSIVE nodes AS (
    SELECT c_elementvalue_id AS id,
           CASE WHEN parent_id IN (SELECT c_elementvalue_id FROM c_elementvalue) THEN parent_id END AS parent
    FROM c_elementvalue
),
down(id) AS (
    SELECT c_elementvalue_id FROM c_elementvalue WHERE value = '1' AND c_element_id = 1000021
    UNION
    SELECT n.id FROM nodes n JOIN down d ON n.parent = d.id
),
f AS (
    SELECT DISTINCT fact_acct_id, account_id, c_period_id, amtacctcr, amtacctdr FROM fact_acct
)
SELECT p.c_year_id, p.fiscalyear, sum(amtacctcr) AS credit, sum(amtacctdr) AS debit,
       sum(amtacctcr) - sum(amtacctdr) AS balance
FROM f JOIN c_period p ON p.c_period_id = f.c_period_id
WHERE f.account_id IN (SELECT id FROM down)
GROUP BY p.c_year_id, p.fiscalyear
