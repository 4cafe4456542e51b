-- Ancestor/descendant pairs of the account tree.
WITH RECURSIVE nodes AS (
    SELECT c_elementvalue_id AS id,
           CASE WHEN parent_id IN (SELECT c_elementvalue_id FROM c_elementvalue) THEN parent_id END AS parent
    FROM c_elementvalue
),
up(ancestor_id, account_id, distance) AS (
    SELECT id, id, 0 FROM nodes
    UNION ALL
    SELECT n.parent, u.account_id, u.distance + 1 FROM up u JOIN nodes n ON n.id = u.ancestor_id
    WHERE n.parent IS NOT NULL
)
SELECT ancestor_id, account_id, CAST(distance AS INTEGER) AS distance FROM up
