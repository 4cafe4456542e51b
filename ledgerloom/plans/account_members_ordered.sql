-- Accounts in depth-first display order per chart: siblings by code, then id.
WITH RECURSIVE nodes AS (
    SELECT c_elementvalue_id AS id, c_element_id, value, name,
           CASE WHEN parent_id IN (SELECT c_elementvalue_id FROM c_elementvalue) THEN parent_id END AS parent
    FROM c_elementvalue
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY c_element_id, parent ORDER BY value, id) AS r FROM nodes
),
walk(id, path, depth) AS (
    SELECT id, [r], 0 FROM ranked WHERE parent IS NULL
    UNION ALL
    SELECT k.id, list_append(w.path, k.r), w.depth + 1 FROM walk w JOIN ranked k ON k.parent = w.id
)
SELECT n.c_element_id, CAST(row_number() OVER (PARTITION BY n.c_element_id ORDER BY w.path) AS INTEGER) AS position,
       n.id AS account_id, n.parent AS parent_account_id, CAST(w.depth AS INTEGER) AS depth,
       n.value || ' ' || n.name AS label
FROM nodes n JOIN walk w ON w.id = n.id
