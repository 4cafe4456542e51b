-- Cost centres: parent is the centre with the longest code p such that the code starts with p || '.'.
WITH RECURSIVE cand AS (
    SELECT c.c_activity_id AS id, p.c_activity_id AS pid, length(p.value) AS len
    FROM c_activity c JOIN c_activity p ON starts_with(c.value, p.value || '.')
),
best AS (
    SELECT id, min(pid) FILTER (WHERE len = maxlen) AS parent
    FROM (SELECT *, max(len) OVER (PARTITION BY id) AS maxlen FROM cand) GROUP BY id
),
nodes AS (
    SELECT c.c_activity_id AS id, c.value, c.name, b.parent FROM c_activity c LEFT JOIN best b ON b.id = c.c_activity_id
),
walk(id, depth) AS (
    SELECT id, 0 FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT n.id, w.depth + 1 FROM walk w JOIN nodes n ON n.parent = w.id
)
SELECT n.id AS c_activity_id, n.value, n.parent AS parent_id, CAST(w.depth AS INTEGER) AS depth,
       n.value || ' ' || n.name AS label
FROM nodes n JOIN walk w ON w.id = n.id
