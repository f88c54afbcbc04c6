-- Point reads of the profile cells of users 999 to 1002 (absent cells give no row).
WITH puts AS (
  SELECT row_key, family, qualifier, value, seq,
         row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) AS rn
  FROM cell_ops
  WHERE op = 'put' AND qualifier IS NOT NULL AND value IS NOT NULL
), deletes AS (
  SELECT row_key, family, max(seq) AS deleted_at FROM cell_ops WHERE op = 'delete' GROUP BY ALL
), cells AS (
  SELECT p.row_key, p.family, p.qualifier, p.value
  FROM puts p LEFT JOIN deletes d ON p.row_key = d.row_key AND p.family = d.family
  WHERE p.rn = 1 AND (d.deleted_at IS NULL OR p.seq > d.deleted_at)
)
SELECT c.row_key, c.family, c.qualifier, c.value
FROM cells c
WHERE c.row_key IN ('999', '1000', '1001', '1002')
  AND (c.family, c.qualifier) IN (('info1', 'name'), ('info1', 'city'), ('info2', 'age'), ('stats', 'visits'))
