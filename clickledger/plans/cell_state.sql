-- Current cells: the newest well-formed put of each cell, unless a later family delete removed it.
WITH puts AS (
  SELECT row_key, family, qualifier, value, seq,
         row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) AS rn
  FROM cell_ops
  WHERE op = 'put' AND qualifier IS NOT NULL AND value IS NOT NULL
), deletes AS (
  SELECT row_key, family, max(seq) AS deleted_at FROM cell_ops WHERE op = 'delete' GROUP BY ALL
)
SELECT p.row_key, p.family, p.qualifier, p.value, p.seq
FROM puts p LEFT JOIN deletes d ON p.row_key = d.row_key AND p.family = d.family
WHERE p.rn = 1 AND (d.deleted_at IS NULL OR p.seq > d.deleted_at)
