-- Members per board, and members scoring between 0 and 10.
WITH ops AS (
  SELECT * FROM score_ops WHERE op = 'zrem' OR score IS NOT NULL
), resets AS (
  SELECT key, member, seq AS reset_seq, op AS reset_op, score AS reset_score
  FROM (SELECT *, row_number() OVER (PARTITION BY key, member ORDER BY seq DESC) AS rn
        FROM ops WHERE op IN ('zadd', 'zrem'))
  WHERE rn = 1
), added AS (
  SELECT o.key, o.member, sum(o.score) AS added
  FROM ops o LEFT JOIN resets r ON o.key = r.key AND o.member = r.member
  WHERE o.op = 'zincrby' AND (r.reset_seq IS NULL OR o.seq > r.reset_seq)
  GROUP BY ALL
), scores AS (
  SELECT coalesce(r.key, a.key) AS key, coalesce(r.member, a.member) AS member,
         CASE WHEN r.reset_op = 'zadd' THEN r.reset_score ELSE 0.0 END + coalesce(a.added, 0.0) AS score
  FROM resets r FULL OUTER JOIN added a ON r.key = a.key AND r.member = a.member
  WHERE r.reset_op = 'zadd' OR a.added IS NOT NULL
), pairs AS (
  SELECT DISTINCT key, member FROM score_ops
)
SELECT key, count(*)::BIGINT AS members, count(*) FILTER (WHERE score BETWEEN 0 AND 10)::BIGINT AS in_range FROM scores GROUP BY key
