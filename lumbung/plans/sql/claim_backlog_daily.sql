-- Daily submitted, decided and open claims (a claim once: earliest date, latest decision, NULL latest).
WITH per AS (
  SELECT claim_id, min(claim_date) AS c,
    CASE WHEN count(*) FILTER (WHERE decision_date IS NULL) > 0 THEN NULL ELSE max(decision_date) END AS d
  FROM claim GROUP BY claim_id
),
days AS (
  SELECT CAST(x AS DATE) AS day FROM range((SELECT min(c) FROM per), DATE '2025-07-10', INTERVAL 1 DAY) AS r(x)
)
SELECT day,
  (SELECT count(*) FROM per WHERE c = day) AS submitted,
  (SELECT count(*) FROM per WHERE d = day) AS decided,
  (SELECT count(*) FROM per WHERE c <= day AND (d IS NULL OR d > day)) AS open_claims
FROM days
