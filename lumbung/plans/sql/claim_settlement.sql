-- Claim states settled as of 2025-07-09, per distinct claim row.
SELECT claim_id, status, decision_date, settled_status,
  CASE WHEN decision_date > DATE '2025-07-09' THEN NULL ELSE decision_date END AS settled_decision_date,
  CASE WHEN settled_status IN ('Approved', 'Paid') THEN claim_amount END AS settled_approved_amount
FROM (
  SELECT *,
    CASE WHEN decision_date > DATE '2025-07-09' AND status IN ('Approved', 'Rejected', 'Paid') THEN 'Under Review'
         WHEN decision_date > DATE '2025-07-09' THEN status
         WHEN status = 'Approved' AND decision_date + 7 <= DATE '2025-07-09' THEN 'Paid'
         ELSE status END AS settled_status
  FROM (SELECT DISTINCT * FROM claim)
)
