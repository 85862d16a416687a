-- uses: polls_clean
WITH leads AS (
    SELECT race_id, poll_no, sheet, end_date,
           max(pct) FILTER (option = contenders[1]) - max(pct) FILTER (option = contenders[2]) AS lead_pts
    FROM polls_clean JOIN races USING (race_id)
    GROUP BY race_id, poll_no, sheet, end_date
), readings AS (
    SELECT sheet, survey_date AS approval_date, avg(approval) AS approval
    FROM approval_sheet
    WHERE survey_date IS NOT NULL AND approval BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT race_id, poll_no, end_date, lead_pts, approval_date, approval
FROM leads l ASOF LEFT JOIN readings r ON r.sheet = l.sheet AND l.end_date >= r.approval_date
